"""Jobs built from the operators (scoring, retraining, publishing) and the named queries over a table folder."""
