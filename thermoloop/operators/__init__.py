"""DataFrame operators: the hour-window join, run scoring, the queue, clustering, the catalog and reports."""
