"""Sources and sinks: table readers, the keyed reading store, weather documents and legacy cells."""
