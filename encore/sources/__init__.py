"""Sources and sinks: raw table readers, JSON loaders and the table catalog."""
