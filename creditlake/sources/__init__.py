"""Sources and sinks: raw event tables, topic files and stored tables."""
