"""Sources and sinks: tables, landing CSV, topics and the processed store."""
