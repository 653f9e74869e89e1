"""Sources and sinks: declared feed schemas, landing, CSV scans and JDBC export."""
