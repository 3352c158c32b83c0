"""Sources and sinks: catalogue tables, the export archive, landing NDJSON and bronze loads."""
