"""Sources and sinks: raw API responses, landed JSONL/CSV files, JDBC."""
