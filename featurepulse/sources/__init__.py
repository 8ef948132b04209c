"""Sources and sinks: table scans, landed CSV, Parquet and CSV writers."""
