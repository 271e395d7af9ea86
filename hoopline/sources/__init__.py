"""Sources and sinks. All file, database and catalog I/O lives in this package."""
