"""Sources and sinks: table I/O, the fetch log, landing and raw ingest."""
