"""Table sources and sinks: the telemetry lake, raw uploads and result zones."""
