"""Raw scans, stored tables and sinks."""
