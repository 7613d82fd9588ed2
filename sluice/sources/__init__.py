"""Sources and sinks: declared-schema table reads, CSV staging, landed chunk files, paged REST pulls."""
