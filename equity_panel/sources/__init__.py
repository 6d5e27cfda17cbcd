"""Sources and sinks: declared-schema readers, HTML and factor-file parsing,
calendar-partitioned writers and zone publishing."""
