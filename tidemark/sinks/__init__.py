"""Writers: hourly text files, topic messages, JDBC tables and user-written per-task sinks."""
