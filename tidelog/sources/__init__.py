"""Sources and sinks: topic logs (Kafka or Parquet copies), saved tables, offset commits."""

from tidelog.sources.logs import (
    read_log,
    read_log_stream,
    read_table,
    read_topic,
    write_log,
    log_records,
)

__all__ = ["read_log", "read_log_stream", "read_table", "read_topic", "write_log", "log_records"]
