"""tidelog: keyed event-log operators for Spark DataFrames.

The library reads raw topic logs (Kafka envelope rows, from Kafka itself or
from Parquet copies), decodes them into typed rows while setting malformed
records aside, turns change logs into latest-value and temporal tables,
enriches events with a table as it stood when they arrived, keeps running
counts and custom per-key state, and resumes, exports and audits that state.

Every operator is a plain DataFrame -> DataFrame function.  Batch forms are
built from Spark SQL expressions, aggregates, windows and joins; streaming
forms use Structured Streaming with keyed state.
"""
