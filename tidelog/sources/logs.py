"""Reading and writing topic logs in the Kafka envelope format.

A log is read with a declared schema, never inferred.  A Parquet copy of a
topic and a live Kafka topic give the same columns, so every operator works on
either.  Batch reads start from the earliest record; stream reads deliver each
file (or each Kafka offset range) once, in order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidelog.schemas import ENVELOPE, TABLES

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Scans of fewer file splits than this are spread over more tasks before decoding.
SMALL_SCAN = 16

# Log bytes of a micro-batch, unless a job is told otherwise.
BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table (one Parquet file or folder) inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a saved table (state snapshots, offset commits) from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic log folder or file in batch, with the declared envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch scan over all task slots before costly per-record work.

    A small log (a few files or row groups) would run its decoding in a handful
    of tasks; it is redistributed round-robin first.  A log of `SMALL_SCAN` file
    splits or more is returned as is, so what is moved stays small however many
    slots the cluster has.  Streams are returned unchanged.
    """
    if df.isStreaming:
        return df
    slots = min(df.sparkSession.sparkContext.defaultParallelism, SMALL_SCAN)
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the Parquet copy of `topic` kept in `data_dir`."""
    return read_log(spark, table_path(data_dir, TABLES[topic]))


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    max_bytes_per_trigger: int | None = BATCH_BYTES) -> DataFrame:
    """Read a topic log folder as a stream; every file is delivered once.

    Files are taken oldest first, so a folder filled in offset order arrives in
    offset order.  A micro-batch takes `max_files_per_trigger` files or, where that
    is not given, as many as `max_bytes_per_trigger` allows, and one at least; with
    neither, all there are.  The stateful jobs hold one key's rows of a micro-batch in
    memory.
    """
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = False,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read a Kafka topic from its earliest offset (needs the Kafka connector on the classpath).

    `starting_offsets` may also be a JSON map of per-partition offsets, which is
    how a job resumes from a consumer group's committed offsets.
    """
    src = spark.readStream if streaming else spark.read
    reader = (
        src.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_COLUMNS)


def log_records(df: DataFrame) -> DataFrame:
    """One row per record (topic, partition, offset): exact re-deliveries kept once.

    A re-delivered record repeats every column, so a DISTINCT over the columns
    at hand (a hash aggregate on the projected columns only) keeps one copy;
    project before calling it so only the needed columns are shuffled.
    """
    return df.distinct()


def key_text(col: str | Column = "key") -> Column:
    """The record key as UTF-8 text; NULL stays NULL.  Keys compare as exact text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def next_offset(spark: SparkSession, path: str) -> int:
    """The first offset above all of the log folder at `path`; 0 where there is no log yet."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path):
        return 0
    last = read_log(spark, path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def to_envelope(df: DataFrame, topic: str, key: str = "key", value: str = "value", timestamp: str = "timestamp",
                num_partitions: int | None = None, ties: tuple[str, ...] = (), first_offset: int = 0,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape keyed rows as log records of `topic`.

    Records go to one of `num_partitions` log partitions by a hash of the key
    (partition 0 when not given).  Offsets start at `first_offset` and rise with
    time within a key, then with the columns in `ties`, so a table built from the
    log keeps each key's newest record.  Columns in `keep` stay beside the envelope's.
    """
    part = (F.pmod(F.xxhash64(F.col(key)), F.lit(num_partitions)).cast("int") if num_partitions
            else F.lit(0))
    return df.repartition(F.col(key)).sortWithinPartitions(timestamp, *ties).select(
        F.col(key).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset).cast("long")).alias("offset"),
        F.col(timestamp).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *keep,
    )


def append_records(df: DataFrame, path: str, topic: str, **shape) -> None:
    """Append keyed rows to the log folder at `path`, with offsets above those it holds.

    `shape` is passed to `to_envelope`.  One job at a time may append to a folder.
    """
    write_log(to_envelope(df, topic, first_offset=next_offset(df.sparkSession, path), **shape), path)


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append envelope rows to a log folder (the folder sink of a topic)."""
    df.select(*ENVELOPE_COLUMNS).write.mode(mode).parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write key/value rows to a Kafka topic; Kafka assigns partitions and offsets."""
    (df.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
       .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic).save())


def kafka_sink(bootstrap_servers: str, topic: str) -> Callable[[DataStreamWriter], StreamingQuery]:
    """A sink for the streaming jobs that sends their `key` and `value` columns to a Kafka topic."""
    return lambda writer: (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                           .option("topic", topic).start())
