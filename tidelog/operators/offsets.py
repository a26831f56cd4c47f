"""Consumer offsets: effective commits, resuming at them, and consumer lag.

A consumer group commits, per topic partition, the next offset it would read.
Commits can repeat and can move backwards (a rewind); the effective one is the
latest by commit time (larger offset on a tie).  There is one for each partition of
a topic at most, so a resumed job states them as conditions on partition and offset:
files and row groups that hold only other records are then never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def effective_commits(commits: DataFrame) -> DataFrame:
    """One row per (group_id, topic, partition): the effective committed_offset and
    commit_ts, and `commits`, the number of distinct commit rows."""
    best = F.max_by(F.struct("committed_offset", "commit_ts"), F.struct("commit_ts", "committed_offset"))
    return (
        commits.dropDuplicates()
        .groupBy("group_id", "topic", "partition")
        .agg(best.alias("_e"), F.count(F.lit(1)).alias("commits"))
        .select("group_id", "topic", "partition", F.col("_e.committed_offset").alias("committed_offset"),
                F.col("_e.commit_ts").alias("commit_ts"), "commits")
    )


def group_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """(partition, committed_offset) of one group on one topic."""
    return effective_commits(commits).filter(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)).select("partition", "committed_offset")


def _any_of(conditions: list[Column]) -> Column:
    """Whether any condition holds, as a balanced tree that stays flat for many partitions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return _any_of(conditions[:half]) | _any_of(conditions[half:])


def before_commits(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records the group had already consumed: offset below its partition's commit.
    Partitions without a commit contribute nothing."""
    return log.filter(_any_of([(F.col("partition") == r.partition) & (F.col("offset") < r.committed_offset)
                               for r in positions.collect()]))


def from_commits(log: DataFrame, positions: DataFrame, offset_col: str = "offset",
                 partition_col: str = "partition") -> DataFrame:
    """Records a restart would read: offset at or after its partition's commit, and
    every record of a partition without a commit."""
    commits = positions.collect()
    if not commits:
        return log
    partition = F.col(partition_col)
    return log.filter(_any_of([~partition.isin([r.partition for r in commits]), *[
        (partition == r.partition) & (F.col(offset_col) >= r.committed_offset) for r in commits]]))


def consumer_lag(logs: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group is behind the end of each partition of the topics it reads.

    `logs` holds the distinct records (topic, partition, offset) of the topics.
    One row per (group_id, topic) in the commits and partition in that topic's
    log: end_offset, committed_offset (NULL without a commit), offset_lag and
    records_behind (records at or after the commit; all without one).
    """
    eff = effective_commits(commits).select("group_id", "topic", "partition", "committed_offset")
    readers = commits.select("group_id", "topic").distinct()
    per_part = (
        logs.select("topic", "partition", "offset")
        .join(F.broadcast(readers), "topic")
        .join(F.broadcast(eff), ["group_id", "topic", "partition"], "left")
        .groupBy("group_id", "topic", "partition")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.max("committed_offset").alias("committed_offset"),
            F.count(F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")),
                           True)).alias("records_behind"),
        )
    )
    return per_part.select(
        "group_id", "topic", "partition", "end_offset", "committed_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("offset_lag"), "records_behind")
