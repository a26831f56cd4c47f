"""Ordered scans per group that stay parallel when one group holds a large share of the log.

A running count, a running maximum or an ordered fold of a key's records in
(partition, offset) order looks sequential.  A hot key (say a third of all
logins) would put that whole sequence into one task; so would a scan of one
topic partition's offsets.  Instead, each group's records are cut into
*chunks*: contiguous ranges of the order column (`offset >> chunk_bits`).
Offsets are unique within a log partition, so a chunk of one partition holds
at most 2**chunk_bits distinct records, whatever the key.

1. One shuffle lays records out by (group, chunk) and drops re-delivered
   copies there (copies share group and offset).
2. A per-chunk summary (record count, latest timestamp, first and last offset,
   or the chunk's fold as an affine map) is computed from that same shuffle
   output, without another exchange.
3. A running total over the small summary table gives each chunk the state
   carried in from the group's earlier chunks.
4. Rows are numbered inside their chunk and combined with the carried state.

All of it is built-in SQL (aggregates, windows, higher-order functions), so it
runs in whole-stage code generation.  The summary has one row per chunk, so
its size is bounded by the number of records and usually far below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2**20 offsets per chunk: big enough that ordinary keys have one chunk per
# partition, small enough that a hot key is spread over many tasks.
CHUNK_BITS = 20

# Long logs get larger chunks, about ten for each partition: with many more, each
# user has nearly as many chunks as records.  The upper limit bounds what one task
# sorts of a hot key.
CHUNKS_PER_PARTITION = 10
MAX_CHUNK_BITS = 26

# Records that one task lays out and sorts, besides those of a busy key's chunk.
TASK_RECORDS = 1 << 20

CHUNK = "_chunk"


def fitting_chunk_bits(log: DataFrame) -> int:
    """The chunk size for a log, by the widest offset range of its partitions."""
    ranges = log.groupBy("partition").agg((F.max("offset") - F.min("offset")).alias("width"))
    widest = ranges.agg(F.max("width")).first()[0] or 0
    return min(max(CHUNK_BITS, (widest // CHUNKS_PER_PARTITION).bit_length()), MAX_CHUNK_BITS)


def fitting_tasks(log: DataFrame) -> int | None:
    """The number of tasks that leaves each about `TASK_RECORDS` of a log's records; None where
    one would do, as the session's own number serves a short log."""
    tasks = -(-log.count() // TASK_RECORDS)
    return max(tasks, log.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else None


def laid_out(df: DataFrame, tasks: int | None, *by: str) -> DataFrame:
    """`df` shuffled by the columns `by`, to `tasks` tasks where given."""
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def chunked(df: DataFrame, group: list[str], order: str = "offset", chunk_bits: int = CHUNK_BITS,
            tasks: int | None = None) -> DataFrame:
    """Distinct records (per group and `order` value) laid out by (group, chunk).

    The result is hash-partitioned by (group, chunk); operators grouping or
    windowing by those columns (or a superset) reuse that layout.  With the number of
    `tasks` that fits the log, what one task holds doesn't grow with the log.
    """
    present = F.col(order).isNotNull()
    for c in group:
        present = present & F.col(c).isNotNull()
    # Rows with NULL layout columns cannot be ordered and are left out.  The
    # filter is spelled out here, below the shuffle, so that every branch that
    # reads this layout (rows, chunk summaries) has the same plan underneath
    # and Spark shuffles the rows once and reuses that shuffle.
    with_chunk = df.filter(present).withColumn(CHUNK, F.shiftright(F.col(order), chunk_bits))
    # Re-delivered copies repeat every column, so a DISTINCT (a hash aggregate,
    # clustered like the layout, hence without another shuffle) keeps one.
    return laid_out(with_chunk.filter(F.col(CHUNK).isNotNull()), tasks, *group, CHUNK).distinct()


def join_per_chunk(chunks: DataFrame, per_chunk: DataFrame, group: list[str]) -> DataFrame:
    """`chunks` with what `per_chunk` holds of their chunk, by merging.

    There may be nearly as many chunks as records, yet Spark's estimate for decoded
    logs is far too small, so that it would send them all through the driver."""
    return chunks.join(per_chunk.hint("merge"), [*group, CHUNK])


def _before(carry: list[str], group: list[str]) -> Window:
    rest = [c for c in group if c not in carry]
    return (Window.partitionBy(*carry).orderBy(*rest, CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1))


def running_totals(chunks: DataFrame, group: list[str], carry: list[str], order: str = "offset",
                   ts: str | None = "timestamp", inclusive: bool = True, tasks: int | None = None) -> DataFrame:
    """Add `ordinal` (1-based position within `carry`, ordered by the remaining group
    columns, then `order`) and, when `ts` is given, `running_ts`: the largest `ts`
    up to and including the row (or strictly before it with ``inclusive=False``).

    `group` are the layout columns of `chunked`; `carry` is the prefix of them
    over which totals run (e.g. group (key, partition), carry (key): a key's
    count runs on across its log partitions in partition order).  `tasks` is as for `chunked`.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if ts:
        aggs.append(F.max(ts).alias("_mts"))
    summary = chunks.groupBy(*group, CHUNK).agg(*aggs)
    summary = laid_out(summary, tasks, *carry) if tasks else summary
    before = _before(carry, group)
    carried = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base_n")]
    if ts:
        carried.append(F.max("_mts").over(before).alias("_base_ts"))
    base = summary.select(*group, CHUNK, *carried)
    w = Window.partitionBy(*group, CHUNK).orderBy(order)
    out = join_per_chunk(chunks, base, group).withColumn(
        "ordinal", F.col("_base_n") + F.row_number().over(w))
    if ts:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        out = out.withColumn("running_ts", F.greatest(F.col("_base_ts"), F.max(ts).over(upto)))
        out = out.drop("_base_ts")
    return out.drop("_base_n", CHUNK)


def gaps(chunks: DataFrame, group: list[str], order: str = "offset") -> DataFrame:
    """Maximal runs of absent `order` values strictly inside each group's range.

    Columns: group..., gap_start, gap_end, missing.  Gaps inside a chunk come
    from a window over the chunk; gaps across chunk borders from the chunk
    summary (each chunk's first value against the previous chunk's last).
    """
    w = Window.partitionBy(*group, CHUNK).orderBy(order)
    prev = F.lag(order).over(w)
    inner = chunks.select(*group, CHUNK, F.col(order), prev.alias("_prev")).filter(
        F.col(order) - F.col("_prev") > 1).select(
        *group, (F.col("_prev") + 1).alias("gap_start"), (F.col(order) - 1).alias("gap_end"))
    summary = chunks.groupBy(*group, CHUNK).agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    wc = Window.partitionBy(*group).orderBy(CHUNK)
    border = summary.select(*group, "_lo", F.lag("_hi").over(wc).alias("_phi")).filter(
        F.col("_lo") - F.col("_phi") > 1).select(
        *group, (F.col("_phi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    return inner.unionByName(border).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def affine_fold(chunks: DataFrame, group: list[str], carry: list[str], value: str, multiplier: int,
                modulus: int, initial: int = 0, order: str = "offset") -> DataFrame:
    """Fold each `carry` group's records in order with
    ``acc = (acc * multiplier + value) mod modulus``, from `initial`.

    One row per carry group: carry..., folded.  The step is order-sensitive
    but its chunks compose: a chunk is the affine map ``acc -> acc * m + v``
    (m = multiplier to the chunk's length), so chunks are folded in parallel,
    each over at most 2**chunk_bits values, and then combined in order.
    `value` must be an integer column.
    """
    m, p = int(multiplier), int(modulus)
    per_chunk = chunks.groupBy(*group, CHUNK).agg(
        F.array_sort(F.collect_list(F.struct(order, F.pmod(F.col(value), F.lit(p)).alias("x")))).alias("_xs"))
    start = F.struct(F.lit(1).cast("long").alias("m"), F.lit(0).cast("long").alias("v"))
    chunk_map = F.aggregate(
        "_xs", start,
        lambda acc, r: F.struct(((acc["m"] * m) % p).alias("m"), ((acc["v"] * m + r["x"]) % p).alias("v")),
    )
    maps = per_chunk.select(*group, CHUNK, chunk_map.alias("f"))

    def compose(acc, c):
        # Apply map c after acc: x -> (x * acc.m + acc.v) * c.m + c.v.
        return F.struct(((acc["m"] * c["f"]["m"]) % p).alias("m"),
                        ((acc["v"] * c["f"]["m"] + c["f"]["v"]) % p).alias("v"))

    # Compose level by level, innermost first, so that no array holds more than
    # one level's maps: a (key, partition)'s chunks, then a key's partitions.
    keys, inner = list(group), CHUNK
    while True:
        maps = (maps.groupBy(*keys)
                .agg(F.array_sort(F.collect_list(F.struct(inner, "f"))).alias("_cs"))
                .select(*keys, F.aggregate("_cs", start, compose).alias("f")))
        if keys == list(carry):
            break
        keys, inner = keys[:-1], keys[-1]
    folded = (F.lit(initial).cast("long") * F.col("f.m") + F.col("f.v")) % p
    return maps.select(*carry, folded.alias("folded"))
