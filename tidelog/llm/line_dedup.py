"""Removal of repeated runs of lines, found by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidelog.llm.shared import same, text_of, written

MIN_WORDS = 50


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of lines with `min_words` words that begin or end at each line.

    A run that ends at a line has two lines at least, so that every run of
    `min_words` words or more is a chain of these windows which overlap or touch
    without blank lines between them.  `mark` is the smallest line hash of a window, its
    fingerprint, and `mark_at` the line that holds it.  Blank lines don't count.
    """
    lines = docs.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "value")).select(
        "id", "version", "line", F.xxhash64("value").alias("hash"),
        F.regexp_count("value", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).where("words > 0")
    document = Window.partitionBy("id", "version")
    in_order = document.orderBy("line")
    lines = (
        lines.withColumn("previous", F.lag("line").over(in_order))
        .where("previous is null or previous < line")  # rows repeated in the input are one document
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .withColumn("total", F.sum("words").over(document))
    )
    # With long lines counted as one word less than wanted, the way back always reaches the line before.
    most = max(min_words - 1, 1)
    ahead = document.orderBy("before").rangeBetween(0, min_words - 1)
    back = document.orderBy("through").rangeBetween(-most, 0)
    lines = lines.withColumn("through", F.sum(F.least("words", F.lit(most))).over(in_order))

    def window(run: WindowSpec) -> Column:
        minimum = F.min(F.struct("hash", "line")).over(run)
        return F.struct(
            F.min("line").over(run).alias("line"), F.max("line").over(run).alias("last"), minimum["hash"].alias("mark"),
            minimum["line"].alias("mark_at"), F.xxhash64(F.collect_list("hash").over(run)).alias("content"))

    begins = F.when(F.col("total") - F.col("before") >= min_words, window(ahead))
    # Where fewer words come before the last line, the same window also begins at its first line.
    ends = F.when(F.col("before") - F.min("before").over(back) >= min_words, window(back))
    return (
        lines.withColumn("begins", begins).withColumn("ends", ends)
        .select("id", "version", F.array("begins", "ends").alias("windows"))
        .select("id", "version", F.explode(F.array_compact("windows")).alias("window"))
        .select("id", "version", "window.*")
    )


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines, per document, that repeat earlier ones (see `remove_repeated_lines`)."""
    windows = written(_windows(docs, min_words), "line-windows")
    # A run that repeats has the same smallest line at both places, so a fingerprint seen at one place only settles
    # all runs around it.
    place = F.struct("id", "version", "mark_at")
    marks = written(
        windows.groupBy("mark").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        .where(~same(F.col("low"), F.col("high"))).select("mark"), "shared-marks")
    # Of the windows around shared fingerprints, those equal line by line repeat.
    shared = windows.join(marks, "mark", "left_semi")
    at = F.struct("id", "version", "line")
    first = written(
        shared.groupBy("mark", "content").agg(F.min(at).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("mark", "content", "first"), "first-runs")
    later = shared.join(first, ["mark", "content"]).where(~same(at, F.col("first")))
    # Overlapping and adjacent runs grow into one.
    in_order = Window.partitionBy("id", "version").orderBy("line")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col("line") > F.col("reach") + 1, F.lit(True)), 1).otherwise(0)
    return (
        later.withColumn("reach", reach).withColumn("run", F.sum(opens).over(in_order))
        .groupBy("id", "version", "run").agg(F.min("line").alias("first"), F.max("last").alias("last"))
    )


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Delete runs of whole lines with `min_words` words or more that also begin earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one; what is repeated is judged on the input.  Adds `n_lines` and
    `n_removed_lines` and replaces the text; all rows are returned.

    A null text stays null and has no lines.  Lines are compared as they stand.
    Blank lines count neither as lines of a run nor as words, but go with a run
    that surrounds them.  Null ids come first.  Rows equal in id and text are
    treated as one document and returned alike.
    """
    taken = ("n_lines", "n_removed_lines")
    version = F.xxhash64(text_of(text))
    runs = repeated_line_runs(
        docs.select(F.col(f"`{id_column}`").alias("id"), version.alias("version"), text_of(text).alias("text")), min_words)
    by_document = runs.groupBy(F.col("id").alias("__run_id"), F.col("version").alias("__run_version")).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("__runs"))
    rows = docs.drop(*taken).withColumn("__version", version).withColumn("__lines", F.split(F.col(f"`{text}`"), "\n"))
    joined = rows.drop(text).join(
        by_document, same(F.col(f"`{id_column}`"), F.col("__run_id")) & (F.col("__version") == F.col("__run_version")), "left")
    n, cuts = F.size("__lines"), F.size("__runs")
    kept = F.flatten(F.transform(F.sequence(F.lit(0), cuts), lambda i: F.slice(
        "__lines",
        F.when(i == 0, 1).otherwise(F.get("__runs", i - 1)["last"] + 2),
        F.when(i == cuts, n).otherwise(F.get("__runs", i)["first"])
        - F.when(i == 0, 0).otherwise(F.get("__runs", i - 1)["last"] + 1))))
    removed = F.aggregate("__runs", F.lit(0), lambda total, r: total + r["last"] - r["first"] + 1)
    column = {text: F.array_join(F.when(F.col("__runs").isNull(), F.col("__lines")).otherwise(kept), "\n")}
    return joined.select(
        *[column[c].alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c not in taken],
        F.when(F.col("__lines").isNull(), 0).otherwise(n).alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed_lines"))
