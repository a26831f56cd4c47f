"""Removal of repeated passages by a depth-limited radix sort of text suffixes.

Only the first `length` bytes of a suffix matter: suffixes that agree so far
are the copies of a repeated window.  The sort goes by passes over ever longer
keys, and each pass works on spans of neighbouring suffixes instead of single
ones:

* The first pass sorts by a 32-byte key.  The key of a suffix's window is the
  one with the smallest hash in it, which equal windows place alike; suffixes
  whose windows share it form a span.
* A key that occurs once settles its whole span: nothing in it repeats.
  Spans that agree in all their bytes settle each other: all but the earliest
  repeat.
* The few spans left, at the edges of repeated passages, are cut into spans of
  8 suffixes for the second pass and into single suffixes for the third, where
  equal groups are exactly the repeated windows.

Groups are resolved by sorted shuffles of fixed-size rows, never held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.shared import portions, same, text_of, written
from tidelog.llm.text_hash import HashedText, mixed
from tidelog.session import ship_package

LENGTH = 100
KEY = 32
PIECES = (8, 1)  # suffixes in a span of the second and third pass
_PORTION = 16 << 20
_SEGMENT = 1 << 22  # starts handled at a time within a very long text
_SPAN = "array<struct<start:int,last:int,key_at:int>>"


def _spans(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Key hash, content hash, first and last start, and key position of each span of a text."""
    hashed = HashedText(text)
    grams, reach = hashed.grams(KEY), length - KEY + 1
    found = []
    low = np.uint64(0xFFFFFFFF)
    for base in range(0, len(grams) - reach + 1, _SEGMENT):
        part = grams[base: base + _SEGMENT + reach - 1]
        order = (part & ~low) | np.arange(len(part), dtype=np.uint64)  # ties go to the first
        step = 1
        while step * 2 <= reach:
            order = np.minimum(order[:-step], order[step:])
            step *= 2
        if step < reach:
            n = len(part) - reach + 1
            order = np.minimum(order[:n], order[reach - step: reach - step + n])
        key_at = (order & low).astype(np.int64) + base
        first = np.flatnonzero(np.diff(key_at, prepend=-1))
        last = np.append(first[1:], len(key_at)) - 1
        found.append((first + base, last + base, key_at[first]))
    start, last, key_at = (np.concatenate(x) for x in zip(*found, strict=True))
    return grams[key_at], _contents(text, start, last + length, key_at - start), start, last, key_at


def _contents(text: bytes, start: np.ndarray, end: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Hashes of stretches together with where their key lies in them."""
    digest = xxhash.xxh3_64_intdigest
    whole = np.fromiter((digest(text[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)), np.uint64, len(start))
    return mixed(whole + offset.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _pieces(text: bytes, length: int, width: int, spans: list[dict]) -> tuple[np.ndarray, ...]:
    """Like `_spans`, for pieces of at most `width` suffixes cut from `spans`.

    Cuts lie at fixed distances from the key, so copies are cut alike.  The key
    of a piece is all that its windows have in common.
    """
    rows = []
    for span in spans:
        start, last, at = span["start"], span["last"], span["key_at"]
        for group in range((at - last) // width, (at - start) // width + 1):
            top = at - group * width  # the latest start of a full piece
            rows.append((max(start, top - width + 1), min(last, top), at, top, group))
    start, last, at, top, group = np.array(rows, np.int64).reshape(-1, 5).T
    common = _contents(text, top, top - width + 1 + length, group)
    return common, _contents(text, start, last + length, at - start), start, last, at


def _span_rows(find: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of all texts, without those that an earlier text of the same portion has as well."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        for part in portions(sizes, _PORTION):
            rows = batch.slice(part.start, part.stop - part.start)
            found, source = [], []
            given = rows["spans"].to_pylist() if "spans" in rows.schema.names else [None] * len(rows)
            for i, (text, spans) in enumerate(zip(rows["text"], given, strict=True)):
                spans = find(text.as_py(), spans)
                if spans is not None:
                    found.append(spans)
                    source.append(np.full(len(spans[0]), i))
            if not found:
                continue
            key, content, start, last, at = (np.concatenate(x) for x in zip(*found, strict=True))
            row = np.concatenate(source)
            # Portions come sorted by id, so the first of equal spans is the earliest.
            order = np.lexsort((start, row, content, key))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(key[order]) != 0) | (np.diff(content[order]) != 0)
            keep = np.sort(order[new])
            yield pa.RecordBatch.from_pydict({
                "id": rows["id"].take(pa.array(row[keep])), "version": rows["version"].take(pa.array(row[keep])),
                "key": key[keep].view(np.int64), "content": content[keep].view(np.int64),
                "start": start[keep].astype(np.int32), "last": last[keep].astype(np.int32),
                "key_at": at[keep].astype(np.int32)})


def _earliest(spans: DataFrame) -> DataFrame:
    """The earliest of the spans with equal content; `open` where the key has other contents too."""
    by_key = Window.partitionBy("key")
    in_order = by_key.orderBy("content", "id", "version", "start")
    return (
        spans.withColumn("previous", F.lag("content").over(in_order))
        .withColumn("open", F.min("content").over(by_key) != F.max("content").over(by_key))
        .where("previous is null or previous != content")
        .select("id", "version", "start", "last", "key_at", "open")
    )


def _by_document(spans: DataFrame) -> DataFrame:
    span = F.struct("start", "last", "key_at")
    return written(spans.groupBy("id", "version").agg(
        F.collect_list(F.when(~F.col("open"), span)).alias("settled"),
        F.collect_list(F.when(F.col("open"), span)).alias("unsettled")), "passage-spans")


def _joined(texts: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    spans = spans.withColumnsRenamed({"id": "__id", "version": "__version"})
    return texts.join(spans, same(F.col("id"), F.col("__id")) & (F.col("version") == F.col("__version")), how).drop(
        "__id", "__version")


def first_occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Spans of window starts, per document, whose windows occur nowhere earlier.

    `texts` has `id`, `version` (tells texts of one id apart) and `text` (bytes).
    """
    ship_package(texts.sparkSession)
    ids = texts.schema["id"].dataType.simpleString()
    schema = f"id {ids}, version int, key long, content long, start int, last int, key_at int"
    long_enough = texts.where(F.octet_length("text") >= length)

    def whole(text: bytes, _) -> tuple:
        return _spans(text, length)

    found = long_enough.sortWithinPartitions("id", "version").mapInArrow(lambda b: _span_rows(whole, b), schema)
    passes = [_by_document(_earliest(found))]
    for width in PIECES:
        def pieces(text: bytes, spans: list[dict], width: int = width) -> tuple:
            return _pieces(text, length, width, spans)

        still = passes[-1].where(F.size("unsettled") > 0).select("id", "version", F.col("unsettled").alias("spans"))
        found = _joined(long_enough, still).select("id", "version", "text", "spans").sortWithinPartitions(
            "id", "version").mapInArrow(lambda b, f=pieces: _span_rows(f, b), schema)
        passes.append(_by_document(_earliest(found)))
    settled = passes[0].select("id", "version", "settled")
    for more in passes[1:]:
        settled = settled.unionByName(more.select("id", "version", "settled"))
    return settled.groupBy("id", "version").agg(F.flatten(F.collect_list("settled")).alias("spans"))


def _cut(text: bytes, spans: list[dict] | None, length: int) -> tuple[bytes, list[dict]]:
    """The bytes left and the runs removed, given the spans of first occurrences."""
    if len(text) < length:
        return text, []
    starts = len(text) - length + 1
    new = np.zeros(starts + 1, np.int64)
    if spans:
        ends = np.array([(s["start"], s["last"]) for s in spans])
        np.add.at(new, ends[:, 0], 1)
        np.add.at(new, ends[:, 1] + 1, -1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(new)[:-1] == 0)])
    at = np.arange(len(text))
    covered = repeated[np.minimum(at + 1, starts)] > repeated[np.maximum(at - length + 1, 0)]
    edges = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
    left = np.frombuffer(text, np.uint8)[~covered].tobytes()
    return left, [{"start": a, "length": b - a} for a, b in edges.tolist()]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a `length`-byte string that also starts earlier.

    Earlier means in a document with a smaller id or further up in the same
    one; matches may overlap but never cross documents, and are judged on the
    input.  Returns one row per document: the id, `n_bytes`, `removed` (maximal
    runs as start and length in bytes) and `left`, the remaining bytes, which
    may split a character.

    A null text counts as empty; texts below `length` bytes stay whole.  Null
    ids come first.  Rows equal in id and text are treated as one document and
    returned alike.  Other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.hash(text_of(text)).alias("version"),
                        text_of(text).cast("binary").alias("text"))
    joined = _joined(texts, first_occurrences(texts, length), "left").select(
        "id", "text", F.col("spans").cast(_SPAN).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(pc.binary_length(batch["text"]).to_numpy(), _PORTION):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = rows["text"].to_pylist()
                done = [_cut(t, s, length) for t, s in zip(texts, rows["spans"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"], "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array([d[1] for d in done], pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                    "left": pa.array([d[0] for d in done], pa.binary())})

    ids = texts.schema["id"].dataType.simpleString()
    schema = f"id {ids}, n_bytes long, removed array<struct<start:long,length:long>>, left binary"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_column)
