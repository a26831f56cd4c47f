"""Structured Streaming forms of the keyed processors.

`process_stream` runs a `KeyedProcessor` with `applyInPandasWithState` (or
`transformWithStateInPandas` when seeded with an initial state): Spark groups
each micro-batch by key, the processor gets the key's new rows (sorted by its
order columns, re-delivered copies removed) and its stored state, and
forwards rows in append mode.  State lives in the RocksDB state
store under the query checkpoint, with no timeout: nothing expires and
nothing is late.  A new query can be seeded with an initial state table, and
the state of a finished query can be read back as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor, StatefulProcessorHandle

from tidelog.operators.processor import KeyedProcessor
from tidelog.session import ship_to_executors

STATE_VAR, PARTS_VAR = "state", "parts"
# Groups of keys handled together, and where their keys are kept.  The number is part of
# every checkpoint's state: with another one, a restarted query wouldn't find its keys.
KEY_GROUPS, GROUP, KEYS = 4096, "_key_group", "_keys"
# Fewer where the state has parts, as each group then asks the state store several times.
PARTED_KEY_GROUPS = 1024
# Records of a group that a processor gets at once; a busy key may have millions in one micro-batch.
SLICE_ROWS = 1 << 17
Sink = Callable[[DataStreamWriter], StreamingQuery]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed processor state needs the RocksDB state store (spills to local disk,
    snapshots to the checkpoint).  Set it unless the session already chose one."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # A micro-batch then uploads what it changed, not the whole store.
    if spark.conf.get(CHANGELOG, None) in (None, "false"):
        spark.conf.set(CHANGELOG, "true")


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Start a stateful query with two state partitions for each task slot, at most.

    Every micro-batch opens and commits each of them, however few rows it has.  A
    checkpoint keeps the number that it was started with."""
    name = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(name)
    spark.conf.set(name, str(min(int(chosen), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, chosen)


class PartedProcessor(KeyedProcessor):
    """A streaming processor whose state has many parts besides one value per key.

    Each part is stored by itself, so writing one costs the same however many there
    are.  Keys that are handled together share their parts, which are read only when
    `process_runs` asks for them.

    part_key, part_value: DDL of a part's name and content.
    """

    part_key: str = ""
    part_value: str = ""

    def process(self, key, rows: pd.DataFrame, state: tuple | None, parts: MapState) -> tuple[tuple | None, pd.DataFrame]:
        (state,), outs = self.process_runs([key], np.array([0]), rows, [state], parts)
        return state, outs[0] if outs else pd.DataFrame()

    def process_runs(self, keys, starts: np.ndarray, rows: pd.DataFrame, states: list[tuple | None], parts: MapState
                     ) -> tuple[list[tuple | None], list[pd.DataFrame]]:
        """As for any processor; `parts` is the map of parts (tuples to tuples)."""
        raise NotImplementedError

    def initial_parts(self, keys: list, states: list[tuple]) -> dict[tuple, tuple]:
        """The parts of keys that start from initial states."""
        return {}


class KeyGroupProcessor(KeyedProcessor):
    """Runs a processor for a group of keys in one call.

    Spark hands over the rows and state of each group by themselves, which costs far more
    than the few records that most keys have in a micro-batch.  The state is one array
    of the group's keys and one for each field of the processor's state."""

    order_by = ()

    def __init__(self, processor: KeyedProcessor, key: str):
        self.processor, self.key, self.output_schema = processor, key, processor.output_schema
        fields = [field.split() for field in processor.state_schema.split(",")]
        self.state_schema = ", ".join([f"{KEYS} array<string>", *(f"{name} array<{kind}>" for name, kind in fields)])

    def process(self, key, rows, state, *parts):
        run, keys = pd.factorize(rows[self.key].to_numpy())
        order = np.lexsort([*(rows[c].to_numpy() for c in reversed(self.processor.order_by)), run])
        if (order[1:] < order[:-1]).any():
            rows, run = rows.take(order), run[order]
        held = self._held(state)
        starts = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        after, outs = self.processor.process_runs(keys, starts, rows, [held.get(k) for k in keys], *parts)
        held.update(zip(keys, after, strict=True))
        out = pd.DataFrame() if not outs else outs[0] if len(outs) == 1 else pd.concat(outs, ignore_index=True)
        return self._stored(held), out

    def process_frames(self, frames: Iterable[pd.DataFrame], state: tuple | None, store: Callable[[tuple | None], None]
                       ) -> Iterator[pd.DataFrame]:
        """Handle the group's records, given in frames of any order, and `store` the new state at the end.

        Until their turn, the records are held without the texts of their keys; the processor
        gets them in order, `SLICE_ROWS` at a time, so a key with more is handled in several calls."""
        number, runs, rest = {}, [], []
        for frame in frames:
            run, keys = pd.factorize(frame[self.key].to_numpy())
            runs.append(np.array([number.setdefault(k, len(number)) for k in keys], "int32")[run])
            rest.append(frame.drop(columns=[c for c in (self.key, GROUP) if c in frame.columns]))
        run, rows, keys = np.concatenate(runs), pd.concat(rest, ignore_index=True, copy=False), np.array(list(number), object)
        runs.clear()
        rest.clear()
        order = np.lexsort([*(rows[c].to_numpy() for c in reversed(self.processor.order_by)), run])
        held = self._held(state)
        for at in range(0, len(order), SLICE_ROWS):
            part = order[at:at + SLICE_ROWS]
            own = run[part]
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            present = keys[own[starts]]
            after, outs = self.processor.process_runs(
                present, starts, rows.take(part).assign(**{self.key: keys[own]}), [held.get(k) for k in present])
            held.update(zip(present, after, strict=True))
            yield from outs
        store(self._stored(held))

    @staticmethod
    def _held(state: tuple | None) -> dict:
        return dict(zip(state[0], zip(*state[1:], strict=True), strict=True)) if state else {}

    @staticmethod
    def _stored(held: dict) -> tuple | None:
        kept = {k: fields for k, fields in held.items() if fields is not None}
        return (list(kept), *map(list, zip(*kept.values(), strict=True))) if kept else None


class PartedGroupProcessor(KeyGroupProcessor, PartedProcessor):
    """The same for a processor whose state has parts."""

    def __init__(self, processor: PartedProcessor, key: str):
        super().__init__(processor, key)
        self.part_key, self.part_value = processor.part_key, processor.part_value

    def initial_parts(self, keys, states):
        (held,) = states
        return self.processor.initial_parts(held[0], list(zip(*held[1:], strict=True)))


class _Adapter(StatefulProcessor):
    def __init__(self, processor: KeyedProcessor):
        self.processor = processor

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(STATE_VAR, self.processor.state_schema)
        self.parts = ()
        if isinstance(self.processor, PartedProcessor):
            self.parts = (handle.getMapState(PARTS_VAR, self.processor.part_key, self.processor.part_value),)

    def handleInputRows(self, key, rows, timerValues):
        frames = [f for f in rows if len(f)]
        if not frames:
            return
        pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        pdf = _in_order(pdf, self.processor.order_by)
        stored = self.state.get()
        state = tuple(stored) if stored is not None else None
        new_state, out = self.processor.process(key[0], pdf, state, *self.parts)
        if new_state is None:
            self.state.clear()
        elif new_state != state:
            self.state.update(new_state)
        if len(out):
            yield out

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        fields = [c.split() for c in self.processor.state_schema.split(",")]
        state = tuple(_py_list(row[n], kind) if kind.startswith("array") else _py(row[n]) for n, kind in fields)
        self.state.update(state)
        for parts in self.parts:
            for name, content in self.processor.initial_parts([key[0]], [state]).items():
                parts.updateValue(name, content)

    def close(self) -> None:
        pass


def _in_order(pdf: pd.DataFrame, order: tuple[str, ...]) -> pd.DataFrame:
    """`pdf` sorted by the order columns; rows usually arrive in order already."""
    if len(pdf) < 2 or not order:
        return pdf
    idx = np.lexsort([pdf[c].to_numpy() for c in reversed(order)])
    if (idx[1:] > idx[:-1]).all():
        return pdf
    return pdf.take(idx).reset_index(drop=True)


def _py(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _py_list(values, kind: str) -> list:
    """An array from pandas, which turns whole numbers beside NULLs into floats."""
    whole = kind in ("array<long>", "array<int>")
    return [None if v is None else int(v) if whole else v for v in map(_py, values)]


def _group_function(processor: KeyedProcessor):
    """The processor as an `applyInPandasWithState` function (state travels with the rows)."""

    def store(state, new_state):
        if new_state is None:
            state.remove()
        else:
            state.update(new_state)

    def run(key, frames, state):
        if isinstance(processor, KeyGroupProcessor):
            yield from processor.process_frames(frames, state.get if state.exists else None, partial(store, state))
            return
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        pdf = _in_order(pdf, processor.order_by)
        stored = state.get if state.exists else None
        new_state, out = processor.process(key[0], pdf, stored)
        store(state, new_state)
        if len(out):
            yield out

    return run


def _key_group(key: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def process_stream(stream: DataFrame, processor: KeyedProcessor, key: str = "key",
                   initial_state: DataFrame | None = None, grouped: bool = True) -> DataFrame:
    """Run `processor` per key over a streaming DataFrame; rows are appended, never revised.

    Keys are handled in groups (see `KeyGroupProcessor`), unless they are few with much
    state each (`grouped=False`).

    Without `initial_state` the processor runs under `applyInPandasWithState`,
    which hands the state over together with the rows.  With
    `initial_state` (columns: key, then the state schema's fields), used to
    seed keys from a saved table or an exported state, or with a
    `PartedProcessor`, it runs under `transformWithStateInPandas`.  Either way
    the state lives in the RocksDB state store under the query checkpoint.
    """
    ship_to_executors(stream.sparkSession)
    use_rocksdb_state(stream.sparkSession)
    src = stream.filter(stream[key].isNotNull())
    parted = isinstance(processor, PartedProcessor)
    if grouped:
        group = _key_group(key, PARTED_KEY_GROUPS if parted else KEY_GROUPS)
        if initial_state is not None:
            fields = [c for c in initial_state.columns if c != key]
            initial_state = initial_state.groupBy(group.alias(GROUP)).agg(
                F.collect_list(F.struct(key, *fields)).alias("_all")).select(
                GROUP, F.col(f"_all.{key}").alias(KEYS), *(f"_all.{c}" for c in fields))
        group_processor = PartedGroupProcessor if parted else KeyGroupProcessor
        src, processor, key = src.withColumn(GROUP, group), group_processor(processor, key), GROUP
    if initial_state is None and not parted:
        return src.groupBy(key).applyInPandasWithState(
            _group_function(processor), processor.output_schema, processor.state_schema, "append", "NoTimeout")
    return src.groupBy(key).transformWithStateInPandas(
        _Adapter(processor), processor.output_schema, "Append", "None",
        initialState=None if initial_state is None else initial_state.groupBy(key))


def run_to_end(stream: DataFrame, output: str | Sink, checkpoint: str) -> None:
    """Process everything available now, appending to `output`.

    `output` is a folder, or a function that starts the query on its own sink.
    The folder sink commits each micro-batch atomically in its metadata log, so a
    restart from `checkpoint` neither loses nor repeats output.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(availableNow=True))
    with state_partitions(stream.sparkSession):
        q = output(writer) if callable(output) else writer.format("parquet").start(output)
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_state(spark: SparkSession, checkpoint: str, key: str = "key") -> DataFrame:
    """The per-key state of a finished processor query, one row per key.

    Columns: the key, then the fields of the processor's state schema.  Works
    for checkpoints of either state API.
    """
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorId = 0").first()["operatorName"]
    if operator.startswith("transformWithState"):
        st, value = spark.read.format("statestore").option("stateVarName", STATE_VAR).load(checkpoint), "value"
    else:
        st, value = spark.read.format("statestore").load(checkpoint), "value.groupState"
    if GROUP not in st.schema["key"].dataType.names:
        return st.select(st["key"][key].alias(key), f"{value}.*")
    columns = st.select(f"{value}.*").columns
    rows = st.select(F.explode(F.arrays_zip(*(F.col(f"{value}.{c}").alias(c) for c in columns))).alias("_row"))
    return rows.select(F.col(f"_row.{KEYS}").alias(key), *(f"_row.{c}" for c in columns if c != KEYS))
