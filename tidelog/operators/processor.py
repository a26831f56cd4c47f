"""User-written per-key processors with one state value per key.

A processor sees each key's records in order, reads and writes that key's
state, and forwards whatever rows it chooses.  The same processor object runs
in batch (`process_by_key`) and in Structured Streaming
(`tidelog.streaming.process_stream`), where its state lives in Spark's state
store under the query checkpoint.

Processors are vectorised: `process` gets a pandas DataFrame holding a run of
one key's records (already in order) rather than one record at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators import ordered
from tidelog.session import ship_to_executors


# Before any event time.
NEVER = np.iinfo("int64").min


@dataclass(frozen=True)
class StateCarry:
    """How a processor's state carries across offset chunks, in SQL.

    `summary` maps names to aggregates over one chunk's rows; `state_in` gets a
    window over the key's earlier chunks and returns one Column per state
    field (in state-schema order) giving the state a chunk starts from; a
    NULL first field means "no state yet".  Processors that have one can be
    split: chunks of a hot key run in parallel from their carried-in state.
    """

    summary: dict[str, Callable[[], Column]]
    state_in: Callable[[Window], list[Column]]


class KeyedProcessor:
    """Base class.  Subclasses set the schemas and implement `process`.

    state_schema:  DDL of the state value, e.g. ``"count long"``.
    output_schema: DDL of the forwarded rows.
    order_by:      columns giving the record order within a key.
    """

    state_schema: str = ""
    output_schema: str = ""
    order_by: tuple[str, ...] = ("partition", "offset")
    carry: StateCarry | None = None

    def process(self, key, rows: pd.DataFrame, state: tuple | None) -> tuple[tuple | None, pd.DataFrame]:
        """Handle `rows` (one key, in order) given the key's state (None when absent).

        Returns the new state (None removes it) and the rows to forward.
        """
        raise NotImplementedError

    def process_runs(self, keys, starts: np.ndarray, rows: pd.DataFrame, states: list[tuple | None]
                     ) -> tuple[list[tuple | None], list[pd.DataFrame]]:
        """Handle many runs at once: run i has the key `keys[i]`, starts at row `starts[i]`
        and finds the state `states[i]`.  Returns the new states and the output frames.

        The default calls `process` once per run; where most keys have few records, a
        processor that overrides it to handle all rows together is many times faster."""
        after, outs = [], []
        for key, start, end, state in zip(keys, starts, np.append(starts[1:], len(rows)), states, strict=True):
            state, out = self.process(key, rows.iloc[start:end], state)
            after.append(state)
            if len(out):
                outs.append(out)
        return after, outs

    def process_sorted(self, key_col: str, pdf: pd.DataFrame, carried_key, carried_state
                       ) -> tuple[object, tuple | None, list[pd.DataFrame]]:
        """Handle a frame holding runs of several keys, sorted by key and order.

        `carried_state` belongs to `carried_key`, the last key of the previous
        frame, whose run may continue here.  Returns the last key, its state and
        the output frames.
        """
        keys = pdf[key_col].to_numpy()
        if not len(keys):
            return carried_key, carried_state, []
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        states = [carried_state if keys[0] == carried_key else None] + [None] * (len(starts) - 1)
        after, outs = self.process_runs(keys[starts], starts, pdf, states)
        return keys[-1], after[-1], outs

    def process_chunks(self, key_col: str, pdf: pd.DataFrame, state_cols: list[str], carried_run, carried_state
                       ) -> tuple[object, tuple | None, list[pd.DataFrame]]:
        """Handle a frame of chunk runs (sorted by key, partition, chunk, offset) whose
        starting state is given per row in `state_cols` (NULL first field: none).

        `carried_run` / `carried_state` are the last run of the previous frame of
        the same task and its state, for a run that continues here.  Returns the
        last run, its state and the output frames.
        """
        if not len(pdf):
            return carried_run, carried_state, []
        run_id, starts, _ = _chunk_runs(key_col, pdf)
        first = [pdf[c].to_numpy()[starts] for c in state_cols]
        states = [None if pd.isna(s[0]) else tuple(_plain(v) for v in s) for s in zip(*first, strict=True)]
        if run_id(0) == carried_run:
            states[0] = carried_state
        after, outs = self.process_runs(pdf[key_col].to_numpy()[starts], starts, pdf, states)
        return run_id(len(pdf) - 1), after[-1], outs


def timestamps_us(col: pd.Series) -> np.ndarray:
    """Microseconds of a pandas timestamp column (any resolution), on the wall clock
    pandas received; use an epoch-microsecond column (`ts_us`) where the exact
    instant matters across time zones."""
    return col.to_numpy().astype("datetime64[us]").astype("int64")


def event_us(rows: pd.DataFrame) -> np.ndarray:
    """Epoch microseconds of the rows: the `ts_us` column when present (computed by
    Spark with `unix_micros`, independent of the session time zone), else the
    timestamp column."""
    if "ts_us" in rows.columns:
        return rows["ts_us"].to_numpy().astype("int64")
    return timestamps_us(rows["timestamp"])


def unseen(rows: pd.DataFrame, handled: str | None = None) -> tuple[pd.DataFrame, str]:
    """Rows not handled before, and all that is handled now.

    `rows` are sorted by (partition, offset).  `handled` is a JSON object with the
    runs of consecutive offsets handled of each log partition, as first, last, first,
    last and so on: a record that comes after later ones is no re-delivery.  Copies
    within `rows` are kept once.
    """
    done = json.loads(handled) if handled else {}
    part = rows["partition"].to_numpy()
    off = rows["offset"].to_numpy()
    keep = np.ones(len(part), dtype=bool)
    keep[1:] = (part[1:] != part[:-1]) | (off[1:] != off[:-1])
    for p in np.unique(part).tolist():
        own = part == p
        first, last = np.array(done.get(str(p), []), "int64").reshape(-1, 2).T
        if len(first):
            at = np.searchsorted(first, off[own], side="right") - 1
            keep[own] &= (at < 0) | (off[own] > last[at])
        fresh = off[own & keep]
        first, last = np.sort(np.append(first, fresh)), np.sort(np.append(last, fresh))
        gap = first[1:] > last[:-1] + 1
        runs = np.stack([first[np.append(True, gap)], last[np.append(gap, True)]], axis=1)
        done[str(p)] = runs.ravel().tolist()
    return (rows if keep.all() else rows[keep]), json.dumps(done)


def _chunk_runs(key_col: str, pdf: pd.DataFrame):
    """Run boundaries of (key, partition, chunk) in a sorted frame, and a run-id getter."""
    keys = pdf[key_col].to_numpy()
    part = pdf["partition"].to_numpy()
    chunk = pdf[CHUNK].to_numpy()
    n = len(keys)
    new_run = np.ones(n, dtype=bool)
    new_run[1:] = (keys[1:] != keys[:-1]) | (part[1:] != part[:-1]) | (chunk[1:] != chunk[:-1])
    starts = np.flatnonzero(new_run)
    ends = np.concatenate((starts[1:], [n])).astype("int64")

    def run_id(i):
        return (keys[i], int(part[i]), int(chunk[i]))

    return run_id, starts, ends


class CountingProcessor(KeyedProcessor):
    """Counts records per key: each record sets state = state + 1 and forwards
    (key, partition, offset, count, timestamp) with the record's own timestamp.
    Re-deliveries are dropped before."""

    state_schema = "count long"
    output_schema = "key string, partition int, offset long, count long, timestamp timestamp"
    carry = StateCarry(
        summary={
            "_n": lambda: F.count(F.lit(1)),
        },
        state_in=lambda before: [
            F.sum("_n").over(before),
        ],
    )

    def process(self, key, rows, state):
        start = state[0] if state else 0
        n = len(rows)
        part = rows["partition"].to_numpy()
        off = rows["offset"].to_numpy()
        counts = np.arange(start + 1, start + n + 1, dtype="int64")
        out = pd.DataFrame({"key": np.full(n, key, dtype=object), "partition": part, "offset": off,
                            "count": counts, "timestamp": rows["timestamp"].to_numpy()}, copy=False)
        return (int(counts[-1]),), out

    def process_runs(self, keys, starts, rows, states):
        sizes = np.diff(starts, append=len(rows))
        before = np.array([state[0] if state else 0 for state in states], "int64")
        counts = np.arange(1, len(rows) + 1) + np.repeat(before - starts, sizes)
        out = pd.DataFrame({"key": np.repeat(np.asarray(keys, object), sizes), "partition": rows["partition"].to_numpy(),
                            "offset": rows["offset"].to_numpy(), "count": counts,
                            "timestamp": rows["timestamp"].to_numpy()}, copy=False)
        return [(n,) for n in (before + sizes).tolist()], [out]

    def process_sorted(self, key_col, pdf, carried_key, carried_state):
        # Count every run of the frame at once.  Copies are removed by the
        # shuffle in `process_by_key`; any left inside the frame are dropped here.
        pdf = pdf.drop_duplicates([key_col, "partition", "offset"])
        keys = pdf[key_col].to_numpy()
        n = len(keys)
        if n == 0:
            return carried_key, carried_state, []
        starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
        run_start = np.repeat(starts, np.diff(np.concatenate((starts, [n]))))
        counts = np.arange(n, dtype="int64") - run_start + 1
        if carried_state is not None and keys[0] == carried_key:
            counts[: (starts[1] if len(starts) > 1 else n)] += carried_state[0]
        out = pd.DataFrame({
            "key": keys,
            "partition": pdf["partition"].to_numpy(),
            "offset": pdf["offset"].to_numpy(),
            "count": counts,
            "timestamp": pdf["timestamp"].to_numpy(),
        })
        return keys[-1], (int(counts[-1]),), [out]


    def process_chunks(self, key_col, pdf, state_cols, carried_run, carried_state):
        # Every run numbers its rows from its carried-in count; all runs at once.
        n = len(pdf)
        if n == 0:
            return carried_run, carried_state, []
        run_id, starts, ends = _chunk_runs(key_col, pdf)
        run_start = np.repeat(starts, ends - starts)
        base = pdf[state_cols[0]].fillna(0).to_numpy().astype("int64")
        if carried_state is not None and run_id(0) == carried_run:
            base[: ends[0]] = carried_state[0]
        counts = np.arange(n, dtype="int64") - run_start + 1 + base
        part = pdf["partition"].to_numpy()
        off = pdf["offset"].to_numpy()
        out = pd.DataFrame({"key": pdf[key_col].to_numpy(), "partition": part, "offset": off,
                            "count": counts, "timestamp": pdf["timestamp"].to_numpy()}, copy=False)
        return run_id(n - 1), (int(counts[-1]),), [out]


class FirstDeliveryProcessor(KeyedProcessor):
    """Keyed by log partition: forwards each record once, dropping re-deliveries.

    State is the runs of offsets forwarded, of which few are left once all records
    between have come.  Records may arrive in any order.
    """

    state_schema = "handled string"
    output_schema = ("topic string, partition int, offset long, key string, value binary, "
                     "timestamp timestamp")

    def process(self, key, rows, state):
        rows, handled = unseen(rows, state[0] if state else None)
        if not len(rows):
            return state, pd.DataFrame()
        return (handled,), rows[["topic", "partition", "offset", "key", "value", "timestamp"]]


class RunningCountProcessor(KeyedProcessor):
    """Running count per key with the largest event time seen so far for the key.

    Input rows carry `ts_us` (epoch microseconds).  Forwards (key, partition,
    offset, count, ts_us) per record; with ``emit="latest"`` only (key, count,
    ts_us) for the last row of each key per call (one update per key per
    micro-batch).  Re-deliveries are dropped before.
    """

    state_schema = "count long, max_ts_us long"

    def __init__(self, emit: str = "each"):
        self.emit = emit
        self.output_schema = (
            "key string, partition int, offset long, count long, ts_us long"
            if emit == "each" else "key string, count long, ts_us long")

    def process(self, key, rows, state):
        start, max_us = state if state else (0, None)
        n = len(rows)
        part = rows["partition"].to_numpy()
        off = rows["offset"].to_numpy()
        counts = np.arange(start + 1, start + n + 1, dtype="int64")
        us = np.maximum.accumulate(event_us(rows))
        if max_us is not None:
            us = np.maximum(us, max_us)
        new_state = (int(counts[-1]), int(us[-1]))
        if self.emit == "each":
            out = pd.DataFrame({"key": np.full(n, key, dtype=object), "partition": part, "offset": off,
                                "count": counts, "ts_us": us}, copy=False)
        else:
            out = pd.DataFrame({"key": [key], "count": counts[-1:], "ts_us": us[-1:]})
        return new_state, out

    def process_runs(self, keys, starts, rows, states):
        sizes = np.diff(starts, append=len(rows))
        before = np.array([state[0] if state else 0 for state in states], "int64")
        latest = np.array([NEVER if state is None or state[1] is None else state[1] for state in states], "int64")
        counts = np.arange(1, len(rows) + 1) + np.repeat(before - starts, sizes)
        us = pd.Series(event_us(rows)).groupby(np.repeat(np.arange(len(starts)), sizes)).cummax().to_numpy()
        us = np.maximum(us, np.repeat(latest, sizes))
        keys, ends = np.asarray(keys, object), starts + sizes - 1
        if self.emit == "each":
            out = pd.DataFrame({"key": np.repeat(keys, sizes), "partition": rows["partition"].to_numpy(),
                                "offset": rows["offset"].to_numpy(), "count": counts, "ts_us": us}, copy=False)
        else:
            out = pd.DataFrame({"key": keys, "count": counts[ends], "ts_us": us[ends]})
        return list(zip(counts[ends].tolist(), us[ends].tolist(), strict=True)), [out]


class AffineFoldProcessor(KeyedProcessor):
    """Ordered fold acc = (acc * multiplier + value) mod modulus per key; forwards
    (key, folded, records) once per call: the key's latest value and how many
    records it covers.

    State holds the partition, offset and value of every record, as a record that
    arrives late takes its place before later ones: the final value doesn't depend
    on the order of arrival, and re-deliveries don't count.
    """

    state_schema = "records string"
    output_schema = "key string, folded long, records long"

    def __init__(self, value: str, multiplier: int, modulus: int, initial: int = 0):
        self.value, self.m, self.p, self.initial = value, int(multiplier), int(modulus), int(initial)

    def _powers(self, n: int) -> np.ndarray:
        """The first n powers of the multiplier, by doubling."""
        out = np.ones(1, "int64")
        while len(out) < n:
            out = np.concatenate([out, out * pow(self.m, len(out), self.p) % self.p])
        return out[:n]

    def process(self, key, rows, state):
        new = np.stack([rows["partition"], rows["offset"], rows[self.value].astype("int64") % self.p]).astype("int64")
        held = np.array(json.loads(state[0]), "int64") if state else new[:, :0]
        both = np.concatenate([held, new], axis=1)
        _, first = np.unique(both[:2], axis=1, return_index=True)  # in log order
        if len(first) == held.shape[1]:
            return state, pd.DataFrame()
        both = both[:, first]
        powers = self._powers(len(first) + 1)[::-1]
        acc = int((self.initial % self.p * powers[0] + (both[2] * powers[1:] % self.p).sum()) % self.p)
        return (json.dumps(both.tolist()),), pd.DataFrame({"key": [key], "folded": [acc], "records": [len(first)]})


class OrderedFoldProcessor(AffineFoldProcessor):
    """The same fold in a state that doesn't grow with the records: for each log partition
    the last offset, and the records so far as one map acc -> acc * m + v.

    Needs each record once, and every log partition in order of its offsets; the
    partitions may interleave.  A record that comes too late can't take its place any
    more, so it stops the job instead of giving a wrong value.
    """

    state_schema = "partitions string"

    def process(self, key, rows, state):
        held = {int(p): f for p, f in json.loads(state[0]).items()} if state else {}
        partition, offset = rows["partition"].to_numpy(), rows["offset"].to_numpy()
        value = rows[self.value].to_numpy().astype("int64") % self.p
        for part in np.unique(partition).tolist():
            own = partition == part
            last, m, v, n = held.get(part, (-1, 1, 0, 0))
            if offset[own][0] <= last:
                raise ValueError(f"offset {offset[own][0]} of log partition {part} arrived after offset {last}")
            powers = self._powers(int(own.sum()) + 1)[::-1]
            held[part] = (int(offset[own][-1]), m * int(powers[0]) % self.p,
                          int((v * int(powers[0]) + (value[own] * powers[1:] % self.p).sum()) % self.p), n + int(own.sum()))
        acc = self.initial
        for part in sorted(held):
            acc = (acc * held[part][1] + held[part][2]) % self.p
        return (json.dumps(held),), pd.DataFrame({"key": [key], "folded": [acc], "records": [sum(f[3] for f in held.values())]})


def _plain(v):
    return v.item() if hasattr(v, "item") else v


def process_by_key(df: DataFrame, processor: KeyedProcessor, key: str = "key", drop_copies: bool = True,
                   chunk_bits: int | None = ordered.CHUNK_BITS, tasks: int | None = None) -> DataFrame:
    """Run `processor` over a batch DataFrame, key by key, records in order.

    When the processor declares a `carry` (and orders by (partition, offset)),
    each key's records are cut into offset chunks (see `ordered.chunked`),
    every chunk's starting state is computed in SQL from the key's earlier
    chunks, and the chunks run in parallel: a hot key is spread over many
    tasks.  Otherwise one shuffle brings each key into one partition, sorted by
    (key, order), and Arrow batches stream through the processor carrying the
    current key's state across batch boundaries, so memory stays bounded by one
    batch however large a key is.  NULL keys are dropped.  With `drop_copies`,
    records re-delivered with the same key and order columns are seen once.
    `tasks` is the number of tasks for a long log (see `ordered.fitting_tasks`).
    """
    ship_to_executors(df.sparkSession)
    order = list(processor.order_by)
    keyed = df.filter(df[key].isNotNull())
    if processor.carry is not None and order == ["partition", "offset"] and chunk_bits is not None:
        return _process_split(keyed, processor, key, chunk_bits, tasks)
    laid_out = ordered.laid_out(keyed, tasks, key)
    if drop_copies:
        laid_out = laid_out.dropDuplicates([key, *order])
    laid_out = laid_out.sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            current, state, outs = processor.process_sorted(key, pdf, current, state)
            yield from outs

    return laid_out.mapInPandas(run, processor.output_schema)


_STATE_IN = "_state_in_"
CHUNK = ordered.CHUNK


def _process_split(df: DataFrame, processor: KeyedProcessor, key: str, chunk_bits: int, tasks: int | None) -> DataFrame:
    group = [key, "partition"]
    chunks = ordered.chunked(df, group, "offset", chunk_bits, tasks)
    carry = processor.carry
    summary = chunks.groupBy(*group, ordered.CHUNK).agg(*[f().alias(n) for n, f in carry.summary.items()])
    summary = ordered.laid_out(summary, tasks, key) if tasks else summary
    before = (Window.partitionBy(key).orderBy("partition", ordered.CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    names = [c.strip().split()[0] for c in processor.state_schema.split(",")]
    state_cols = [c.alias(f"{_STATE_IN}{n}") for c, n in zip(carry.state_in(before), names)]
    base = summary.select(*group, ordered.CHUNK, *state_cols)
    laid_out = (ordered.join_per_chunk(chunks, base, group)
                .sortWithinPartitions(key, "partition", ordered.CHUNK, "offset"))
    in_cols = [f"{_STATE_IN}{n}" for n in names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_run, state = None, None
        for pdf in batches:
            last_run, state, outs = processor.process_chunks(key, pdf, in_cols, last_run, state)
            yield from outs

    return laid_out.mapInPandas(run, processor.output_schema)
