"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

A word here is a stretch of text up to the next space that follows a visible character;
no token of a byte-level vocabulary crosses such a border.  The most frequent
words of the corpus are merged once and compiled into a minimal acyclic
transducer: states that accept the same endings with the same outputs are
shared, and the numbers along a word's arcs add up to the row of its token ids.
Executors map the compiled file into memory.  Every other word is merged
exactly, by rank, where it occurs.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.shared import portions, written
from tidelog.session import new_work_path, ship_package, write_bytes

# How a byte-level vocabulary splits text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space behind other white space: there, tokens may reach across single spaces.
_SPACE_RUN = regex.compile(r"\s ")
PORTION = 1 << 20  # characters that are cut into words at a time
SHORT = 48  # bytes of a part that is merged together with others
LEXICON_WORDS = 1 << 16
CACHED_WORDS = 100_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges, token bytes and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        symbols, ids = _byte_symbols(), model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take in their surroundings")
        self.token_bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        pairs = sorted((left << 32 | right, rank, joined) for (left, right), (rank, joined) in self.merges.items())
        self._pairs, self._ranks = (np.array([p[i] for p in pairs], np.int64) for i in (0, 1))
        self._joined = np.array([joined for _, joined in self.merges.values()], np.int64)  # by rank
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if added else None

    def _merge(self, part: bytes) -> list[int]:
        """Token ids of one part: join the adjacent pair of lowest rank until none is left."""
        ids = [self.byte_ids[b] for b in part]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*m, i) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, joined, i = heapq.heappop(queue)
            j = after[i]
            if j >= n or merges.get((ids[i], ids[j])) != (rank, joined):
                continue  # one of the two has been joined to something else
            k = after[j]
            ids[i], ids[j], after[i] = joined, -1, k
            if k < n:
                before[k] = i
                if m := merges.get((joined, ids[k])):
                    heapq.heappush(queue, (*m, i))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], joined))):
                heapq.heappush(queue, (*m, h))
        return [i for i in ids if i >= 0]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, or a number above all ranks."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], len(self._joined))

    def _merge_all(self, parts: list[bytes]) -> list[bytes]:
        """`_merge` for many short parts at once: each step joins one pair in every part."""
        done = [b""] * len(parts)
        none = len(self._joined)
        size = np.array([len(p) for p in parts], np.int64)
        part = np.flatnonzero(size)
        size = size[part]
        ids = np.array(self.byte_ids)[np.frombuffer(b"".join(parts), np.uint8)]
        start = np.cumsum(size) - size
        rank = np.append(self._rank(ids[:-1], ids[1:]), none) if len(ids) else ids
        rank[start[1:] - 1] = none  # the last token of a part has no right neighbour
        while len(part):
            lowest = np.minimum.reduceat(rank, start)
            ended = lowest == none
            if ended.any():
                kept = np.repeat(~ended, size)
                out, end = ids[~kept].astype("<u4").tobytes(), 4 * np.cumsum(size[ended])
                for i, a, b in zip(part[ended].tolist(), (end - 4 * size[ended]).tolist(), end.tolist(), strict=True):
                    done[i] = out[a:b]
                ids, rank = ids[kept], rank[kept]
                part, size, lowest = part[~ended], size[~ended], lowest[~ended]
                start = np.cumsum(size) - size
                if not len(part):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, size))
            owner = np.searchsorted(start, at, "right") - 1
            at = at[np.diff(owner, prepend=-1) != 0]  # the first such pair of each part
            ids[at] = self._joined[lowest]
            last = at + 2 == start + size
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            ids, rank = ids[kept], rank[kept]
            size = size - 1
            start = np.cumsum(size) - size
            rank[at[last]] = none
            right, left = at[~last], at[at > start]
            rank[right] = self._rank(ids[right], ids[right + 1])
            rank[left - 1] = self._rank(ids[left - 1], ids[left])
        return done

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian 32-bit integers."""
        cut = [SPLIT.findall(w) for w in words]
        distinct = list(set().union(*cut))
        coded = [p.encode("utf-8", "replace") for p in distinct]
        short = [p if len(p) <= SHORT else b"" for p in coded]
        ids = {p: m if len(c) <= SHORT else np.array(self._merge(c), "<u4").tobytes()
               for p, c, m in zip(distinct, coded, self._merge_all(short), strict=True)}
        return [b"".join([ids[p] for p in parts]) for parts in cut]

    def decode(self, ids: bytes) -> str:
        table = self.token_bytes
        return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def words_of(text: str) -> list[str]:
    """Cut a text before its spaces, or by the full pattern where white space runs on; joined, the parts give the text."""
    if _SPACE_RUN.search(text):
        return SPLIT.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + w for w in rest]] if first else [" " + w for w in rest]


# ---------------------------------------------------------------- the lexicon

def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """Compile words with their token ids into a minimal acyclic transducer.

    Words are added in byte order; once a branch cannot grow any more, its
    states are replaced by equal ones seen before.  Each arc carries the number
    of words that sort before those behind it, so the sum along a word is its
    position in the list of outputs.
    """
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    registry: dict[tuple, int] = {}
    arcs: list[tuple[tuple[int, int], ...]] = []
    final: list[bool] = []

    def settle(node: list) -> int:
        """Number of the state equal to this finished node."""
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(arcs)
            final.append(node[0])
            arcs.append(key[1])
        return registry[key]

    path: list[list] = [[False, []]]  # open nodes: final, [(label, state)]
    previous = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([previous, word]))
        while len(path) > shared + 1:
            done = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(done)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    while len(path) > 1:
        done = path.pop()
        path[-1][1].append((previous[len(path) - 1], settle(done)))
    root = settle(path[0])

    behind = [0] * len(arcs)  # words accepted from each state; targets come first
    keys, targets, skipped = [], [], []
    for state, out in enumerate(arcs):
        passed = int(final[state])
        for label, target in out:
            keys.append(state << 8 | label)
            targets.append(target)
            skipped.append(passed)
            passed += behind[target]
        behind[state] = passed
    ends = np.cumsum([0, *[len(ids) for _, ids in words]])
    arrays = [np.array(keys, "<i8"), np.array(targets, "<i8"), np.array(skipped, "<i8"),
              np.array(final, "<i8"), ends.astype("<i8")]
    head = np.array([root, *map(len, arrays)], "<i8")
    return b"".join([head.tobytes(), *[a.tobytes() for a in arrays], *[ids for _, ids in words]])


class Lexicon:
    """A compiled lexicon, mapped into memory from its file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
        head = data[:48].view("<i8").tolist()
        self.root, at, arrays = head[0], 48, []
        for n in head[1:]:
            arrays.append(data[at: at + 8 * n].view("<i8"))
            at += 8 * n
        self.keys, self.targets, self.skipped, self.final, self.ends = arrays
        self.outputs = memoryview(data[at:])

    def look_up(self, words: list[str]) -> list[bytes | None]:
        """Token ids of each word, None where the lexicon lacks it; all words advance together."""
        coded = [w.encode("utf-8", "replace") for w in words]
        found: list[bytes | None] = [None] * len(words)
        if not coded or not len(self.keys):
            return found
        length = np.array([len(w) for w in coded])
        start = np.cumsum(length) - length
        text = np.frombuffer(b"".join(coded), np.uint8)
        alive, state, row = np.arange(len(coded)), np.full(len(coded), self.root), np.zeros(len(coded), np.int64)
        for depth in range(int(length.max()) + 1):
            end = np.flatnonzero((length[alive] == depth) & (self.final[state] == 1))
            at = row[end]
            for i, a, b in zip(alive[end].tolist(), self.ends[at].tolist(), self.ends[at + 1].tolist(), strict=True):
                found[i] = bytes(self.outputs[a:b])
            on = length[alive] > depth
            alive, state, row = alive[on], state[on], row[on]
            if not len(alive):
                break
            key = state << 8 | text[start[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            alive, arc, row = alive[hit], arc[hit], row[hit]
            state, row = self.targets[arc], row + self.skipped[arc]
        return found


def frequent_words(docs: DataFrame, text: str, limit: int) -> DataFrame:
    """The most frequent words of all texts: as many levels of frequency as fit in `limit` words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(words_of(value))
                if len(seen) > 2 * CACHED_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = written(
        docs.select(F.col(text).alias("text")).where("text != ''")
        .mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    # Words of equal count are in or out together, so only the numbers of words per count need an order.
    falling = Window.orderBy(F.desc("n"))
    least = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", F.sum("words").over(falling)).where(
        F.col("so_far") <= limit).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= F.lit(least))


def build_lexicon(docs: DataFrame, text: str, vocabulary: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the corpus's `limit` most frequent words and hand the file to all executors.

    Returns the name under which executors find it.  `limit` bounds what the
    driver holds; rarer words are merged where they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = [r.word for r in frequent_words(docs, text, limit).collect()]
    path = new_work_path(spark, "lexicon") + ".fst"
    write_bytes(spark, path, compile_lexicon(dict(zip(words, Vocabulary(vocabulary).merge_words(words), strict=True))))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


# -------------------------------------------------------- encoding and decoding

class Encoder:
    """Encodes texts on an executor: remembered words, then the lexicon, then merging."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, cached_words: int = CACHED_WORDS):
        self.vocabulary, self.lexicon, self.cached_words = vocabulary, lexicon, cached_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        special = self.vocabulary.special
        cut = [self._cut(t) for t in texts]
        if len(self.known) > self.cached_words:
            self.known = {}
        known = self.known
        new = list(set().union(*cut).difference(known))
        known.update(zip(new, self.lexicon.look_up(new), strict=True))
        unseen = [w for w in new if known[w] is None]
        known.update(zip(unseen, self.vocabulary.merge_words(unseen), strict=True))
        known.update(special)
        return [b"".join(map(known.__getitem__, words)) for words in cut]

    def _cut(self, text: str) -> list[str]:
        pattern, special = self.vocabulary.special_pattern, self.vocabulary.special
        if not pattern or not any(s in text for s in special):
            return words_of(text) if text else []
        return [w for part in pattern.split(text) if part for w in ([part] if part in special else words_of(part))]


@lru_cache(maxsize=2)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, lexicon: str) -> Encoder:
    return Encoder(_vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)))


def _with_columns(df: DataFrame, source: str, added: dict[str, str], convert) -> DataFrame:
    """`df` with the columns `added` (name and type, replacing any so named) made from `source` in portions."""
    kept = [c for c in df.columns if c not in added]
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    inner = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["__source"].map(len, na_action="ignore").fillna(0).to_numpy(np.int64)
            for part in portions(sizes, PORTION):
                rows = batch.iloc[part]
                made = dict(zip(added, convert(rows["__source"].tolist()), strict=True))
                yield rows.drop(columns="__source").assign(**made)

    return inner.mapInPandas(run, schema)


def encode(df: DataFrame, text: str, vocabulary: str, lexicon: str | None = None, ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, as bytes of little-endian 32-bit integers.

    A null or empty text has no tokens (empty bytes).  Strings of special tokens
    in a text become those tokens.  Repeated rows are encoded alike; a column
    already named `ids` is replaced.  `lexicon` names a file from
    `build_lexicon`; without it, one is built from `df`.
    """
    df, name, lexicon = _prepared(df, text, vocabulary, lexicon)
    return _with_columns(df, text, {ids: "binary"}, lambda texts: [_encoder(name, lexicon).encode(texts)])


def encode_and_decode(df: DataFrame, text: str, vocabulary: str, lexicon: str | None = None, ids: str = "ids",
                      decoded: str = "decoded") -> DataFrame:
    """`encode`, with the text that the ids decode to beside them.

    Both happen in the same Python workers, which saves the memory of a second
    set of them and of the ids on their way there.
    """
    df, name, lexicon = _prepared(df, text, vocabulary, lexicon)

    def both(texts: list[str]) -> list[list]:
        encoded = _encoder(name, lexicon).encode(texts)
        return [encoded, [_vocabulary(name).decode(i) for i in encoded]]

    return _with_columns(df, text, {ids: "binary", decoded: "string"}, both)


def _prepared(df: DataFrame, text: str, vocabulary: str, lexicon: str | None) -> tuple[DataFrame, str, str]:
    """`df` without null texts, and the names of both files on the executors."""
    df = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    lexicon = lexicon or build_lexicon(df, text, vocabulary)
    df.sparkSession.sparkContext.addFile(vocabulary)
    return df, os.path.basename(vocabulary), lexicon


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give an empty text."""
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    return _with_columns(df, ids, {text: "string"},
                         lambda rows: [[_vocabulary(name).decode(b"" if r is None else bytes(r)) for r in rows]])
