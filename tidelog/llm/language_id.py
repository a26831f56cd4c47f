"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
by multiplying their vectors, each permuted by its place; adding up a text's
trigrams gives its profile.  A language's profile is the sum over its training
texts, and a text gets the language whose profile has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.shared import portions
from tidelog.llm.text_hash import mixed
from tidelog.session import ship_package

DIMENSIONS = 1024
UNKNOWN = "und"
_PORTION = 4 << 20
_ROW = 8192  # what a text adds to a portion besides its characters: it has a row of trigram counts
_GRAMS = 8192  # trigram vectors held at a time
_LOOKUP = 1 << 24


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each code point; a code point always gets the same one."""
    words = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return np.unpackbits(mixed(words + np.uint64(1)).view(np.uint8), axis=1).astype(np.int8) * np.int8(2) - np.int8(1)


def _distinct(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and each value's place among them."""
    if bound > _LOOKUP:
        return np.unique(values, return_inverse=True)
    present = np.zeros(bound, bool)
    present[values] = True
    found = np.flatnonzero(present)
    place = np.zeros(bound, np.int64)
    place[found] = np.arange(len(found))
    return found, place[values]


def profiles(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of the trigram vectors of the texts of each group; white space and signs bound words."""
    joined = " ".join(["", *texts, ""])
    codes = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    # Lower case can change a text's length, so borders are counted on what was joined.
    lengths = np.array([len(t.lower()) + 1 for t in texts])
    group = np.concatenate([groups[:1], np.repeat(groups, lengths)])
    codes = np.where(_letters()[codes], codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    codes, group = codes[keep], group[keep]
    out = np.zeros((n_groups, DIMENSIONS), np.float32)
    if len(codes) < 3:
        return out
    letters, code = _distinct(codes, 0x110000)
    n = len(letters)
    grams, gram = _distinct((code[:-2] * n + code[1:-1]) * n + code[2:], n**3)
    group = group[1:-1]
    vectors = _letter_vectors(letters)
    placed = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
    order = np.argsort(gram, kind="stable") if len(grams) > _GRAMS else None
    for at in range(0, len(grams), _GRAMS):
        part = grams[at: at + _GRAMS]
        bound = placed[0][part // n**2] * placed[1][part // n % n] * placed[2][part % n]
        if order is None:
            own, where = gram, group
        else:
            low, high = np.searchsorted(gram, [at, at + len(part)], sorter=order)
            own, where = gram[order[low:high]] - at, group[order[low:high]]
        counts = np.bincount(where * len(part) + own, minlength=n_groups * len(part)).reshape(n_groups, len(part))
        out += counts.astype(np.float32) @ bound.astype(np.float32)
    return out


def learn(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Sum the profiles of all labelled texts by language.

    Rows without text or language are left out.  The driver gets one vector per
    language, whatever the size of the input.
    """
    ship_package(docs.sparkSession)

    def by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in portions(batch["text"].map(len).to_numpy(), _PORTION):
                rows = batch.iloc[part]
                group, names = pd.factorize(rows["lang"])
                for name, profile in zip(names, profiles(rows["text"].tolist(), group, len(names)), strict=True):
                    totals[name] = totals.get(name, 0) + profile.astype(np.float64)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "profile": list(totals.values())})

    sums = (
        docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
        .mapInPandas(by_language, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("profile"))
    )
    return {r.lang: np.array(r.profile) for r in sums.orderBy("lang").collect()}


def identify(docs: DataFrame, known: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add `lang_pred`, the language of each whole text, and `score`, its cosine from 0 to 1.

    A text that is null or has no letter, and any text if no language is known,
    is `und` with score 0.  Ties go to the language that sorts first.  Only the
    text is read; columns already so named are replaced.
    """
    ship_package(docs.sparkSession)
    names = [*known, UNKNOWN]
    matrix = np.array([v / max(np.linalg.norm(v), 1e-9) for v in known.values()]).reshape(len(known), DIMENSIONS)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("")
            best, score = np.full(len(texts), len(known)), np.zeros(len(texts))
            for part in portions(texts.map(len).to_numpy() + _ROW, _PORTION) if len(known) else ():
                own = texts.iloc[part].tolist()
                profile = profiles(own, np.arange(len(own)), len(own)).astype(np.float64)
                cosine = profile @ matrix.T / np.maximum(np.linalg.norm(profile, axis=1), 1e-9)[:, None]
                lettered = np.array([any(map(str.isalpha, t)) for t in own])
                best[part] = np.where(lettered, cosine.argmax(1), len(known))
                score[part] = np.where(lettered, cosine.max(1).clip(0, 1), 0)
            yield pd.DataFrame({"lang_pred": pd.Series([names[i] for i in best], dtype=object), "score": score})

    # Declared nondeterministic only so that a later filter on the answer doesn't compute it twice.
    answer: Column = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col(text))
    taken = ("lang_pred", "score")
    return docs.drop(*taken).withColumn("__answer", answer).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in taken], "__answer.lang_pred", "__answer.score")
