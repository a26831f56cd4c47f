"""The corpus operators against plain single-machine versions on small, odd inputs.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest

from tidelog.llm import (
    bpe, components, exact_dedup, language_id, line_dedup, main_text, mixing, ngram_join, permutation_index, queries,
    repeated_passages, sharding, warc,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, keep_id string, count int"  # the last two clash with names used by operators
ODD = [None, "", " \n ", "x", "x", "a b c d e f", "a" * 1000, "ab" * 300, "é" * 60, "<|endoftext|> it's  3½ \n\n x"]


def made_up(seed: int, n: int = 120) -> list[tuple]:
    rnd = random.Random(seed)
    lines = [" ".join(rnd.choice("ab cdé fg".split()) + str(rnd.randrange(40)) for _ in range(rnd.randrange(1, 70)))
             for _ in range(25)]
    texts = ["\n".join(rnd.choice(lines) for _ in range(rnd.randrange(1, 6))) for _ in range(n)]
    texts += [re.sub("a1", "zz", t, count=1) for t in texts[:n // 3]]
    return [(i, t, "clash", 1) for i, t in enumerate(texts + ODD)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(3), SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_bpe_equals_the_tokenizer_library(docs, texts):
    from tokenizers import Tokenizer

    path = queries.vocabulary_file()
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, "text", path)
    for r in bpe.decode(encoded, path, text="decoded").collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_equals_the_tokenizer_library_on_runs_of_white_space(spark):
    from tokenizers import Tokenizer

    path, rnd = queries.vocabulary_file(), random.Random(11)
    parts = [" ", " ", " ", "\u00a0", "\t", "\n", "\r\n", "\u2003", "a", "b's", "12", "é", ".", "word", "日本", "\x1f"]
    texts = ["a \u00a0 \u00a0 b", *["".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 30))) for _ in range(3000)]]
    library = Tokenizer.from_file(path)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_and_decode(df, "text", path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, repr(texts[r.doc_id])
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_shares_states_and_gives_ids_back(tmp_path):
    entries = {w: w.upper().encode() for w in ("walking", "talking", "walked", "talked", "walk", "é", "")}
    path = tmp_path / "words.fst"
    path.write_bytes(bpe.compile_lexicon(entries))
    lexicon = bpe.Lexicon(str(path))
    assert lexicon.look_up([*entries, "wal", "walks"]) == [*entries.values(), None, None]
    assert len(lexicon.keys) < sum(len(w.encode()) for w in entries) / 1.5


def test_exact_duplicates(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_exact_duplicates_keep_one_of_fully_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup.exact_duplicates(df).collect()
    assert sum(r.kept for r in rows) == 2 and len(rows) == 4


def without_repeated_runs(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    """Every text without its runs of 50 words or more that begin earlier, and how many lines went."""
    seen: set[tuple] = set()
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        full = [(k, line, n) for k, line in enumerate(lines) if (n := len(WORDS.findall(line)))]
        gone: set[int] = set()
        for a in range(len(full)):
            total = 0
            for b in range(a, len(full)):
                total += full[b][2]
                if total >= 50:
                    run = tuple(line for _, line, _ in full[a:b + 1])
                    if run in seen:
                        gone |= set(range(full[a][0], full[b][0] + 1))
                    seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)
    return expected


def test_repeated_lines(docs, texts):
    expected = without_repeated_runs(texts)
    rows = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.text or "", r.n_removed_lines) for r in rows} == expected
    assert sum(r.n_removed_lines for r in rows) > 10


def test_repeated_runs_go_whole(spark):
    long, short, other = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 20), ("c", 70)))
    rnd = random.Random(5)
    texts = {0: f"{long}\n{short}\n{other}", 1: f"x\n{long}\n\n{short}\ny", 2: f"{short}\n \n{other}\n\n{long}"}
    texts |= {i: "\n".join(rnd.choice([long, short, other, short[:40], "z", "", " "]) for _ in range(rnd.randrange(1, 9)))
              for i in range(3, 60)}
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in rows} == without_repeated_runs(texts)
    assert next(r.text for r in rows if r.doc_id == 1) == "x\ny"


def test_repeated_passages(docs, texts):
    seen: set[bytes] = set()
    expected = {}
    for i, text in texts.items():
        data = text.encode()
        covered = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                covered[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        expected[i] = bytes(b for b, c in zip(data, covered, strict=True) if not c)
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.left) for r in rows} == expected
    for r in rows:
        assert r.n_bytes - len(r.left) == sum(s.length for s in r.removed)


@pytest.mark.parametrize("block", [20, 512])
def test_ngram_links(docs, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    grams = {}
    for i, text in texts.items():
        words = WORDS.findall(text)
        grams[i] = set(zip(*[words[k:] for k in range(min(5, len(words)))], strict=False)) if words else set()
    near = {i: [j for j in grams if j != i and grams[i] and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])]
            for i in grams}
    least = {}
    for i in grams:
        reached, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        least[i] = min(reached)
    rows = ngram_join.ngram_links(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in rows) == [(i, least[i], len(near[i])) for i in sorted(grams)]
    assert sum(map(len, near.values())) > 20


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (9, 9), (3, 7), (10, 11), (12, 11)], "a long, b long")
    assert sorted(map(tuple, components.components(edges).collect())) == [
        (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (7, 1), (10, 10), (11, 10), (12, 10)]


def test_languages_of_held_out_documents(spark, sf_medium):
    rows = queries.document_languages(spark, sf_medium).join(
        spark.read.parquet(f"{sf_medium}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_texts_without_letters_have_no_language(docs):
    known = language_id.learn(docs.selectExpr("text", "'aa' as lang"))
    found = {r.text: (r.lang_pred, r.score) for r in language_id.identify(docs, known).collect()}
    assert found[None] == found[""] == found[" \n "] == ("und", 0.0)
    assert all(p == "aa" and 0 <= s <= 1 for t, (p, s) in found.items() if t and t.strip())
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_shards_fit_their_limit(docs, texts):
    rows = sharding.assign_shards(docs, limit=3000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes: dict[str, int] = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + len(texts[r.doc_id].encode())
    assert all(r.shard_bytes == sizes[r.shard] for r in rows) and max(sizes.values()) <= 3000
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_mix_comes_near_its_targets(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    rows = mixing.words_taken(docs).collect()
    assert sorted(rows) == sorted(mixing.words_taken(docs).collect())
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_target: dict[tuple, int] = {}
    for r in rows:
        by_target[r.source_size, r.target] = by_target.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(taken - target) <= 0.02 * target + 64 for (_, target), taken in by_target.items())


def test_mix_does_not_depend_on_file_splits(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    one, nine = (sorted(mixing.words_taken(docs.repartition(n)).collect()) for n in (1, 9))
    assert one == nine


def test_draws_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD", 64)
    rows = spark.range(40000).selectExpr("id as row", "hash(id) as place", "'s' as source", "5L as size")
    _, taken = mixing.mix(rows)
    table = mixing._sources(rows)
    draws = mixing._draws(rows, table, 17)
    assert draws.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert taken.selectExpr("sum(words)").first()[0] == pytest.approx(300000, abs=mixing.BLOCK)


def test_mixed_documents_hold_the_words_taken(docs, texts):
    named = docs.selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, 's' || doc_id % 3) as source")
    taken = {r.doc_id: r.taken for r in mixing.words_taken(named).collect()}
    words: dict[int, int] = {}
    for r in mixing.mixed_documents(named).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(WORDS.findall(r.text))
        assert r.text in texts[r.doc_id]  # nothing is joined over a gap
    assert words == {i: n for i, n in taken.items() if n}


def test_permutation_is_one():
    for n in (1, 2, 5, 1000):
        places = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 7))
        assert sorted(places.tolist()) == list(range(n))


def test_warc_round_trip(spark):
    rnd = random.Random(1)
    long = "".join(rnd.choice("abcdé") for _ in range(3 * warc.CHUNK))
    pages = {1: "x", 2: "x", 3: None, 4: "", 5: long, 6: "y\r\n\r\nWARC/1.1", 7: long}
    df = spark.createDataFrame([(i, f"http://e.org/{i} \n", t) for i, t in pages.items()], "page_id long, url string, html string")
    rows = warc.round_trip(df).orderBy("record_id", "chunk").collect()
    last = {int(r.record_id): r for r in rows if r.last}
    for i, text in pages.items():
        data = (text or "").encode()
        keeper = max(j for j, t in pages.items() if (t or "") == (text or ""))
        assert last[i].payload_bytes == len(data)
        assert last[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert last[i].refers_to == (None if i == keeper else str(keeper))
        if i == keeper:
            assert b"".join(bytes(r.data) for r in rows if r.record_id == str(i)) == data
    assert max(len(r.data) for r in rows) <= warc.CHUNK


def test_neighbours(spark, sf_medium):
    vectors = spark.read.parquet(f"{sf_medium}/embeddings.parquet")
    table = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect()}
    ids = np.array(sorted(table))
    matrix = np.stack([table[i] for i in ids])
    odd = [(-1, None), (-2, []), (-3, [0.0] * 64), (-4, [float("nan")] * 64), (-5, [None] * 64), (-6, [1.0, 2.0])]
    extended = vectors.select("vec_id", "embedding").unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    rows = permutation_index.search(extended, extended.where("vec_id % 10 = 0")).collect()
    hits = 0
    for query in {r.query_id for r in rows}:
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        distance = np.sqrt(((matrix - table[query]) ** 2).sum(1))
        distance[ids == query] = np.inf
        hits += len({r.vec_id for r in found} & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
        assert [r.score for r in found] == pytest.approx([distance[ids == r.vec_id][0] for r in found], abs=1e-12)
    assert hits / len(rows) > 0.9


NAMES = ["id", "version", "cell", "row", "n", "place", "part", "hash", "line", "bucket", "first", "words"]


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, line_dedup.remove_repeated_lines, repeated_passages.remove_repeated_passages,
    ngram_join.ngram_links, sharding.assign_shards, mixing.words_taken, mixing.mixed_documents,
    lambda d: bpe.encode_and_decode(d, "text", queries.vocabulary_file()),
    lambda d: language_id.identify(d, language_id.learn(d.selectExpr("text", "'aa' as lang"))),
    lambda d: main_text.main_text(d, "text"), lambda d: warc.round_trip(d, "doc_id", "source", "text").where("last")])
def test_extra_columns_with_clashing_names(spark, operator):
    rows = [(i, f"line {i % 7}\n" * 9, "s", *[i] * len(NAMES)) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in NAMES))
    assert len(operator(df).collect()) >= 20


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, line_dedup.remove_repeated_lines, repeated_passages.remove_repeated_passages,
    ngram_join.ngram_links, sharding.assign_shards, lambda d: mixing.words_taken(d.withColumnRenamed("keep_id", "source")),
    lambda d: bpe.encode(d, "text", queries.vocabulary_file()),
    lambda d: warc.round_trip(d, "doc_id", "keep_id", "text"),
    lambda d: permutation_index.search(*[d.selectExpr("doc_id as vec_id", "array(1.0) as embedding")] * 2)])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_runs_on_odd_documents(spark, odd_dir):
    import sys

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline

    assert corpus_pipeline.run(spark, odd_dir).where("n_tokens > 0").count() > 500


def test_documents_stay_where_no_language_is_labelled(spark):
    import sys

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "12 - 3", None), (3, None, None), (4, "é", None)],
                                 "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in left) == [(1, None), (4, None)]
