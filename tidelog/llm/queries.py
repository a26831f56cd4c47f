"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, page or
neighbour; long results such as token ids or texts are given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import (
    bpe, centroids, exact_dedup, hard_negatives, language_id, line_dedup, main_text, mixing, ngram_join, permutation_index,
    repeated_passages, sharding, warc,
)
from tidelog.llm.shared import finite, text_of

VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, "text", vocabulary_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    chunks = warc.round_trip(_table(spark, data_dir, "pages"))
    return chunks.where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return permutation_index.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def _in_256ths(vector: str) -> Column:
    """The components of a vector in 256ths, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector passes for the next label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").where(finite("embedding")).select(
        "vec_id", label.alias("label"), _in_256ths("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 40, with inertia and a digest of the centroid."""
    vectors = _table(spark, data_dir, "embeddings").where((F.size("embedding") == 64) & finite("embedding")).select(
        "vec_id", _in_256ths("embedding").alias("vector"))
    return centroids.cluster_vectors(vectors, k=40, rounds=5, seed=2).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.sha2(text_of("text"), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte passages seen earlier."""
    return repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("left")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    known = language_id.learn(docs.where(~F.col("held_out")))
    return language_id.identify(docs, known).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of at most 64 MB of text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs)


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without runs of lines seen earlier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed_lines", F.sha2(text_of("text"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.words_taken(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and number of links, on five-word shingles at 0.8."""
    return ngram_join.ngram_links(_table(spark, data_dir, "documents"))
