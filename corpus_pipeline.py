"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir) and gets the documents that
the one before it left, read back from Parquet.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import bpe, language_id, line_dedup, mixing, ngram_join
from tidelog.llm.queries import vocabulary_file
from tidelog.llm.shared import text_of, written


def _with_text_of(docs: DataFrame, columns: list[str]) -> DataFrame:
    """`docs` in the given columns, with the length of the text brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label the documents that have no language yet; those without one (no text, no letters) go.

    If no document has a label to learn from, the others keep theirs as they are."""
    known = language_id.learn(docs)
    if not known:
        return docs.where(text_of("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, known)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete runs of lines seen earlier; documents of which nothing but blanks is left go."""
    left = line_dedup.remove_repeated_lines(docs)
    return _with_text_of(left.where(text_of("text").rlike(mixing.WORD)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    first = ngram_join.ngram_links(numbered, id_column="__row").where("__row = class_id").select("__row")
    return numbered.join(first, "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words from the sources by target weights; each passage taken without a gap is a row."""
    return _with_text_of(mixing.mixed_documents(docs), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; `ids` holds the token ids as little-endian 32-bit integers."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), "text", vocabulary_file())
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
