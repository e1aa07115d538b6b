"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the corpus tables. All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lineqa.llm import jaccard, language, lines, mixing, packing
from lineqa.llm.queries import word_tokenizer
from lineqa.llm.tables import stored
from lineqa.sources.tables import read_table


def _as_documents(rows: DataFrame) -> DataFrame:
    """Set n_chars to the new length of each text."""
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in rows.columns else rows


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language: null, empty, or without a letter.

    Where no document has a label there are no languages to tell apart, and every text with a letter stays.
    """
    model = language.fit(docs.select("text", "lang"))
    if not model.languages:
        return language.with_letters(docs)
    found = language.predict(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop passages that an earlier document has, and documents that consist of nothing else."""
    return _as_documents(lines.remove_repeated_lines(docs)).where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, that of the smallest id, of every group that shares 80 % of its five-word shingles.

    Ids may repeat or be missing, so rows are told apart by a stored key of their own.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = jaccard.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), 5, 80)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources reach their target weights."""
    return _as_documents(mixing.mixed_texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids into sequences of 2048."""
    return packing.packed_documents(docs, word_tokenizer(), 2048, 0)


STAGES = [
    ("language", keep_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
