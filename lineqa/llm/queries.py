"""Corpus jobs bound to a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lineqa.llm import (
    archives,
    fingerprints,
    jaccard,
    language,
    lines,
    mixing,
    mixture_packing,
    packing,
    token_files,
    topk,
    toxicity,
)
from lineqa.llm.tables import new_folder
from lineqa.sources.tables import read_table


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as possible."""
    packed = packing.packed_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), 2048, 0)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"), 4, 85)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to compact files and report each document as read back."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), new_folder(spark, "ids"), word_tokenizer(), 2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector against all others."""
    vectors = topk.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return topk.top_inner_products(vectors.where("id % 20 = 0"), vectors, 20)


def _remainder(column: str, divisor: int):
    """crc32 of the id as text, modulo a divisor; a missing id gives -1."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(-1))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_remainder("doc_id", 4) != 2).select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", (_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.where(_remainder("doc_id", 3) != 1).select("text", "lang"))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records in ZIP packages and report each record as read back."""
    packages = archives.write_archives(read_table(spark, data_dir, "pages"), new_folder(spark, "warc"))
    return archives.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources at weights 3, 1, 2 takes of every document."""
    return mixing.mixed_documents(read_table(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprints.edit_fingerprints(read_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("n_chars"))
    return lines.remove_repeated_lines(docs).select(
        "doc_id", "text", (F.col("n_chars") - F.length("text")).alias("removed_chars"))


def evenly_mixed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens that each have the corpus's mix of sources."""
    packed = mixture_packing.mixed_sequences(read_table(spark, data_dir, "documents"), byte_tokenizer(), 1024, 0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
