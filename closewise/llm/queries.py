"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes (spark, folder) and reads ``<table>.parquet`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.llm import (decontamination, fill_in_middle, html_text, languages, licenses, minhash, packing,
                           repeated_bytes, secrets, sentence_dedup, toxicity, vectors)
from closewise.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or whose notice it holds."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    return decontamination.contamination_report(_table(spark, folder, "documents"),
                                                _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels outside a held-out fifth of the ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences, none of which holds two near copies."""
    # rows get a key of their own, stored so that it stays the same, since ids may be missing or repeated
    docs = materialize(_table(spark, folder, "documents").select(
        "doc_id", "source", "text", F.monotonically_increasing_id().alias("row")))
    groups = minhash.near_duplicates(docs, "row", shingle=2)
    # a text without words is in no group, but its exact copies still exclude each other
    cluster = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("digest"))
    rows = docs.select("row", "doc_id", "source", F.octet_length("text").alias("length"), F.xxhash64("text").alias("digest"))
    rows = materialize(rows.join(groups, "row").select("doc_id", "source", "length", cluster.alias("cluster")))
    return packing.pack(rows, F.col("length"), cluster=F.col("cluster"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return sentence_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), shingle=2)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 400-byte strings found elsewhere."""
    cut = repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text that is rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("example.text"), F.col("example.form"))
    return cut.select("doc_id", "example.n", "example.form", "example.prefix_chars", "example.middle_chars",
                      F.sha2("example.text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned outside a held-out fifth of the ids."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.fit(docs.where(~held_out))
    named = languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return named.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
                        "language.rejected")
