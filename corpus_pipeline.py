"""Cleaning a corpus for training, stage by stage, down to packed sequences.

Each stage is a function of (spark, documents, folder) that returns what it
keeps with the columns of ``documents``; the last returns the packing.  ``run``
writes every stage's result as Parquet and reads it back as the next one's
input, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewise.llm import decontamination, minhash, packing, secrets, toxicity
from closewise.session import materialize


# Benchmark items with fewer words than this are common phrases rather than leaks.
MIN_ITEM_WORDS = 5


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the folder's ``labels`` scores below one half."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = _unused(docs, "toxicity_score")
    return toxicity.score(docs, model, out=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the least id.

    Rows are told apart by a number of their own, stored with them, so repeated
    and missing ids lose no text.
    """
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = minhash.near_duplicates(rows.select("row", "doc.text"), "row").select("row", "component_id")
    first = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    kept = rows.join(groups, "row").groupBy("component_id").agg(F.min_by("row", first).alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of the folder's ``benchmark``, and no whole shorter item.

    Items of fewer than ``MIN_ITEM_WORDS`` words are not looked for.
    """
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"),
                                         min_item_words=MIN_ITEM_WORDS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` kept right."""
    before = _unused(docs, "length_before")
    clean = secrets.redact(docs.withColumn(before, F.length("text")))
    n_chars = F.when(F.length("text") != F.col(before), F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.withColumn("n_chars", n_chars.otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
