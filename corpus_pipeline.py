"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, in the columns of the `documents` table, and the
last one returns the place of every piece of text in the training sequences. A stage's result
is written as Parquet before the next one reads it, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort.llm import decontamination, exact_duplicates, near_duplicates, packing, queries, toxicity
from staysort.session import stored


def whole(docs: DataFrame) -> DataFrame:
    """All columns as one, `doc`, so that what an operator adds cannot clash with them."""
    return docs.select(F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = queries.toxicity_model(spark, folder, docs)
    return toxicity.score_toxicity(whole(docs), model, "doc.text").where("predicted = 0").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_duplicates.mark_exact_duplicates(whole(docs), "doc.doc_id", "doc.text").where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with linked fingerprints."""
    prints = near_duplicates.add_fingerprints(whole(docs), "doc.text")
    return near_duplicates.group_near_duplicates(prints, "doc.doc_id").where("kept").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not made of benchmark wording."""
    return decontamination.remove_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(docs.select("doc_id", "text"), queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the whole `documents` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
