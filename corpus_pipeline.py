"""Turns raw documents into encoded training text, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is written
before the next stage reads it, so a lost executor or a failed stage costs
that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import encoded
from ledgerflow.llm.jaccard_join import similar_documents
from ledgerflow.llm.mixture import mixed_documents
from ledgerflow.llm.secret_scan import without_secrets
from ledgerflow.llm.stored import stored
from ledgerflow.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity grammar, learned from `labels`, rejects."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Rows are told apart by id and text, so rows that share an id are judged
    apart and repeated rows become one.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in mixed order."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
