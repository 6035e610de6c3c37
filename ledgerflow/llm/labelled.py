"""Choosing labelled rows to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id, parts: int, part: int) -> F.Column:
    """Whether a document is kept out of training: by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_texts(docs: DataFrame, chosen: DataFrame, rows: int) -> DataFrame:
    """Texts of at most `rows` of the `chosen` documents (doc_id and labels).

    The ids with the smallest hashes are taken, so the sample is random but
    the same in each run.  Of rows that share an id one is taken, also by its
    hash.  The sample is bounded, hence safe to broadcast and collect.
    """
    few = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit("sample"))).limit(rows)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(few), "doc_id")
            .groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text")))
