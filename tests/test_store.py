"""The fact store: compaction, pointers and what readers see meanwhile."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import schemas
from ledgerflow.sources.files import move_all_over


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def transfers(spark, numbers):
    """Made-up coin transfers, two dates, with empty and null values."""
    values = {
        "hash": F.concat(F.lit("h"), "n"), "block_height": F.col("n"),
        "block_timestamp": F.timestamp_seconds(1_614_600_000 + 86_400 * (F.col("n") % 2)),
        "denom": F.when(F.col("n") % 3 == 0, "").when(F.col("n") % 3 == 1, "nhash")}
    return spark.createDataFrame([(n,) for n in numbers], "n int").select(
        *[values.get(f.name, F.lit("x")).cast(f.dataType).alias(f.name) for f in schemas.fact_schema("coin_transfer")])


def content(store):
    return sorted(map(repr, store.read_fact("coin_transfer").collect()))


def test_files_get_their_final_names_in_place_of_older_ones(spark):
    folder = fresh()
    for name in ("a", "b", "old"):
        with open(f"{folder}/{name}", "w") as out:
            out.write(name)
    move_all_over(spark, [(f"{folder}/a", f"{folder}/old"), (f"{folder}/b", f"{folder}/2021/3/new")])
    assert open(f"{folder}/old").read() == "a" and open(f"{folder}/2021/3/new").read() == "b"
    assert not os.path.exists(f"{folder}/a") and not os.path.exists(f"{folder}/b")
