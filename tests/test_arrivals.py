"""Blocks overtaken by later heights."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import arrivals


@pytest.mark.parametrize("part_rows", [20_000, 7])
def test_overtaking_heights_are_counted_across_parts(spark, monkeypatch, part_rows):
    """Most blocks are late by hours, and many times are equal; made-up rows."""
    monkeypatch.setattr(arrivals, "PART_ROWS", part_rows)
    dice = random.Random(5)
    rows = [(h, dice.randrange(60)) for h in dice.sample(range(1000), 150)]
    blocks = spark.createDataFrame([*rows, (None, 1), (5000, None)], "height bigint, second int").withColumn(
        "received_at", F.timestamp_seconds("second"))
    found = {r.height: r.overtaken_by for r in arrivals.overtaken(blocks, "height", "received_at").collect()}
    assert found == {h: sum(h2 > h and t2 < t for h2, t2 in rows) for h, t in rows}


def test_late_blocks_of_one_hour_are_not_paired(spark):
    """60,000 blocks arrive in reverse within one hour: 1.8 billion pairs."""
    blocks = spark.range(60_000).select("id", F.timestamp_millis(3_000_000 - F.col("id")).alias("received_at"))
    rows = arrivals.overtaken(blocks, "id", "received_at")
    assert rows.agg(F.sum("overtaken_by")).first()[0] == 60_000 * 59_999 // 2
