"""Row numbering, count windows, batches and the progress mark."""

from __future__ import annotations

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators import batching as B

from ledger_rows import block, blocks_df


def numbered(spark, n, size, step, partial):
    df = spark.createDataFrame([(i + 1,) for i in range(n)], "v long")
    w = B.sliding_count_windows(df, ["v"], size, step, partial, [F.sort_array(F.collect_list("v")).alias("vs")])
    return [r.vs for r in w.orderBy("window_no").collect()]


def model_windows(n, size, step, partial):
    out, w = [], 0
    while w * step < n:
        rows = list(range(w * step + 1, min(w * step + size, n) + 1))
        if len(rows) == size or (partial and rows):
            out.append(rows)
        w += 1
    return out




def test_sliding_examples(spark):
    assert numbered(spark, 5, 3, 2, True) == [[1, 2, 3], [3, 4, 5], [5]]
    assert numbered(spark, 7, 2, 3, False) == [[1, 2], [4, 5]]


@settings(max_examples=15, deadline=None)
@given(st.integers(1, 25), st.integers(1, 6), st.integers(1, 6), st.booleans())
def test_sliding_matches_model(spark, n, size, step, partial):
    assert numbered(spark, n, size, step, partial) == model_windows(n, size, step, partial)


def test_row_number_across_buckets_matches_sort(spark):
    values = [7, 3, 10_005, 20_000, 3, 99_999, 1, 10_000]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "h long, i long")
    got = [(r.h, r.i, r.n) for r in B.global_row_number(df, ["h", "i"], "n", bucket_width=10).orderBy("n").collect()]
    want = [(h, i, n) for n, (h, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))]
    assert got == want


def test_chunk_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        B.chunk_by_count(spark.range(3), ["id"], 0)


def test_ordered_positions(spark):
    df = spark.createDataFrame([(x,) for x in [5.0, 1.0, 3.0, 3.0]], "r double").withColumn("k", F.monotonically_increasing_id())
    got = [r.r for r in B.ordered_positions(df, [F.col("r").desc(), F.col("k")]).orderBy("position").collect()]
    assert got == [5.0, 3.0, 3.0, 1.0]


def test_manifest_of_106_blocks_in_batches_of_100(spark):
    blocks = blocks_df(spark, [block(h, num_txs=10) for h in range(1, 107)])
    rows = spark.createDataFrame([(h, f"H{h}") for h in range(1, 107)], "block_height long, hash string")
    m = B.batch_manifest(blocks, {"coin_transfer": rows, "fees": rows}, size=100).collect()
    assert len(m) == 4
    assert sorted((r.batch_no, r.block_count) for r in m) == [(0, 100), (0, 100), (1, 6), (1, 6)]


def test_progress_mark(spark):
    blocks = blocks_df(spark, [block(h, num_txs=0) for h in (99, 100, 250, 300, 301)])
    assert B.ingest_progress(blocks).first().block_height == 300
    assert B.ingest_progress(blocks_df(spark, [block(7)])).first().block_height is None
