"""Row-count windows, ingest batches and the progress mark.

Consecutive numbering is the one thing here that is inherently global.  A
window with no partition key would pull every row into one task, so
`global_row_number` numbers rows in two passes: count the rows of each
height bucket (a small table, one row per bucket), turn the counts into
starting offsets with a running sum over that small table, then number rows
inside each bucket, where the sort is bounded by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fees import DEC

# Heights per numbering bucket.
DEFAULT_BUCKET_WIDTH = 10_000


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "row_no",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Number rows from 0 in `order_by` order without a global sort.

    The first ordering column must be integral (a height); rows are bucketed
    by it.  The offsets table has one row per non-empty bucket, so it stays
    small (the height range divided by the width) whatever the row count.
    """
    first = order_by[0]
    bucketed = df.withColumn("_bucket", F.floor(F.col(first) / F.lit(bucket_width)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    w = Window.partitionBy("_bucket").orderBy(*order_by)
    numbered = bucketed.join(offsets, "_bucket").withColumn(
        out, (F.row_number().over(w) - 1 + F.col("_offset")).cast("long")
    )
    return numbered.drop("_bucket", "_offset")


def ordered_positions(df: DataFrame, order_by: Sequence[Column], out: str = "position") -> DataFrame:
    """Positions 1, 2, ... in `order_by` order for any ordering.

    The rows are range-partitioned and sorted by Spark (checkpointed, so the
    partitioning is fixed), each partition's row count gives its starting
    offset through a running sum over the small per-partition table, and a
    row's position is its partition's offset plus its index inside it.
    """
    ordered = df.orderBy(*order_by).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(
        out, (F.col("_offset") + local + 1).cast("long")).drop("_pid", "_mid", "_offset")


def chunk_by_count(
    df: DataFrame,
    order_by: Sequence[str],
    size: int,
    aggs: Sequence[Column] = (),
    group_col: str = "group_no",
) -> DataFrame:
    """Consecutive groups of `size` rows in `order_by` order, the last
    possibly short, with `aggs` per group.  Output: group_no, aggs."""
    if size <= 0:
        raise ValueError("size must be positive")
    numbered = global_row_number(df, order_by, "_row")
    grouped = numbered.withColumn(group_col, F.floor(F.col("_row") / F.lit(size)).cast("long"))
    return grouped.groupBy(group_col).agg(*aggs) if aggs else grouped


def sliding_count_windows(
    df: DataFrame,
    order_by: Sequence[str],
    size: int,
    step: int,
    partial: bool,
    aggs: Sequence[Column],
    window_col: str = "window_no",
) -> DataFrame:
    """Windows of `size` rows starting every `step` rows.

    Row i (from 0) belongs to windows max(0, ceil((i - size + 1) / step))
    through floor(i / step); a step above size leaves rows out.  A window is
    kept when full, or when `partial` and not empty.  Output: window_no,
    `_rows` (row count) and aggs.
    """
    if size <= 0 or step <= 0:
        raise ValueError("size and step must be positive")
    numbered = global_row_number(df, order_by, "_row")
    lo = F.greatest(F.lit(0), F.ceil((F.col("_row") - size + 1) / F.lit(step))).cast("long")
    hi = F.floor(F.col("_row") / F.lit(step)).cast("long")
    # sequence(3, 2) would count down, so rows in no window are dropped first.
    member = numbered.where(lo <= hi).withColumn(window_col, F.explode(F.sequence(lo, hi)))
    out = member.groupBy(window_col).agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return out if partial else out.where(F.col("_rows") == size)


def non_empty_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct heights of blocks declaring at least one transaction, with
    the block's earliest time and declared transaction count."""
    return blocks.where(F.col("num_txs") > 0).groupBy(F.col("height").alias("block_height")).agg(
        F.min(F.col("block_time").cast("timestamp")).alias("block_timestamp"),
        F.max("num_txs").alias("num_txs"),
    )


def batch_of_height(blocks: DataFrame, size: int = 100) -> DataFrame:
    """(block_height, batch_no, block_timestamp) for every non-empty block:
    batches of `size` consecutive non-empty heights, numbered from 0."""
    numbered = global_row_number(non_empty_blocks(blocks), ["block_height"], "_row")
    return numbered.select("block_height", "block_timestamp",
                           F.floor(F.col("_row") / F.lit(size)).cast("long").alias("batch_no"))


def batches(blocks: DataFrame, size: int = 100) -> DataFrame:
    """One row per batch: batch_no, batch_id, block_count, first_height,
    last_height, key (Y/M/D/H of the earliest block time, no zero padding).

    The batch id is derived from the height range, so a retry names the
    same paths.
    """
    b = batch_of_height(blocks, size).groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("block_count"),
        F.min("block_height").alias("first_height"),
        F.max("block_height").alias("last_height"),
        F.min("block_timestamp").alias("first_time"),
    )
    return b.select(
        "batch_no",
        F.concat_ws("-", F.col("first_height").cast("string"), F.col("last_height").cast("string")).alias("batch_id"),
        "block_count", "first_height", "last_height",
        F.date_format("first_time", "yyyy/M/d/H").alias("key"),
    )


def batch_manifest(blocks: DataFrame, tables: dict[str, DataFrame], size: int = 100) -> DataFrame:
    """One row per batch and non-empty table: batch_no, batch_id, table,
    block_count, first_height, last_height, key and rows from that batch."""
    heights = batch_of_height(blocks, size).select("block_height", "batch_no")
    counted = None
    for name, df in tables.items():
        c = df.select("block_height").join(heights, "block_height").groupBy("batch_no").agg(
            F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name))
        counted = c if counted is None else counted.unionByName(c)
    info = batches(blocks, size)
    return counted.join(info, "batch_no").select(
        "batch_no", "batch_id", "table", "block_count", "first_height", "last_height", "key", "rows")


def ingest_progress(blocks: DataFrame, every: int = 100, name: str = "last_known") -> DataFrame:
    """High-water mark: the largest height divisible by `every`, empty
    blocks included; null when there is none.  One row."""
    return blocks.agg(F.max(F.when(F.col("height") % every == 0, F.col("height"))).alias("block_height")) \
        .select(F.lit(name).alias("name"), "block_height")


__all__ = [
    "global_row_number", "ordered_positions", "chunk_by_count", "sliding_count_windows", "non_empty_blocks",
    "batch_of_height", "batches", "batch_manifest", "ingest_progress", "DEC",
]
