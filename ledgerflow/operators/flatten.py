"""Flattening of delivered blocks and transactions.

Transactions arrive as one row each with their events nested.  Operators
here keep that nesting as long as possible: events are filtered inside the
array (higher-order functions, no shuffle) and only the events an extract
needs are exploded.  Block times are attached to the narrow extracted rows,
so the wide transaction rows are never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fees import is_success
from ..functions.ledger import (
    attrs_as_map,
    block_timestamp,
    fee_time_text,
    iso_time_text,
    packed_hex,
    row_hash,
    unpacked_hex,
)


def row_fingerprint(txs: DataFrame) -> Column:
    """A 64-bit hash that tells differing delivered transactions apart."""
    # A null leaves the hash as it was, so where nulls stand is hashed too.
    nulls = F.array(*[F.col(c).isNull() for c in txs.columns])
    parts = [*txs.columns, nulls]
    if "events" in txs.columns:
        parts.append(F.transform("events", lambda e: F.transform(
            e["attributes"], lambda a: F.array(a["key"].isNull(), a["value"].isNull()))))
    return F.xxhash64(*parts)


def distinct_transactions(txs: DataFrame) -> DataFrame:
    """Distinct delivered transactions: repeated deliveries of one identical
    row collapse; rows that share a hash but differ stay apart.

    Rows are told apart by a fingerprint of all columns, taken where they are
    read.  Only it and the columns that the caller goes on to use are shuffled,
    so events, messages and memos stay put unless they are asked for.
    """
    return (txs.groupBy(row_fingerprint(txs).alias("_fingerprint"))
            .agg(*[F.first(c).alias(c) for c in txs.columns]).drop("_fingerprint"))


def block_times(blocks: DataFrame) -> DataFrame:
    """Distinct (block_height, block_time) pairs of the delivered blocks."""
    return blocks.select(F.col("height").alias("block_height"), "block_time").dropDuplicates()


def with_block_time(rows: DataFrame, blocks: DataFrame, height_col: str = "block_height") -> DataFrame:
    """Attach block time text and timestamp to rows keyed by height.

    Inner join: a row whose height has no delivered block is dropped.  The
    block side is one small row per height; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides
    on height otherwise.
    """
    times = block_times(blocks)
    if height_col != "block_height":
        times = times.withColumnRenamed("block_height", height_col)
    return rows.join(times, height_col, "inner").withColumn(
        "block_timestamp", block_timestamp("block_time")
    )


def indexed_events(events: Column | str = "events") -> Column:
    """Events with their position in the transaction, as event_index."""
    ev = F.col(events) if isinstance(events, str) else events
    return F.transform(
        ev,
        lambda e, i: F.struct(
            i.cast("int").alias("event_index"),
            e["event_type"].alias("event_type"),
            e["attributes"].alias("attributes"),
        ),
    )


def explode_events(
    txs: DataFrame,
    keep: Callable[[Column], Column] | None = None,
    success_only: bool = True,
    tx_cols: Sequence[str] = ("tx_hash", "block_height"),
) -> DataFrame:
    """One row per event of the transactions, optionally only the events
    `keep(event_type)` selects.  The filter runs inside the array, before
    the explode.  Output: tx_cols, event_index, event_type, attributes."""
    t = txs.withColumnRenamed("height", "block_height") if "height" in txs.columns else txs
    if success_only:
        t = t.where(is_success("code"))
    ev = indexed_events("events")
    if keep is not None:
        ev = F.filter(ev, lambda e: keep(e["event_type"]))
        # An event with no type is simply not kept; `exists` must not see a
        # null predicate result.
        t = t.where(F.exists("events", lambda e: F.coalesce(keep(e["event_type"]), F.lit(False))))
    return t.select(*tx_cols, F.explode(ev).alias("ev")).select(
        *tx_cols, "ev.event_index", "ev.event_type", "ev.attributes"
    )


def finish_fact(
    rows: DataFrame,
    blocks: DataFrame | None,
    columns: Sequence[str],
    time_text: str = "iso",
    hash_columns: Sequence[str] | None = None,
    time_as_text: bool = False,
    earliest: Sequence[str] = (),
) -> DataFrame:
    """Give extracted rows their block time and content hash, one row per hash.

    `columns` is the extract column order after `hash`; the row hash runs
    over it with block_timestamp replaced by the exact block time text
    (`iso` or `fee` form); `hash_columns` hashes a subset instead.  With
    `time_as_text`, block_timestamp is that text.  `earliest` names further
    columns of `rows`, outside the hash; each result row has the smallest
    value among the rows it stands for.  Without `blocks`, rows have their
    block_time already.
    """
    moved = not rows.isStreaming and "tx_hash" in columns
    if moved:  # as bytes until the end
        rows = rows.withColumn("tx_hash", packed_hex("tx_hash"))

    def given(c: str, value: Column) -> Column:
        return unpacked_hex(value) if moved and c == "tx_hash" else value

    timed = (rows.withColumn("block_timestamp", block_timestamp("block_time")) if blocks is None
             else with_block_time(rows, blocks))
    text = iso_time_text("block_time") if time_text == "iso" else fee_time_text("block_time")
    parts = [text if c == "block_timestamp" else given(c, F.col(c)) for c in (hash_columns or columns)]
    hashed = timed.withColumn("hash", row_hash(parts))
    if time_as_text:
        hashed = hashed.withColumn("block_timestamp", text)
    if hashed.isStreaming:
        return hashed.select("hash", *columns).distinct()
    # A null and an empty value hash alike, so one hash can stand for several
    # rows; the smallest (nulls first) is kept.  block_height among the keys
    # lets this reuse the join's height partitioning; as the first of them it
    # keeps the rows of a block together, which later steps store smaller.
    rest = [c for c in columns if c != "block_height"]
    row = F.min(F.struct(*rest)).alias("row")
    return (hashed.groupBy("block_height", F.unhex("hash").alias("hash")).agg(row, *[F.min(c).alias(c) for c in earliest])
            .select(F.hex("hash").alias("hash"),
                    *[F.col("block_height") if c == "block_height" else given(c, F.col("row")[c]).alias(c) for c in columns],
                    *earliest))


def flatten_events(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """One row per event of each distinct transaction, in order.

    Every event of a failed transaction is typed `ERROR`; the given type is
    kept as original_type.  Attributes become a map in which the last value
    of a repeated key wins; nothing is decoded.
    """
    t = distinct_transactions(txs).withColumnRenamed("height", "block_height")
    rows = t.select(
        "tx_hash", "block_height", "code",
        F.posexplode("events").alias("event_index", "ev"),
    )
    rows = with_block_time(rows, blocks)
    return rows.select(
        "tx_hash", "block_height", "block_timestamp",
        F.col("event_index").cast("int").alias("event_index"),
        F.when(is_success("code"), F.col("ev.event_type")).otherwise(F.lit("ERROR")).alias("event_type"),
        F.col("ev.event_type").alias("original_type"),
        attrs_as_map("ev.attributes").alias("attrs"),
    )
