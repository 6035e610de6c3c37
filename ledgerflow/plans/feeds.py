"""Stored-history feeds of the three published record kinds: coin
transfers, marker transfers and marker supply events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .context import Ledger

# Published record kinds and the fact table behind each.
STREAM_TABLES = {
    "COIN_TRANSFER": "coin_transfer",
    "MARKER_TRANSFER": "marker_transfer",
    "MARKER_SUPPLY": "marker_supply",
}


def table_of(stream_type: str) -> str:
    """Fact table of a record kind; an unknown kind is an error."""
    try:
        return STREAM_TABLES[stream_type]
    except KeyError:
        raise ValueError(f"unknown stream type {stream_type!r}; expected one of {sorted(STREAM_TABLES)}") from None


def history_of(table: DataFrame, stream_type: str, from_height: int,
               denoms: Sequence[str] = ()) -> DataFrame:
    """Rows at or above `from_height` - and, when `denoms` is not empty, with
    a listed denom (exact; the height bound holds for every denom) - in
    height order, ties by hash.  Each kind keeps its own columns.  Both
    filters reach the scan of a stored table."""
    table_of(stream_type)
    rows = table.where(F.col("block_height") >= from_height)
    if denoms:
        rows = rows.where(F.col("denom").isin(list(denoms)))
    return rows.select(F.lit(stream_type).alias("stream_type"), *table.columns).orderBy("block_height", "hash")


def unified_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Record kinds in one feed: the columns all share, plus one struct for
    each kind with its whole record; exactly one of them is set in a row."""
    feed = None
    for kind, df in tables.items():
        record = F.struct(*[c for c in df.columns if c != "hash"]).alias(table_of(kind))
        rows = df.select(F.lit(kind).alias("stream_type"), "hash", "block_height", "tx_hash", "denom", record)
        feed = rows if feed is None else feed.unionByName(rows, allowMissingColumns=True)
    return feed


def _table(L: Ledger, stream_type: str) -> DataFrame:
    return getattr(L, table_of(stream_type))


def history(spark: SparkSession, root: str, stream_type: str = "COIN_TRANSFER",
            from_height: int = 1) -> DataFrame:
    """Stored rows of one kind from a height on, in height order."""
    return history_of(_table(Ledger(spark, root), stream_type), stream_type, from_height)


def history_by_denom(spark: SparkSession, root: str, stream_type: str = "MARKER_SUPPLY",
                     from_height: int = 8_000_000,
                     denoms: Sequence[str] = ("nhash", "usd.coin", "bond2031")) -> DataFrame:
    """History of one kind limited to a list of denoms."""
    return history_of(_table(Ledger(spark, root), stream_type), stream_type, from_height, denoms)


def unified_feed(spark: SparkSession, root: str) -> DataFrame:
    """Coin transfers, marker transfers and marker supply rows in one feed."""
    L = Ledger(spark, root)
    return unified_records({kind: _table(L, kind) for kind in STREAM_TABLES})
