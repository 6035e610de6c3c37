"""Named jobs that expose the stored tables and per-block / per-transaction
views of the delivered ledger.

Each job takes (spark, folder, parameters) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fees import (
    DEC,
    charged_fee,
    fee_rule,
    is_success,
    msg_fee_amount,
    msg_fee_event_count,
)
from ..functions.ledger import (
    attr_last,
    block_timestamp,
    coin_amount,
    coin_denom,
    coin_items,
    exact_amount,
    fee_time_text,
    iso_time_text,
    row_hash as hash_of,
)
from ..functions.values import clean_value
from ..operators import extract as X
from ..operators.flatten import explode_events, flatten_events as flatten_op, with_block_time
from .context import FEE_COLLECTOR, Ledger, scratch_dir


# ------------------------------------------------------------ the stored tables

def coin_transfer_extract(spark: SparkSession, root: str) -> DataFrame:
    """One row per coin of each transfer event of successful transactions."""
    return Ledger(spark, root).coin_transfer


def fee_extract(spark: SparkSession, root: str) -> DataFrame:
    """The fee actually charged per transaction, and its payer."""
    return Ledger(spark, root).fees


def marker_transfer_extract(spark: SparkSession, root: str) -> DataFrame:
    """One row per marker Transfer event of successful transactions."""
    return Ledger(spark, root).marker_transfer


def marker_supply_extract(spark: SparkSession, root: str) -> DataFrame:
    """Marker lifecycle events (eight types) in one wide event log."""
    return Ledger(spark, root).marker_supply


def attribute_event_extract(spark: SparkSession, root: str) -> DataFrame:
    """Account attribute Add, Update, Delete and DistinctDelete events."""
    return Ledger(spark, root).attributes


def tx_error_extract(spark: SparkSession, root: str) -> DataFrame:
    """Failed transactions with their error code and module."""
    return Ledger(spark, root).tx_errors


def marker_add_events(spark: SparkSession, root: str) -> DataFrame:
    """Marker Add events - which the built-in tables skip - declared as their
    own event family and stored as a hashed table."""
    L = Ledger(spark, root)
    family = X.EventFamily({L.types.marker("Add"): {"denom": "denom", "amount": "amount",
                                                    "administrator": "administrator"}})
    return X.family_table(L.txs, L.blocks, family)


def run_extractors(spark: SparkSession, root: str, extractors: Mapping[str, X.Extractor] | None = None) -> DataFrame:
    """Run extractors side by side, by default the built-in ones and a
    user-declared family (marker Add).

    Each table is written by a job of its own under its name, so an extractor
    that fails, even while it runs, leaves the others' tables whole.  Returns
    one row per extractor: rows, height range and folder, or the error.
    """
    L = Ledger(spark, root)
    if extractors is None:
        add = X.EventFamily({L.types.marker("Add"): {"denom": "denom", "amount": "amount",
                                                     "administrator": "administrator"}})
        extractors = {**X.builtin_extractors(L.rules, L.types), "marker_add": lambda t, b: X.family_table(t, b, add)}
    folder = scratch_dir(spark, "extracts")
    found = []
    for name, table in X.run_extractors(L.txs, L.blocks, extractors).items():
        path = f"{folder}/{name}"
        try:
            if isinstance(table, Exception):
                raise table
            table.write.parquet(path)
            rows = spark.read.schema(table.schema).parquet(path).agg(
                F.count(F.lit(1)), F.min("block_height"), F.max("block_height")).first()
            found.append((name, *rows, path, None))
        except Exception as error:
            found.append((name, None, None, None, None, str(error)))
    return spark.createDataFrame(
        found, "extractor string, rows bigint, min_height bigint, max_height bigint, path string, error string")


# ------------------------------------------------------------ blocks

def first_delivery(blocks: DataFrame) -> DataFrame:
    """One block row per height: the earliest delivery (ties by text)."""
    return blocks.groupBy("height").agg(
        F.min_by(F.struct("block_time", "num_txs"), F.struct("received_at", "block_time")).alias("b")
    ).select(F.col("height").alias("block_height"), "b.block_time", "b.num_txs")


def normalize_block_times(spark: SparkSession, root: str) -> DataFrame:
    """Per height: the time text as given, its microsecond timestamp and UTC
    date, and the two exact texts that feed row hashes."""
    b = first_delivery(Ledger(spark, root).blocks)
    ts = block_timestamp("block_time")
    return b.select(
        "block_height", "block_time", ts.alias("block_timestamp"), F.to_date(ts).alias("block_date"),
        iso_time_text("block_time").alias("iso_text"), fee_time_text("block_time").alias("fee_text"),
    )


def block_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered height: time, declared count, the distinct transactions
    found there (hashes ordered by position) and whether they are complete.

    The hash list is gathered per height, which a block's byte limit bounds.
    """
    L = Ledger(spark, root)
    b = first_delivery(L.blocks)
    t = L.distinct_txs.groupBy(F.col("height").alias("block_height")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.array_sort(F.collect_list(F.struct("tx_index", "tx_hash"))).alias("_txs"),
    )
    j = b.join(t, "block_height", "left")
    return j.select(
        "block_height", "block_time", block_timestamp("block_time").alias("block_timestamp"), "num_txs",
        F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"),
        F.coalesce(F.transform("_txs", lambda x: x["tx_hash"]), F.array().cast("array<string>")).alias("tx_hashes"),
        (F.coalesce("tx_count", F.lit(0)) == F.col("num_txs")).alias("complete"),
    )


def select_blocks(spark: SparkSession, root: str, start: int = 1, end: int | None = None,
                  skip_empty: bool = True, tx_types: Sequence[str] = ()) -> DataFrame:
    """Heights in [start, end]; with `skip_empty` only those holding a
    transaction, with `tx_types` only those where a transaction has an event
    of a listed type.  Filters on height reach the scan."""
    L = Ledger(spark, root)
    span = F.col("height") >= start
    if end is not None:
        span = span & (F.col("height") <= end)
    b = first_delivery(L.blocks.where(span))
    t = L.distinct_txs.where(span)
    counts = t.groupBy(F.col("height").alias("block_height")).agg(F.count(F.lit(1)).alias("tx_count"))
    out = b.join(counts, "block_height", "left").select(
        "block_height", "block_time", F.coalesce("tx_count", F.lit(0)).cast("long").alias("tx_count"))
    if skip_empty:
        out = out.where(F.col("tx_count") > 0)
    if tx_types:
        types = list(tx_types)
        hits = L.txs.where(span & F.exists("events", lambda e: F.coalesce(e["event_type"].isin(types), F.lit(False)))) \
            .select(F.col("height").alias("block_height")).distinct()
        out = out.join(hits, "block_height", "left_semi")
    return out


# ------------------------------------------------------------ transactions

def _fee_columns(t: DataFrame, unreadable_as_zero: bool, L: Ledger) -> DataFrame:
    msg = msg_fee_amount("events", L.types)
    t = t.withColumn("msg_fee", msg)
    rule_msg = F.coalesce("msg_fee", F.lit(0).cast(DEC)) if unreadable_as_zero else F.col("msg_fee")
    t = t.withColumn("declared_fee", exact_amount("fee_amount", empty_as_zero=False))
    t = t.withColumn("rule", fee_rule(F.col("code"), F.col("fee_height"), rule_msg, L.rules))
    return t.withColumn("charged_fee", charged_fee(F.col("rule"), F.col("gas_wanted"), F.col("declared_fee"), L.rules))


def tx_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct transaction: position, result, gas, declared and charged
    fee (an unreadable message fee counts 0), payer, signer and event counts."""
    L = Ledger(spark, root)
    t = _fee_columns(L.distinct_txs, True, L)
    code = F.coalesce("code", F.lit(0)).cast("long")
    return t.select(
        "tx_hash", F.col("height").alias("block_height"), "tx_index", code.alias("code"),
        (code == 0).alias("success"), "gas_wanted", "gas_used", "declared_fee", "charged_fee", "payer",
        F.size("signers").cast("int").alias("signer_count"), F.size("events").cast("int").alias("event_count"),
        "memo",
    )


def charged_fee_per_tx(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct transaction: the fee rule that applied, the message fee
    it read (null when unreadable) and the fee charged."""
    L = Ledger(spark, root)
    t = _fee_columns(L.distinct_txs, True, L)
    return t.select(
        "tx_hash", "fee_height", is_success("code").alias("success"), "gas_wanted",
        "declared_fee", "msg_fee", "rule", "charged_fee",
        msg_fee_event_count("events", L.types).cast("int").alias("msg_fee_events"),
    )


def fee_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose charged fee differs from the declared one."""
    L = Ledger(spark, root)
    t = _fee_columns(L.distinct_txs, True, L)
    return t.where(~F.col("charged_fee").eqNullSafe(F.col("declared_fee"))).select(
        "tx_hash", "fee_height", "rule", "declared_fee", "charged_fee",
        (F.col("charged_fee") - F.col("declared_fee")).cast(DEC).alias("delta"), "payer",
    )


def row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Content key of each distinct transaction over (tx_hash, height, code,
    payer, memo)."""
    t = Ledger(spark, root).txs
    return t.select("tx_hash", hash_of(["tx_hash", "height", "code", "payer", "memo"]).alias("hash")).distinct()


# ------------------------------------------------------------ events

def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of every distinct transaction, failed ones typed ERROR."""
    L = Ledger(spark, root)
    return flatten_op(L.txs, L.blocks)


def explode_coins(spark: SparkSession, root: str, split: str = "leading") -> DataFrame:
    """One (amount, denom) row per item of every transfer event's coin string."""
    t = Ledger(spark, root).distinct_txs
    ev = explode_events(t, lambda e: e == F.lit("transfer"), success_only=False)
    amount = attr_last("attributes", "amount")
    rows = ev.where(amount.isNotNull()).select(
        "tx_hash", "event_index", F.posexplode(coin_items(amount)).alias("item", "coin"))
    return rows.select(
        "tx_hash", "event_index", F.col("item").cast("int").alias("item"), "coin",
        coin_amount("coin", split).alias("amount"), coin_denom("coin", split).alias("denom"),
    ).distinct()


def clean_attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute of marker and attribute events, raw and cleaned."""
    L = Ledger(spark, root)
    marker, attribute = L.types.marker_prefix, L.types.attribute_prefix

    def keep(t):
        return t.startswith(marker) | t.startswith(attribute)

    ev = explode_events(L.distinct_txs, keep, success_only=False)
    rows = ev.select("tx_hash", "event_index", F.posexplode("attributes").alias("attr_index", "a"))
    return rows.select(
        "tx_hash", "event_index", F.col("attr_index").cast("int").alias("attr_index"),
        F.col("a.key").alias("key"), F.col("a.value").alias("raw"), clean_value("a.value").alias("clean"),
    ).distinct()


def memorialize_requests(spark: SparkSession, root: str,
                         action: str = "memorialize_contract_request") -> DataFrame:
    """`message` events of successful transactions requesting memorialization."""
    L = Ledger(spark, root)
    ev = explode_events(L.distinct_txs, lambda t: t == F.lit("message"), success_only=True)
    ev = ev.where(clean_value(attr_last("attributes", "action")) == action)
    ev = with_block_time(ev, L.blocks)
    return ev.select(
        "tx_hash", "event_index", "block_height", "block_timestamp",
        clean_value(attr_last("attributes", "sender")).alias("sender"),
    ).distinct()


def fee_collector_transfers(spark: SparkSession, root: str, collector: str = FEE_COLLECTOR) -> DataFrame:
    """Coin transfers, flagged when the recipient is the fee collector."""
    ct = Ledger(spark, root).coin_transfer
    return ct.select(
        "hash", "tx_hash", "block_height", "recipient", "sender", "amount", "denom",
        F.coalesce(F.col("recipient") == collector, F.lit(False)).alias("to_collector"),
    )

