"""Named account reports: flows, fees, daily totals, watchlists, balances
and paged history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fees import DEC, is_success
from ..functions.ledger import exact_amount
from ..operators import accounts as A
from ..operators import extract as X
from ..operators.flatten import with_block_time
from .context import EXCHANGE, FEE_COLLECTOR, REPORT_DAY, SPAN_END, SPAN_START, Ledger


def transfers_in(spark: SparkSession, root: str, address: str = EXCHANGE,
                 start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Coin transfers received by `address` in [start, end], in time order."""
    return A.transfers_in(Ledger(spark, root).coin_transfer, address, start, end)


def transfers_out(spark: SparkSession, root: str, address: str = EXCHANGE,
                  start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Coin transfers sent by `address` in [start, end], in time order."""
    return A.transfers_out(Ledger(spark, root).coin_transfer, address, start, end)


def fees_paid(spark: SparkSession, root: str, address: str = EXCHANGE,
              start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Fee rows paid by `address` in [start, end]."""
    return A.fees_paid(Ledger(spark, root).fees, address, start, end)


def net_flow(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
             denom: str = "nhash", address: str | None = None) -> DataFrame:
    """Received minus sent per address in one denom over [start, end]."""
    return A.net_flow(Ledger(spark, root).coin_transfer, start, end, denom, address)


def total_fees(spark: SparkSession, root: str, start=SPAN_START, end=SPAN_END,
               denom: str = "nhash", address: str | None = None) -> DataFrame:
    """Fees paid per payer in one denom over [start, end]."""
    return A.total_fees(Ledger(spark, root).fees, start, end, denom, address)


def daily_totals(spark: SparkSession, root: str, side: str = "in", address: str | None = None,
                 denom: str = "nhash") -> DataFrame:
    """Per (address, UTC date) total received or sent in one denom."""
    return A.daily_totals(Ledger(spark, root).coin_transfer, side, address, denom)


def daily_watchlist_report(spark: SparkSession, root: str, day=REPORT_DAY, denom: str = "nhash") -> DataFrame:
    """For one UTC day: net flow and fees of every watched address."""
    L = Ledger(spark, root)
    return A.watchlist_report(L.coin_transfer, L.fees, L.watch_accounts, day, denom)


def watchlist_daily_series(spark: SparkSession, root: str, first_day="2021-03-01",
                           last_day="2021-03-31", denom: str = "nhash") -> DataFrame:
    """Every watched address on every day of a date range, zeros included."""
    L = Ledger(spark, root)
    return A.watchlist_daily_series(L.coin_transfer, L.fees, L.watch_accounts, first_day, last_day, denom)


def daily_balances(spark: SparkSession, root: str, denom: str = "nhash",
                   accounts: Sequence[str] | None = None) -> DataFrame:
    """Per account and active UTC date, the running net flow at day's end."""
    return A.daily_balances(Ledger(spark, root).coin_transfer, denom, accounts)


def account_balances_at_height(spark: SparkSession, root: str, at_height: int | None = None) -> DataFrame:
    """Net position per (address, denom) from transfers up to a height."""
    return A.account_balances(Ledger(spark, root).coin_transfer, at_height)


def page_transfers(spark: SparkSession, root: str, address: str = EXCHANGE, start=SPAN_START,
                   end=SPAN_END, denom: str = "nhash", limit: int = 50, offset: int = 20) -> DataFrame:
    """One page of an account's transfers in one denom, in time order."""
    return A.page_transfers(Ledger(spark, root).coin_transfer, address, start, end, denom, limit, offset)


def _payer_rows(L: Ledger) -> DataFrame:
    """Distinct transactions with payer, success and block time."""
    t = L.distinct_txs.select(
        "tx_hash", F.col("height").alias("block_height"), "payer", "signers",
        is_success("code").alias("success"),
    )
    return with_block_time(t, L.blocks)


def account_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account: transactions paid (and failed), transfers in and out,
    nhash fees paid, first and last height of any of those rows.

    Each source is reduced to one row per address before the three are
    unioned and combined, so nothing wide is shuffled.
    """
    L = Ledger(spark, root)
    zero = F.lit(0).cast("long")
    paid = L.distinct_txs.where(F.col("payer").isNotNull()).groupBy(F.col("payer").alias("address")).agg(
        F.count(F.lit(1)).alias("txs_paid"),
        F.sum(F.when(~is_success("code"), 1).otherwise(0)).cast("long").alias("failed_paid"),
        F.min("height").alias("first_height"), F.max("height").alias("last_height"),
    ).select("address", "txs_paid", "failed_paid", zero.alias("transfers_in"), zero.alias("transfers_out"),
             F.lit(None).cast(DEC).alias("nhash_fees"), "first_height", "last_height")
    ct = L.coin_transfer
    legs = ct.select(F.inline(F.array(
        F.struct(F.col("recipient").alias("address"), F.lit(1).alias("i"), F.lit(0).alias("o"), "block_height"),
        F.struct(F.col("sender").alias("address"), F.lit(0).alias("i"), F.lit(1).alias("o"), "block_height"),
    ))).where(F.col("address").isNotNull())
    moves = legs.groupBy("address").agg(
        F.sum("i").cast("long").alias("transfers_in"), F.sum("o").cast("long").alias("transfers_out"),
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
    ).select("address", zero.alias("txs_paid"), zero.alias("failed_paid"), "transfers_in", "transfers_out",
             F.lit(None).cast(DEC).alias("nhash_fees"), "first_height", "last_height")
    fee = L.fees.where((F.col("fee_denom") == "nhash") & F.col("sender").isNotNull()) \
        .groupBy(F.col("sender").alias("address")).agg(
            F.sum(exact_amount("fee")).alias("nhash_fees"),
            F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
        ).select("address", zero.alias("txs_paid"), zero.alias("failed_paid"), zero.alias("transfers_in"),
                 zero.alias("transfers_out"), "nhash_fees", "first_height", "last_height")
    both = paid.unionByName(moves).unionByName(fee)
    return both.groupBy("address").agg(
        F.sum("txs_paid").cast("long").alias("txs_paid"),
        F.sum("failed_paid").cast("long").alias("failed_paid"),
        F.sum("transfers_in").cast("long").alias("transfers_in"),
        F.sum("transfers_out").cast("long").alias("transfers_out"),
        F.coalesce(F.sum("nhash_fees"), F.lit(0).cast(DEC)).cast(DEC).alias("nhash_fees"),
        F.min("first_height").alias("first_height"), F.max("last_height").alias("last_height"),
    )


def new_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, accounts seen for the first time (as payer, signer,
    sender or recipient), and the running total."""
    L = Ledger(spark, root)
    t = _payer_rows(L).select(
        F.explode(F.array_union(F.array("payer"), F.coalesce("signers", F.array().cast("array<string>"))))
        .alias("address"), "block_timestamp")
    ct = L.coin_transfer.select(F.explode(F.array("sender", "recipient")).alias("address"), "block_timestamp")
    seen = t.unionByName(ct).where(F.col("address").isNotNull())
    first = seen.groupBy("address").agg(F.min("block_timestamp").alias("first_seen"))
    daily = first.groupBy(F.to_date("first_seen").alias("date")).agg(F.count(F.lit(1)).alias("new_accounts"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per calendar day: the running total runs over a table bounded
    # by the number of days, not by the data.
    return daily.withColumn("cumulative", F.sum("new_accounts").over(w).cast("long"))


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the accounts first active in a month, how many are active in each
    later month.  Paying for a transaction, sending and receiving count."""
    L = Ledger(spark, root)
    month = F.trunc("block_timestamp", "month").alias("month")
    paid = _payer_rows(L).select(F.col("payer").alias("account"), month)
    moved = L.coin_transfer.select(F.explode(F.array("sender", "recipient")).alias("account"), month)
    return A.retention(paid.unionByName(moved))


def split_transfer_alerts(spark: SparkSession, root: str, threshold: int = 1_000_000_000, denom: str = "nhash",
                          span: str = "24 hours") -> DataFrame:
    """Transfers that each stay below the alert threshold but reach it together
    with the sender's others of the last day."""
    return A.split_transfers(Ledger(spark, root).coin_transfer, denom, threshold, span)


def fee_reconciliation(spark: SparkSession, root: str, collector: str = FEE_COLLECTOR) -> DataFrame:
    """Per transaction and denom: the fee charged, what the fee collector
    received in it, and the difference.  Either side may be missing."""
    L = Ledger(spark, root)
    zero = F.lit(0).cast(DEC)
    charged = L.fees.select("tx_hash", F.col("fee_denom").alias("denom"), "block_height",
                            exact_amount("fee").alias("charged"), zero.alias("collected"))
    collected = L.coin_transfer.where(F.col("recipient") == collector).select(
        "tx_hash", "denom", "block_height", zero.alias("charged"), exact_amount("amount").alias("collected"))
    total = lambda c: F.coalesce(F.sum(c), zero).cast(DEC).alias(c)
    return charged.unionByName(collected).groupBy("tx_hash", "denom").agg(
        F.min("block_height").alias("block_height"), total("charged"), total("collected"),
    ).withColumn("difference", (F.col("collected") - F.col("charged")).cast(DEC))


def _with_arrival(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """`rows` (block_height, block_timestamp, received_at: first arrival of
    their transaction) with `arrived`, when their block header was there too."""
    headers = blocks.groupBy(F.col("height").alias("block_height"), F.col("block_time").cast("timestamp").alias("block_timestamp")) \
        .agg(F.min("received_at").alias("header_at"))
    both = F.col("received_at").isNotNull() & F.col("header_at").isNotNull()
    return rows.join(headers, ["block_height", "block_timestamp"]).withColumn(
        "arrived", F.when(both, F.greatest("received_at", "header_at")))


def report_restatements(spark: SparkSession, root: str, lag: str = "1 hour", denom: str = "nhash") -> DataFrame:
    """Daily watchlist figures that blocks arriving late have changed.

    A day's report is published `lag` after the day ends, from what had arrived
    before.  One row for each watched address and day whose net flow or fees
    are different now, with the published and the current figures.
    """
    L = Ledger(spark, root)
    came = ("received_at",)
    day = F.to_date("block_timestamp")
    known = F.coalesce(F.col("arrived") < day.cast("timestamp") + F.expr(f"INTERVAL 1 DAY + INTERVAL {lag}"), F.lit(False))
    zero = F.lit(0).cast(DEC)
    transfers = _with_arrival(X.coin_transfers(L.txs, L.blocks, earliest=came).where(F.col("denom") == denom), L.blocks)
    fees = _with_arrival(X.fees(L.txs, L.blocks, L.rules, L.types, earliest=came).where(F.col("fee_denom") == denom), L.blocks)
    flows = A.transfer_legs(transfers.withColumn("day", day).withColumn("known", known), extra=["day", "known"]) \
        .select("address", "day", "known", F.col("delta").alias("flow"), zero.alias("fee"))
    paid = fees.select(F.col("sender").alias("address"), day.alias("day"), known.alias("known"), zero.alias("flow"),
                       exact_amount("fee").alias("fee"))
    def total(column: str, published: bool = False) -> F.Column:
        value = F.when(F.col("known"), F.col(column)) if published else F.col(column)
        return F.coalesce(F.sum(value), zero).cast(DEC)
    figures = (flows.unionByName(paid).join(L.watch_accounts.select("address").distinct(), "address", "left_semi")
               .groupBy("address", "day").agg(
                   total("flow", True).alias("published_net_flow"), total("flow").alias("net_flow"),
                   total("fee", True).alias("published_fees"), total("fee").alias("total_fees"))
               .where("published_net_flow <> net_flow OR published_fees <> total_fees"))
    return L.watch_accounts.select("address", "label").distinct().join(figures, "address").select(
        "address", "label", "day", "published_net_flow", "net_flow", "published_fees", "total_fees")
