"""Account reports over the coin_transfer and fees tables.

All sums are exact `decimal(38,0)`.  Per-account aggregates use Spark's
partial (map-side) aggregation, so a hot account - the fee collector
receives a transfer in almost every transaction - is combined inside each
task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fees import DEC
from ..functions.ledger import exact_amount


# Heights per bucket of the running balance (see `daily_balances`).
BALANCE_BUCKET_WIDTH = 10_000


def zero() -> Column:
    """Exact zero."""
    return F.lit(0).cast(DEC)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _in_range(start, end) -> Column:
    """Inclusive time range on block_timestamp."""
    return F.col("block_timestamp").between(_ts(start), _ts(end))


def transfer_legs(transfers: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each transfer as two signed legs: +amount for the recipient, -amount
    for the sender.  Empty amounts count 0; null addresses are dropped."""
    amt = exact_amount("amount")
    legs = transfers.select(
        *extra,
        F.inline(F.array(
            F.struct(F.col("recipient").alias("address"), amt.alias("delta"),
                     amt.alias("received"), zero().alias("sent")),
            F.struct(F.col("sender").alias("address"), (-amt).alias("delta"),
                     zero().alias("received"), amt.alias("sent")),
        )),
    )
    return legs.where(F.col("address").isNotNull())


def transfers_in(transfers: DataFrame, address: str, start, end) -> DataFrame:
    """Transfers received by `address` in [start, end], all denoms, in time order."""
    return transfers.where((F.col("recipient") == address) & _in_range(start, end)) \
        .orderBy("block_timestamp", "hash")


def transfers_out(transfers: DataFrame, address: str, start, end) -> DataFrame:
    """Transfers sent by `address` in [start, end], all denoms, in time order."""
    return transfers.where((F.col("sender") == address) & _in_range(start, end)) \
        .orderBy("block_timestamp", "hash")


def fees_paid(fees: DataFrame, address: str, start, end) -> DataFrame:
    """Fee rows paid by `address` in [start, end], unordered."""
    return fees.where((F.col("sender") == address) & _in_range(start, end))


def _one_address(totals: DataFrame, address: str) -> DataFrame:
    # A global aggregate always yields one row, so an address with no rows
    # still gets its 0.
    return totals.where(F.col("address") == address).agg(F.sum("total").alias("total")) \
        .select(F.lit(address).alias("address"), F.coalesce("total", zero()).alias("total"))


def net_flow(transfers: DataFrame, start, end, denom: str, address: str | None = None) -> DataFrame:
    """Received minus sent in `denom` over [start, end], per address, or for
    one named address (0 when it has no rows).  Self-transfers net to 0."""
    rows = transfers.where((F.col("denom") == denom) & _in_range(start, end))
    legs = transfer_legs(rows)
    if address is not None:
        legs = legs.where(F.col("address") == address)
    totals = legs.groupBy("address").agg(F.coalesce(F.sum("delta"), zero()).alias("total"))
    if address is not None:
        totals = _one_address(totals, address)
    return totals.select(
        "address", _ts(start).alias("start"), _ts(end).alias("end"),
        F.col("total").cast(DEC).alias("total"), F.lit(denom).alias("denom"),
    )


def total_fees(fees: DataFrame, start, end, denom: str, address: str | None = None) -> DataFrame:
    """Sum of fees paid in `denom` over [start, end], per payer or for one payer."""
    rows = fees.where((F.col("fee_denom") == denom) & _in_range(start, end))
    if address is not None:
        rows = rows.where(F.col("sender") == address)
    totals = rows.groupBy(F.col("sender").alias("address")).agg(
        F.coalesce(F.sum(exact_amount("fee")), zero()).alias("total"))
    if address is not None:
        totals = _one_address(totals, address)
    return totals.select(
        "address", _ts(start).alias("start"), _ts(end).alias("end"),
        F.col("total").cast(DEC).alias("total"), F.lit(denom).alias("denom"),
    )


def daily_totals(transfers: DataFrame, side: str, address: str | None = None, denom: str = "nhash") -> DataFrame:
    """Per (address, UTC date) total received (`side='in'`) or sent (`'out'`)
    in `denom`; a day with only other denoms still appears with 0."""
    if side not in ("in", "out"):
        raise ValueError(f"side must be 'in' or 'out', not {side!r}")
    who = "recipient" if side == "in" else "sender"
    rows = transfers.where(F.col(who).isNotNull())
    if address is not None:
        rows = rows.where(F.col(who) == address)
    amt = F.when(F.col("denom") == denom, exact_amount("amount"))
    return rows.groupBy(F.col(who).alias("address"), F.to_date("block_timestamp").alias("date")).agg(
        F.coalesce(F.sum(amt), zero()).cast(DEC).alias("total")
    ).withColumn("denom", F.lit(denom))


def account_balances(transfers: DataFrame, at_height: int | None = None) -> DataFrame:
    """Net position per (address, denom) from all transfers up to `at_height`."""
    rows = transfers if at_height is None else transfers.where(F.col("block_height") <= at_height)
    legs = transfer_legs(rows, extra=["denom"])
    return legs.groupBy("address", "denom").agg(
        F.coalesce(F.sum("received"), zero()).cast(DEC).alias("received"),
        F.coalesce(F.sum("sent"), zero()).cast(DEC).alias("sent"),
    ).withColumn("balance", (F.col("received") - F.col("sent")).cast(DEC))


def _daily_flows(transfers: DataFrame, fees: DataFrame, watch: DataFrame, first_day, last_day, denom: str):
    day = F.to_date("block_timestamp")
    span = day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    addresses = watch.select("address")
    legs = transfer_legs(transfers.where((F.col("denom") == denom) & span).withColumn("day", day), extra=["day"])
    flows = legs.join(addresses, "address", "left_semi").groupBy("address", "day").agg(
        F.sum("delta").alias("net_flow"))
    paid = fees.where((F.col("fee_denom") == denom) & span).select(
        F.col("sender").alias("address"), day.alias("day"), exact_amount("fee").alias("fee"))
    paid = paid.join(addresses, "address", "left_semi").groupBy("address", "day").agg(
        F.sum("fee").alias("total_fees"))
    return flows, paid


def watchlist_daily_series(transfers: DataFrame, fees: DataFrame, watch: DataFrame,
                           first_day, last_day, denom: str = "nhash") -> DataFrame:
    """Daily net flow and fees of every watched address for every date in
    [first_day, last_day]; days without activity give 0."""
    flows, paid = _daily_flows(transfers, fees, watch, first_day, last_day, denom)
    grid = watch.select("address", "label", F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    out = grid.join(flows, ["address", "day"], "left").join(paid, ["address", "day"], "left")
    return out.select(
        "address", "day", "label",
        F.coalesce("net_flow", zero()).cast(DEC).alias("net_flow"),
        F.coalesce("total_fees", zero()).cast(DEC).alias("total_fees"),
    )


def watchlist_report(transfers: DataFrame, fees: DataFrame, watch: DataFrame, day, denom: str = "nhash") -> DataFrame:
    """For one UTC date: net flow and total fees in `denom` of every watched
    address, with its label.  A row at midnight belongs to the day it starts."""
    series = watchlist_daily_series(transfers, fees, watch, day, day, denom)
    return series.select("address", "label", "day", "net_flow", "total_fees", F.lit(denom).alias("denom"))


def daily_balances(transfers: DataFrame, denom: str, accounts: Sequence[str] | None = None,
                   bucket_width: int = BALANCE_BUCKET_WIDTH) -> DataFrame:
    """Per account and UTC date with activity: the running net flow in
    `denom` over the account's rows in (block_height, hash) order, taken
    after its last row that day, with that row's timestamp and height.

    The running sum is exact for any order of dates against heights (a
    height delivered twice with different times included) without a window
    over an account's whole history: rows are grouped by account and height
    bucket, each bucket's running sum starts from the total of the
    account's earlier buckets (a running sum over the small per-bucket
    table), and only one bucket of one account is ever sorted in a task.
    A bucket spans `bucket_width` heights, so its size is bounded by block
    capacity even for the busiest account.
    """
    rows = transfers.where(F.col("denom") == denom)
    legs = transfer_legs(rows, extra=["block_height", "block_timestamp", "hash"])
    if accounts is not None:
        legs = legs.where(F.col("address").isin(list(accounts)))
    legs = legs.select(F.col("address").alias("account"), "delta", "block_height", "block_timestamp", "hash",
                       F.floor(F.col("block_height") / F.lit(bucket_width)).alias("_b"))
    # Bucket totals are summed straight from the legs (combined in each task
    # before a small shuffle); only the running sum inside buckets needs the
    # legs themselves partitioned by (account, bucket).
    per_bucket = legs.groupBy("account", "_b").agg(F.coalesce(F.sum("delta"), zero()).alias("_total"))
    earlier = Window.partitionBy("account").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("account", "_b", F.coalesce(F.sum("_total").over(earlier), zero()).alias("_offset"))
    # RANGE framing: the two legs of a self-transfer share (height, hash) and
    # both count before either row's balance is read.
    inside = Window.partitionBy("account", "_b").orderBy("block_height", "hash") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = legs.select("account", "_b", "block_height", "block_timestamp", "hash",
                           F.coalesce(F.sum("delta").over(inside), zero()).alias("_run"))
    last = windowed.groupBy("account", F.to_date("block_timestamp").alias("date")).agg(
        F.max_by(F.struct("_run", "_b", "block_timestamp", "block_height"),
                 F.struct("block_height", "hash")).alias("last"))
    last = last.select("account", "date", "last.*").join(offsets, ["account", "_b"]).select(
        "account", "date", (F.col("_offset") + F.col("_run")).alias("balance"), "block_timestamp", "block_height")
    return last.select("account", "date", F.col("balance").cast(DEC).alias("balance"),
                       F.col("block_timestamp").alias("timestamp"), F.col("block_height").alias("height"))


def page_transfers(transfers: DataFrame, address: str, start, end, denom: str,
                   limit: int, offset: int = 0, after: tuple | None = None) -> DataFrame:
    """One page of an account's transfers in `denom`, ordered by
    (block_timestamp, hash): rows offset .. offset+limit-1.

    `after` is the (block_timestamp, hash) of the last row that the caller has.
    Rows up to it are left out by a filter that reaches the files, so with it a
    later page reads less than the first, where a large offset reads more.

    Spark plans the ordered offset/limit as a per-partition top-k merged
    once, not a full sort.
    """
    if limit <= 0 or offset < 0:
        raise ValueError("limit must be > 0 and offset >= 0")
    mine = (F.col("sender") == address) | (F.col("recipient") == address)
    rows = transfers.where(mine & (F.col("denom") == denom) & _in_range(start, end))
    if after is not None:
        time, row_hash = after
        rows = rows.where((F.col("block_timestamp") >= F.lit(time))
                          & ((F.col("block_timestamp") > F.lit(time)) | (F.col("hash") > row_hash)))
    is_in = F.col("recipient") == address
    is_out = F.col("sender") == address
    direction = F.when(is_in & is_out, "self").when(is_in, "in").otherwise("out")
    counterparty = F.when(is_in & is_out, F.lit(address)).when(is_in, F.col("sender")).otherwise(F.col("recipient"))
    return rows.select(
        "hash", "block_timestamp", "tx_hash", direction.alias("direction"),
        counterparty.alias("counterparty"), "amount",
    ).orderBy("block_timestamp", "hash").offset(offset).limit(limit)


def retention(activity: DataFrame) -> DataFrame:
    """How many of the accounts first active in a month are active in each
    later one, from `activity` (account, month; repeats don't matter).

    An account's months are gathered as one short list, so accounts are
    shuffled once; all that follows is at most one row a pair of months.
    """
    months = activity.where("account IS NOT NULL").groupBy("account").agg(F.collect_set("month").alias("months"))
    seen = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    seen = seen.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    latest = F.max("month").over(Window.partitionBy())
    cohorts = seen.withColumn("latest", latest).where("cohort = month").select(
        "cohort", F.col("active").alias("cohort_size"), F.explode(F.expr("sequence(cohort, latest, INTERVAL 1 MONTH)")).alias("month"))
    return cohorts.join(seen, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"))


def split_transfers(transfers: DataFrame, denom: str, threshold: int, span: str = "24 hours") -> DataFrame:
    """Transfers below `threshold` that reach it together with the sender's
    other small ones of the `span` before.

    Time is cut into stretches of one span, and each stretch also gets the rows
    of the one before.  Every row then finds its whole window inside its own
    stretch, so a busy sender is spread over as many tasks as it has stretches.
    """
    micros = int(pd.Timedelta(span).total_seconds() * 1_000_000)
    value = exact_amount("amount", empty_as_zero=False)
    small = transfers.where((F.col("denom") == denom) & (value > 0) & (value < F.lit(threshold).cast(DEC))
                            & (F.col("sender") != F.coalesce("recipient", F.lit("")))).select(
        "hash", "sender", "block_height", "block_timestamp", value.alias("value"), F.unix_micros("block_timestamp").alias("at"))
    stretch = F.floor(F.col("at") / micros)
    dealt = small.withColumn("own", stretch).withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    before = Window.partitionBy("sender", "stretch").orderBy("at").rangeBetween(-(micros - 1), Window.currentRow)
    summed = dealt.select("*", F.count(F.lit(1)).over(before).alias("transfers"), F.sum("value").over(before).cast(DEC).alias("total"),
                          F.min("block_timestamp").over(before).alias("window_start"))
    return summed.where((F.col("own") == F.col("stretch")) & (F.col("total") >= F.lit(threshold).cast(DEC))).select(
        "hash", "sender", "block_height", "block_timestamp", "transfers", "total", "window_start")
