"""Named analytics over the fact tables: volumes, rankings, fee revenue,
marker supply, current-state views and approximate dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fees import DEC, MSG_FEE_SCHEMA, is_success, msg_fees_readable
from ..functions.ledger import coin_amount, coin_denom, exact_amount
from ..operators.extract import fee_candidates, fee_row_ok
from ..operators.flatten import explode_events, finish_fact, with_block_time
from .context import Ledger
from .tables import first_delivery

def zero() -> Column:
    """Exact zero."""
    return F.lit(0).cast(DEC)


def _day() -> F.Column:
    return F.to_date("block_timestamp")


def denom_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per denom and UTC day: transfers, exact volume, distinct senders and
    recipients."""
    ct = Ledger(spark, root).coin_transfer
    return ct.groupBy("denom", _day().alias("date")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(exact_amount("amount")), zero()).cast(DEC).alias("volume"),
        F.countDistinct("sender").alias("senders"),
        F.countDistinct("recipient").alias("recipients"),
    )


def top_senders_daily(spark: SparkSession, root: str, denom: str = "nhash", k: int = 10) -> DataFrame:
    """Per UTC day, the k senders of the most `denom`, ties by sender.

    `row_number() <= k` over a per-day window is planned as a group limit:
    each task keeps only its local top k per day before the shuffle.
    """
    ct = Ledger(spark, root).coin_transfer.where((F.col("denom") == denom) & F.col("sender").isNotNull())
    per = ct.groupBy(_day().alias("date"), "sender").agg(
        F.coalesce(F.sum(exact_amount("amount")), zero()).cast(DEC).alias("sent"),
        F.count(F.lit(1)).alias("transfers"),
    )
    w = Window.partitionBy("date").orderBy(F.col("sent").desc(), F.col("sender").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int").alias("rank"), "sender", "sent", "transfers")


def _fee_rows_with_declared(L: Ledger) -> DataFrame:
    c = fee_candidates(L.txs, L.rules, L.types)
    rows = c.where(fee_row_ok()).select(
        "tx_hash", "block_height", F.col("charged").cast("string").alias("fee"), "fee_denom",
        F.col("payer").alias("sender"), "declared")
    return finish_fact(rows, L.blocks, ["tx_hash", "block_height", "block_timestamp", "fee", "fee_denom",
                                        "sender", "declared"],
                       time_text="fee",
                       hash_columns=["tx_hash", "block_height", "block_timestamp", "fee", "fee_denom", "sender"])


def fee_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and fee denom: fee rows, fees charged, fees declared, and
    how many rows the fee rules changed."""
    f = _fee_rows_with_declared(Ledger(spark, root))
    charged = exact_amount("fee")
    return f.groupBy(_day().alias("date"), "fee_denom").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(charged), zero()).cast(DEC).alias("charged"),
        F.coalesce(F.sum("declared"), zero()).cast(DEC).alias("declared"),
        F.sum(F.when(~charged.eqNullSafe(F.col("declared")), 1).otherwise(0)).cast("long").alias("adjusted_rows"),
    )


def failed_tx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, codespace and error code: failures, gas used, and the
    share of that day's distinct transactions."""
    L = Ledger(spark, root)
    errs = L.tx_errors.groupBy(_day().alias("date"), "codespace", "error_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.coalesce(F.sum(F.col("gas_used").cast(DEC)), zero()).cast(DEC).alias("gas_used"),
    )
    txs = with_block_time(L.distinct_txs.select(F.col("height").alias("block_height")), L.blocks)
    per_day = txs.groupBy(_day().alias("date")).agg(F.count(F.lit(1)).alias("_all"))
    return errs.join(per_day, "date", "left").select(
        "date", "codespace", "error_code", "failures", "gas_used",
        (F.col("failures") / F.col("_all")).cast("double").alias("share"))


def marker_net_supply(spark: SparkSession, root: str) -> DataFrame:
    """Per marker denom: minted, burned, net, unreadable amounts, the last
    lifecycle event and the event count."""
    L = Ledger(spark, root)
    ms = L.marker_supply.where(F.col("denom").isNotNull())
    kind = F.regexp_replace("event_type", "^" + L.types.marker_prefix.replace(".", "\\."), "")
    amt = exact_amount("amount", empty_as_zero=False)
    is_mb = kind.isin("Mint", "Burn")
    return ms.groupBy("denom").agg(
        F.coalesce(F.sum(F.when(kind == "Mint", amt)), zero()).cast(DEC).alias("minted"),
        F.coalesce(F.sum(F.when(kind == "Burn", amt)), zero()).cast(DEC).alias("burned"),
        F.sum(F.when(is_mb & amt.isNull(), 1).otherwise(0)).cast("long").alias("bad_amounts"),
        F.max_by(kind, F.struct("block_height", "hash")).alias("last_event"),
        F.count(F.lit(1)).alias("events"),
    ).select("denom", "minted", "burned", (F.col("minted") - F.col("burned")).cast(DEC).alias("net"),
             "bad_amounts", "last_event", "events")


def marker_holder_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per (marker denom, address): received, sent and net from marker
    transfers and withdrawals."""
    L = Ledger(spark, root)
    mt = L.marker_transfer
    amt = exact_amount("amount", empty_as_zero=False)
    moves = mt.select("denom", F.inline(F.array(
        F.struct(F.col("to_address").alias("address"), amt.alias("received"), zero().alias("sent")),
        F.struct(F.col("from_address").alias("address"), zero().alias("received"), amt.alias("sent")),
    )))
    wd = L.marker_supply.where(F.col("event_type") == L.types.marker("Withdraw"))
    coin_amt = exact_amount(coin_amount("coins"), empty_as_zero=False)
    withdrawals = wd.select("denom", F.col("to_address").alias("address"), coin_amt.alias("received"),
                            zero().alias("sent"))
    allm = moves.unionByName(withdrawals).where(
        F.col("address").isNotNull() & F.col("received").isNotNull() & F.col("sent").isNotNull())
    return allm.groupBy("denom", "address").agg(
        F.sum("received").cast(DEC).alias("received"), F.sum("sent").cast(DEC).alias("sent"),
    ).withColumn("net", (F.col("received") - F.col("sent")).cast(DEC))


def counterparty_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per (sender, recipient, denom): transfers, exact amount, active span."""
    ct = Ledger(spark, root).coin_transfer.where(F.col("sender").isNotNull() & F.col("recipient").isNotNull())
    return ct.groupBy("sender", "recipient", "denom").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(exact_amount("amount")), zero()).cast(DEC).alias("amount"),
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
    )


def gas_by_message_type(spark: SparkSession, root: str) -> DataFrame:
    """Gas wanted and used per primary message type of distinct transactions."""
    t = Ledger(spark, root).distinct_txs
    first = F.try_element_at("messages", F.lit(1))
    is_obj = F.coalesce(F.trim(first).startswith("{"), F.lit(False))
    kind = F.when(is_obj, F.get_json_object(first, "$.@type"))
    msg_type = F.coalesce(kind, F.lit("(none)"))
    ratio = F.when(F.col("gas_wanted") != 0, F.col("gas_used") / F.col("gas_wanted"))
    return t.groupBy(msg_type.alias("msg_type")).agg(
        F.count(F.lit(1)).alias("txs"),
        F.sum(F.when(~is_success("code"), 1).otherwise(0)).cast("long").alias("failed"),
        F.coalesce(F.sum(F.col("gas_wanted").cast(DEC)), zero()).cast(DEC).alias("gas_wanted"),
        F.coalesce(F.sum(F.col("gas_used").cast(DEC)), zero()).cast(DEC).alias("gas_used"),
        F.avg(ratio).alias("mean_used_ratio"),
    )


def hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of block time: blocks, empty blocks, transactions,
    events and failed transactions."""
    L = Ledger(spark, root)
    b = first_delivery(L.blocks).withColumn("hour", F.date_trunc("hour", F.col("block_time").cast("timestamp")))
    blocks = b.groupBy("hour").agg(F.count(F.lit(1)).alias("blocks"),
                                   F.sum(F.when(F.col("num_txs") == 0, 1).otherwise(0)).cast("long").alias("empty_blocks"))
    t = L.distinct_txs.select(F.col("height").alias("block_height"), F.size("events").alias("n_ev"),
                              (~is_success("code")).alias("failed"))
    t = t.join(b.select("block_height", "hour"), "block_height")
    txs = t.groupBy("hour").agg(F.count(F.lit(1)).alias("txs"), F.sum("n_ev").cast("long").alias("events"),
                                F.sum(F.col("failed").cast("int")).cast("long").alias("failed"))
    out = blocks.join(txs, "hour", "left")
    return out.select("hour", "blocks", "empty_blocks", F.coalesce("txs", F.lit(0)).cast("long").alias("txs"),
                      F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                      F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))


def approx_distinct_accounts_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct active accounts (HyperLogLog++,
    relative standard deviation `rsd`) and the exact distinct transactions."""
    L = Ledger(spark, root)
    tx = with_block_time(L.distinct_txs.select("tx_hash", F.col("height").alias("block_height"), "payer"), L.blocks)
    payers = tx.select(_day().alias("date"), F.col("payer").alias("address"), F.lit(1).alias("is_tx"))
    ct = L.coin_transfer.select(_day().alias("date"), F.explode(F.array("sender", "recipient")).alias("address"),
                                F.lit(0).alias("is_tx"))
    both = payers.unionByName(ct)
    active = both.where(F.col("address").isNotNull()).groupBy("date").agg(
        F.approx_count_distinct("address", rsd).alias("accounts"))
    exact = tx.groupBy(_day().alias("date")).agg(F.count(F.lit(1)).alias("exact_txs"))
    return active.join(exact, "date", "full").select(
        "date", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce("exact_txs", F.lit(0)).cast("long").alias("exact_txs"))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per denom: transfer count and approximate p25, p50, p75, p99 of the
    all-digit amounts (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    ct = Ledger(spark, root).coin_transfer.where(F.col("amount").rlike(r"\A[0-9]{1,38}\z"))
    amt = F.col("amount").cast(DEC)
    q = F.percentile_approx(amt, [0.25, 0.5, 0.75, 0.99], accuracy)
    out = ct.groupBy("denom").agg(F.count(F.lit(1)).alias("transfers"), q.alias("q"))
    return out.select("denom", "transfers", *[F.col("q")[i].cast(DEC).alias(n)
                                              for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def heavy_hitter_payers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Payers of at least `share` of all distinct transactions.

    Counting is one aggregation with map-side combine, so even a payer of
    a third of all transactions costs one partial count per task; the
    result is exact, which meets any approximation bound.
    """
    t = Ledger(spark, root).distinct_txs.select("payer")
    total = t.count()
    counts = t.groupBy("payer").agg(F.count(F.lit(1)).alias("est_txs"))
    return counts.where(F.col("est_txs") >= F.lit(total * share)).select(
        "payer", "est_txs", (F.col("est_txs") / F.lit(max(total, 1))).cast("double").alias("est_share"))


def message_fee_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, message type and denom of the total: elements, summed
    counts and exact totals of every readable message-fee element;
    unreadable values are counted under '(unreadable)'."""
    L = Ledger(spark, root)
    ev = explode_events(L.distinct_txs, lambda t: t == F.lit(L.types.msg_fees), success_only=True)
    ev = ev.select("tx_hash", "block_height", F.explode("attributes").alias("a"))
    ev = with_block_time(ev.where(F.col("a.key") == "msg_fees"), L.blocks)
    v = F.col("a.value")
    good = ev.where(msg_fees_readable(v)).select(_day().alias("date"),
                                                 F.explode(F.from_json(v, MSG_FEE_SCHEMA)).alias("m"))
    good = good.select("date", F.col("m.msg_type").alias("msg_type"), coin_denom("m.total").alias("denom"),
                       F.col("m.count").alias("count"), exact_amount(coin_amount("m.total")).alias("amt"))
    agg_good = good.groupBy("date", "msg_type", "denom").agg(
        F.count(F.lit(1)).alias("elements"),
        F.coalesce(F.sum(F.expr("try_cast(count AS bigint)")), F.lit(0)).cast("long").alias("count_sum"),
        F.coalesce(F.sum("amt"), zero()).cast(DEC).alias("total"))
    bad = ev.where(~msg_fees_readable(v)).groupBy(_day().alias("date")).agg(
        F.count(F.lit(1)).alias("elements")).select(
        "date", F.lit("(unreadable)").alias("msg_type"), F.lit(None).cast("string").alias("denom"),
        "elements", F.lit(0).cast("long").alias("count_sum"), zero().alias("total"))
    return agg_good.unionByName(bad)


def cosigner_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of different signers of the same transactions.

    The pairs of one transaction are formed from its own signer list, which
    the chain bounds to a handful of signatures, so the output per
    transaction stays small.
    """
    t = Ledger(spark, root).distinct_txs.select("height", F.array_sort(F.array_distinct(
        F.filter("signers", lambda s: s.isNotNull()))).alias("s")).where(F.size("s") > 1)
    pairs = t.select("height", F.explode(F.flatten(F.transform(
        "s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    ))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).alias("together"), F.min("height").alias("first_height"),
        F.max("height").alias("last_height"))
