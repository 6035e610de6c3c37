"""Jobs that explain differences: fees against collections, held-back fees,
late restatements, attributes at a moment and isolated extractors."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledger_rows import T0, block, blocks_df, event, tx, txs_df
from ledgerflow.functions.fees import EventTypes, FeeRules
from ledgerflow.plans import accounts, state, tables

TYPES, RULES = EventTypes(), FeeRules()
IN_RANGE = RULES.bad_range_low + 1  # here the charge depends on the message fee


def folder(spark, txs, blocks, watched=()):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    txs_df(spark, txs).write.parquet(os.path.join(root, "ledger_txs.parquet"))
    blocks_df(spark, blocks).write.parquet(os.path.join(root, "chain_blocks.parquet"))
    spark.createDataFrame(list(watched), "address string, label string").write.parquet(os.path.join(root, "watch_accounts.parquet"))
    return root


def transfer(amount, to="lx1b", sender="lx1a"):
    return event("transfer", ("recipient", to), ("sender", sender), ("amount", amount))


def test_fees_are_set_against_what_the_collector_received(spark):
    root = folder(spark, [
        tx("A" * 64, 1, [transfer("5000nhash", "lx1fees"), transfer("7usd.coin", "lx1fees")]),
        tx("B" * 64, 2, [transfer("1nhash", "lx1fees")], code=5),
    ], [block(1), block(2)])
    got = {(r.tx_hash[0], r.denom): (r.block_height, int(r.charged), int(r.collected), int(r.difference))
           for r in accounts.fee_reconciliation(spark, root, "lx1fees").collect()}
    assert got == {("A", "nhash"): (1, 5000, 5000, 0), ("A", "usd.coin"): (1, 0, 7, 7), ("B", "nhash"): (2, 5000, 0, -5000)}


def test_only_days_changed_by_late_arrivals_are_restated(spark):
    late = T0 + dt.timedelta(days=3)
    in_time = tx("A" * 64, 1, [transfer("10nhash", "lx1w")])
    rows = [in_time, (*in_time[:-1], late),  # delivered again later: counts from its first arrival
            (*tx("B" * 64, 2, [transfer("4nhash", "lx1w")])[:-1], late),
            tx("C" * 64, 3, [transfer("9nhash", "lx1w")])]  # its header came late
    blocks = [block(1), block(2), block(3, "2021-03-02T05:00:00Z", received=late)]
    root = folder(spark, rows, blocks, [("lx1w", "watched"), ("lx1idle", None)])
    got = {(r.address, str(r.day), int(r.published_net_flow), int(r.net_flow), int(r.total_fees))
           for r in accounts.report_restatements(spark, root).collect()}
    assert got == {("lx1w", "2021-03-01", 10, 14, 0), ("lx1w", "2021-03-02", 0, 9, 0)}
    assert accounts.report_restatements(spark, root, lag="4 days").count() == 0


def test_names_held_just_before_a_transfer(spark):
    def attribute(kind, name, value="v"):
        return event(TYPES.attribute(kind), ("account", "lx1b"), ("name", name), ("value", value), ("owner", "lx1o"))
    def moved(height, letter, *events):
        marker = event(TYPES.marker("Transfer"), ("to_address", "lx1b"), ("denom", "bond"), ("amount", str(height)))
        return tx(letter * 64, height, [*events, marker])
    far = 3_000_000
    txs = [
        moved(1, "A", attribute("Add", "b.lx")),  # own events don't count
        moved(2, "B", attribute("Add", "a.lx")),
        moved(3, "C", attribute("Delete", "b.lx")),
        moved(far, "D"),
    ]
    root = folder(spark, [*txs, txs[1]], [block(h) for h in (1, 2, 3, far)])
    got = {r.tx_hash[0]: r.names for r in state.marker_transfer_attributes(spark, root).collect()}
    assert got == {"A": [], "B": ["b.lx"], "C": ["a.lx", "b.lx"], "D": ["a.lx"]}


def test_an_extractor_that_fails_while_running_leaves_the_others_whole(spark):
    from pyspark.sql import functions as F
    root = folder(spark, [tx("A" * 64, 1, [transfer("1nhash")])], [block(1)])
    rows = lambda t, b: t.select(F.col("height").alias("block_height"))
    got = {r.extractor: r for r in tables.run_extractors(spark, root, {
        "breaks": lambda t, b: rows(t, b).withColumn("x", F.raise_error(F.lit("made to fail")).cast("int")),
        "works": rows}).collect()}
    assert "made to fail" in got["breaks"].error and got["works"].rows == 1
    assert spark.read.parquet(got["works"].path).count() == 1
