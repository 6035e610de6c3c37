"""Named jobs on a ledger small enough to work out by hand.

All addresses, hashes and amounts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from ledgerflow.functions.fees import EventTypes
from ledgerflow.plans import analytics, tables
from ledger_rows import block, blocks_df, event, tx, txs_df

A, B, C, D = (letter * 64 for letter in "ABCD")
FIRST, SECOND = dt.date(2021, 3, 1), dt.date(2021, 3, 2)


@pytest.fixture(scope="module")
def folder(spark):
    """lx1a pays lx1b, lx1b pays lx1c, lx1c pays lx1d; one delivery repeats and one transaction fails."""
    types = EventTypes()

    def pay(sender, recipient, amount):
        return event("transfer", ("recipient", recipient), ("sender", sender), ("amount", amount))

    def marker(kind, *pairs):
        return event(types.marker(kind), ("denom", '"m"'), *pairs)

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    blocks = [block(100, "2021-03-01T10:00:00Z"), block(200, "2021-03-01T10:30:00Z", num_txs=2), block(300, "2021-03-02T11:00:00Z")]
    first = tx(A, 100, [pay("lx1a", "lx1b", "5nhash")], payer="lx1a")
    txs = [first, first,
           tx(B, 200, [pay("lx1b", "lx1c", "3nhash,2usd.coin"), marker("Mint", ("amount", '"9"')), marker("Add", ("amount", '"1"'))],
              payer="lx1b"),
           tx(C, 200, [pay("lx1a", "lx1c", "7nhash")], code=5, payer="lx1a", tx_index=1),
           tx(D, 300, [pay("lx1c", "lx1d", "1nhash"), marker("Transfer", ("amount", '"4"'), ("to_address", '"lx1d"'))], payer="lx1c")]
    blocks_df(spark, blocks).write.parquet(os.path.join(path, "chain_blocks.parquet"))
    txs_df(spark, txs).write.parquet(os.path.join(path, "ledger_txs.parquet"))
    spark.createDataFrame([("lx1c", "Carol")], "address string, label string").write.parquet(os.path.join(path, "watch_accounts.parquet"))
    return path


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_events_keep_their_order_and_failures_are_marked(spark, folder):
    found = tables.flatten_events(spark, folder)
    mint, add, moved = (EventTypes().marker(k) for k in ("Mint", "Add", "Transfer"))
    assert rows(found, "tx_hash", "event_index", "event_type") == [
        (A, 0, "transfer"), (B, 0, "transfer"), (B, 1, mint), (B, 2, add), (C, 0, "ERROR"), (D, 0, "transfer"), (D, 1, moved)]
    assert found.where("event_type = 'ERROR'").first().attrs == {"recipient": "lx1c", "sender": "lx1a", "amount": "7nhash"}
    assert rows(tables.marker_add_events(spark, folder), "tx_hash", "denom", "amount") == [(B, "m", "1")]


FEED = [("COIN_TRANSFER", 100, A, "nhash"), ("COIN_TRANSFER", 200, B, "nhash"), ("COIN_TRANSFER", 200, B, "usd.coin"),
        ("COIN_TRANSFER", 300, D, "nhash"), ("MARKER_SUPPLY", 200, B, "m"), ("MARKER_TRANSFER", 300, D, "m")]


def test_daily_and_approximate_reports(spark, folder):
    fees = analytics.fee_revenue_daily(spark, folder).selectExpr("date", "rows", "int(charged) AS charged", "adjusted_rows")
    assert rows(fees, "*") == [(FIRST, 3, 15000, 0), (SECOND, 1, 5000, 0)]
    assert rows(analytics.approx_distinct_accounts_daily(spark, folder), "date", "accounts", "exact_txs") == [(FIRST, 3, 3), (SECOND, 2, 1)]
    quantiles = analytics.approx_amount_quantiles(spark, folder).selectExpr("denom", "int(p25) AS p25", "int(p50) AS p50", "int(p99) AS p99")
    assert rows(quantiles, "*") == [("nhash", 1, 3, 5), ("usd.coin", 2, 2, 2)]
    assert rows(analytics.heavy_hitter_payers(spark, folder), "payer", "est_txs") == [("lx1a", 2), ("lx1b", 1), ("lx1c", 1)]
