"""Fee rules and the five extractors on hand-made transactions."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.fees import EventTypes
from ledgerflow.operators import extract as X
from ledgerflow.plans.tables import _fee_columns

from ledger_rows import block, blocks_df, event, tx, txs_df

T = EventTypes()
TRANSFER = event("transfer", ("recipient", "lx1to"), ("sender", "lx1from"), ("amount", "5nhash"))


def fee_of(spark, rows, heights):
    txs = txs_df(spark, rows)
    blocks = blocks_df(spark, [block(h) for h in heights])
    return {r.tx_hash: r.fee for r in X.fees(txs, blocks).collect()}


@pytest.mark.parametrize("height,expected", [(6214909, "5000"), (6214910, "381000000")])
def test_failed_fee_cut_over(spark, height, expected):
    assert fee_of(spark, [tx("A", height, [TRANSFER], code=5)], [height]) == {"A": expected}


@pytest.mark.parametrize("height,expected", [
    (8721084, "5000"), (8721085, "381000000"), (10046412, "381000000"), (10046413, "5000"),
])
def test_corrected_range_without_message_fee(spark, height, expected):
    assert fee_of(spark, [tx("A", height, [TRANSFER])], [height]) == {"A": expected}


def msg_fee(total):
    return event(T.msg_fees, ("msg_fees", f'[{{"msg_type":"/x","count":"1","total":"{total}","recipient":""}}]'))


def test_last_message_fee_event_counts(spark):
    rows = [tx("A", 9000000, [TRANSFER, msg_fee("9nhash"), msg_fee("0nhash")]),
            tx("B", 9000000, [TRANSFER, msg_fee("0nhash"), msg_fee("9nhash")])]
    assert fee_of(spark, rows, [9000000]) == {"A": "381000000", "B": "5000"}


def test_unreadable_message_fee_is_rejected(spark):
    bad = event(T.msg_fees, ("msg_fees", '[{"msg_type":"/x","cou'))
    rows = [tx("A", 9000000, [TRANSFER, bad]), tx("B", 9000000, [TRANSFER])]
    txs = txs_df(spark, rows)
    assert fee_of(spark, rows, [9000000]) == {"B": "381000000"}
    assert [r.tx_hash for r in X.fee_rejects(txs).collect()] == ["A"]


def test_failed_without_events_gives_no_fee_row(spark):
    assert fee_of(spark, [tx("A", 6300000, [], code=3)], [6300000]) == {}


def test_fee_columns_rule_names(spark):
    from ledgerflow.plans.context import Ledger
    rows = [tx("A", 6300000, [TRANSFER], code=3), tx("B", 6000000, [TRANSFER], code=3),
            tx("C", 9000000, [TRANSFER]), tx("D", 7000000, [TRANSFER])]

    class L:
        rules = Ledger.__init__.__defaults__[0]
        types = T
    got = {r.tx_hash: r.rule for r in _fee_columns(txs_df(spark, rows), True, L).collect()}
    assert got == {"A": "failed_gas", "B": "failed_declared", "C": "corrected_gas", "D": "declared"}


def test_identical_transfers_collapse_and_failed_give_none(spark):
    rows = [tx("A", 6000001, [TRANSFER, TRANSFER]), tx("B", 6000001, [TRANSFER], code=2)]
    out = X.coin_transfers(txs_df(spark, rows), blocks_df(spark, [block(6000001)])).collect()
    assert len(out) == 1 and out[0].tx_hash == "A"
    assert X.coin_transfer_rows(txs_df(spark, rows)).count() == 2


def test_multi_coin_and_empty_amounts(spark):
    ev = [event("transfer", ("recipient", "r"), ("sender", "s"), ("amount", "7abc,100nhash")),
          event("transfer", ("recipient", "r"), ("sender", "s"), ("amount", "")),
          event("transfer", ("recipient", "r"), ("sender", "s"))]
    out = X.coin_transfers(txs_df(spark, [tx("A", 6000001, ev)]), blocks_df(spark, [block(6000001)]))
    assert sorted((r.amount, r.denom) for r in out.collect()) == [("", ""), ("100", "nhash"), ("7", "abc")]


def test_repeated_key_last_wins(spark):
    ev = [event("transfer", ("recipient", "r1"), ("recipient", "r2"), ("sender", "s"), ("amount", "1nhash"))]
    out = X.coin_transfers(txs_df(spark, [tx("A", 6000001, ev)]), blocks_df(spark, [block(6000001)])).first()
    assert out.recipient == "r2"


def test_marker_columns_follow_the_type(spark):
    ev = [event(T.marker("Activate"), ("denom", '"mtok"'), ("administrator", '"lx1admin"'), ("amount", '"9"')),
          event(T.marker("Add"), ("denom", '"mtok"'))]
    out = X.marker_supply(txs_df(spark, [tx("A", 6000001, ev)]), blocks_df(spark, [block(6000001)])).collect()
    assert len(out) == 1 and out[0].denom == "mtok" and out[0].amount is None and out[0].from_address is None


def b64q(s):
    return base64.b64encode(f'"{s}"'.encode()).decode()


def test_attribute_update_fallback_and_invalid_type(spark):
    ev = [event(T.attribute("Update"), ("name", b64q("n")), ("original_value", b64q("old")),
                ("update_type", b64q("ATTRIBUTE_TYPE_INT")), ("original_type", b64q("ATTRIBUTE_TYPE_STRING")),
                ("account", b64q("lx1acct")), ("owner", b64q("lx1own"))),
          event(T.attribute("Add"), ("name", b64q("n")), ("value", b64q("v")), ("type", b64q("NOT_A_TYPE")),
                ("account", b64q("lx1acct")), ("owner", b64q("lx1own")))]
    txs = txs_df(spark, [tx("A", 6000001, ev)])
    out = X.attribute_events(txs, blocks_df(spark, [block(6000001)])).collect()
    assert [(r.value, r.type) for r in out] == [("old", "ATTRIBUTE_TYPE_INT")]
    assert X.attribute_rejects(txs).count() == 1


def test_no_block_no_rows(spark):
    out = X.coin_transfers(txs_df(spark, [tx("A", 6000001, [TRANSFER])]), blocks_df(spark, [block(6000002)]))
    assert out.count() == 0


def test_extract_plan_pushes_filters_and_has_no_python(spark, sf001):
    from ledgerflow.plans.context import Ledger
    plan = Ledger(spark, sf001).coin_transfer._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(code),EqualTo(code,0))" in plan
    assert "Python" not in plan


def test_events_without_a_type_are_skipped(spark):
    untyped = (None, [("amount", "7nhash", None)])
    rows = [tx("A", 10, [untyped, TRANSFER]), tx("B", 10, [untyped]), tx("C", 10, [untyped], code=3)]
    txs = txs_df(spark, rows)
    blocks = blocks_df(spark, [block(10, num_txs=3)])
    got = {(r.tx_hash, r.amount) for r in X.coin_transfers(txs, blocks).collect()}
    assert got == {("A", "5")}
    assert {r.tx_hash for r in X.fees(txs, blocks).collect()} == {"A", "C"}
