"""Node-dump validation and transaction ids on hand-made dump files.

Every dump, payload and address here is made up for the test.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json

import tempfile
from ledgerflow.plans import nodes
from ledgerflow.plans.nodes import dump_rejects, transaction_id_rows, valid_dumps
from ledgerflow.sources.schemas import NODE_DUMPS

T0 = dt.datetime(2021, 3, 1)


def dump(height, txs, results, time="2020-01-01T00:00:01.5Z", results_key="txsResults"):
    return json.dumps({"height": height, "block": {"header": {"height": height, "time": time},
                                                   "data": {"txs": txs}},
                       "blockResult": {"height": height, results_key: results}})


def test_invalid_dumps_are_rejected_with_a_reason_and_ids_hash_the_decoded_bytes(spark):
    payloads = [b"first raw tx", b"second raw tx"]
    txs = [base64.b64encode(p).decode() for p in payloads]
    good = dump("2000001", txs, [{"code": 0, "events": []}])
    bodies = [
        (1, "good.json", good),
        (2, "again.json", good),
        (3, "cut.json", good[: len(good) // 2]),
        (4, "array.json", "[1, 2]"),
        (5, "height.json", dump("abc", txs, [])),
        (6, "time.json", json.dumps({"height": "7", "block": {"header": {}}, "blockResult": {"txsResults": []}})),
        (7, "snake.json", dump("2000002", txs, [], results_key="txs_results")),
    ]
    df = spark.createDataFrame([(i, f, b, T0) for i, f, b in bodies], NODE_DUMPS)
    reasons = {r.file_name: r.reason for r in dump_rejects(df).collect()}
    assert reasons == {"cut.json": "not_a_json_object", "array.json": "not_a_json_object",
                       "height.json": "missing_height", "time.json": "missing_block_time",
                       "snake.json": "missing_txs_results"}
    assert sorted(r.block_height for r in valid_dumps(df).collect()) == [2000001, 2000001]

    ids = transaction_id_rows(valid_dumps(df)).collect()
    want = {(2000001, i, hashlib.sha256(p).hexdigest().upper(), i < 1) for i, p in enumerate(payloads)}
    assert {(r.block_height, r.position, r.tx_hash, r.has_result) for r in ids} == want


def test_heights_are_chosen_by_transaction_or_block_events(spark):
    rows = [(1, [([("wanted",)],), ([("other",)],)], [("mint",)]), (1, [], []), (2, [([("other",)],)], [("mint",)]),
            (3, [([(None,)],), (None,)], []), (4, [([("wanted",)],)], [])]
    dumps = spark.createDataFrame(rows, "block_height long, results array<struct<events: array<struct<type: string>>>>, "
                                        "block_events array<struct<type: string>>")
    find = lambda *types: sorted(map(tuple, nodes.heights_with_events(dumps, *types).collect()))
    assert find(["wanted"], ["mint"]) == [(1, True, True), (2, False, True), (4, True, False)]
    assert find([], ["mint"]) == [(1, False, True), (2, False, True)]
    assert [r[0] for r in find([], [])] == [1, 2, 3, 4]


def encoded(kind, **pairs):
    b64 = lambda text: base64.b64encode(text.encode()).decode()
    return {"type": kind, "attributes": [{"key": b64(k), "value": v and b64(v)} for k, v in pairs.items()]}
