"""Current-state tables: attribute state and marker metadata state, merged
in batches and replayed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.plans.context import Ledger
from ledgerflow.plans.state import (
    attribute_events_ordered,
    merge_attribute_state,
    merge_metadata_state,
    metadata_events,
)


def scratch():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")


def model_attributes(rows):
    """Single-threaded fold of the events in (height, tx, event) order."""
    state = {}
    for r in sorted(rows, key=lambda r: (r.block_height, r.tx_index, r.tx_hash, r.event_index)):
        key = (r.account, r.name)
        entries = state.setdefault(key, [])
        if r.kind == "Add":
            entries[:] = [e for e in entries if e[0] != r.value] + [(r.value, r.type, r.owner, r.block_height)]
        elif r.kind == "Update":
            if entries:
                _, _, owner, _ = entries.pop()
                entries[:] = [e for e in entries if e[0] != r.value] + [(r.value, r.type, owner, r.block_height)]
            else:
                entries.append((r.value, r.type, r.owner, r.block_height))
        elif r.kind == "Delete":
            entries.clear()
        elif r.kind == "DistinctDelete":
            entries[:] = [e for e in entries if e[0] != r.value]
    return {(a, n, v, t, o, h) for (a, n), es in state.items() for v, t, o, h in es}


def as_set(df):
    return {tuple(r) for r in df.select("account", "name", "value", "type", "owner", "set_height").collect()}


def test_attribute_state_matches_model_in_batches_and_on_replay(spark, sf001):
    L = Ledger(spark, sf001)
    events = attribute_events_ordered(L.txs, L.types)
    want = model_attributes(events.collect())
    path = scratch()
    cut = 8_000_000
    merge_attribute_state(spark, events.where(F.col("block_height") < cut), path)
    after = merge_attribute_state(spark, events.where(F.col("block_height") >= cut), path)
    assert as_set(after) == want
    assert as_set(merge_attribute_state(spark, events.where(F.col("block_height") >= cut), path)) == want
    assert as_set(merge_attribute_state(spark, events, path)) == want  # all of them again


def test_late_attribute_events_give_the_state_of_one_ordered_pass(spark, sf001):
    L = Ledger(spark, sf001)
    events = attribute_events_ordered(L.txs, L.types)
    path = scratch()
    merge_attribute_state(spark, events.where("block_height % 2 = 1"), path)
    assert as_set(merge_attribute_state(spark, events.where("block_height % 2 = 0"), path)) == model_attributes(events.collect())


def test_metadata_state_in_batches_equals_one_pass_and_replay_changes_nothing(spark, sf001):
    L = Ledger(spark, sf001)
    events = metadata_events(L.marker_supply, L.types)
    one = {tuple(r) for r in merge_metadata_state(spark, events, scratch()).collect()}
    path = scratch()
    cut = 8_000_000
    merge_metadata_state(spark, events.where(F.col("block_height") >= cut), path)
    merge_metadata_state(spark, events.where(F.col("block_height") < cut), path)
    two = {tuple(r) for r in merge_metadata_state(spark, events, path).collect()}
    assert one == two and len(one) > 0
    assert sum(r[-2] for r in one) == events.select("hash").distinct().count()
