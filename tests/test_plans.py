"""What the plans of batch jobs move and when they run."""

from __future__ import annotations

import re

import pytest

from ledger_rows import block, blocks_df, event, tx, txs_df
from ledgerflow.operators import extract as X
from ledgerflow.operators.flatten import distinct_transactions
from ledgerflow.plans import analytics, tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [tables.tx_error_extract, analytics.heavy_hitter_payers, analytics.failed_tx_daily])
def test_wide_columns_are_not_shuffled_for_jobs_that_do_not_return_them(spark, sf001, job):
    moved = re.findall(r"first\((memo|messages|events)#", plan(job(spark, sf001)))
    assert moved == []


def test_building_an_extract_starts_no_job(spark, sf001):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "plans only")
    try:
        for job in (tables.coin_transfer_extract, tables.fee_extract, tables.explode_coins, tables.clean_attribute_values):
            job(spark, sf001)
        assert len(tracker.getJobIdsForGroup("building")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_rows_that_differ_only_in_where_a_null_stands_stay_apart(spark):
    rows = [tx("A" * 64, 1, [], gas_wanted=None, code=7), tx("A" * 64, 1, [], gas_wanted=7, code=None)]
    rows.append(rows[0])
    assert distinct_transactions(txs_df(spark, rows)).count() == 2


def test_one_row_for_each_hash_though_null_and_empty_hash_alike(spark):
    known = [("recipient", "lx1b"), ("amount", "5nhash")]
    txs = txs_df(spark, [tx("A" * 64, 1, [event("transfer", *known), event("transfer", *known, ("sender", ""))])])
    got = X.coin_transfers(txs, blocks_df(spark, [block(1)])).collect()
    assert len(got) == len({r.hash for r in got}) == 1
