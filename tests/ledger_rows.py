"""Builders of small hand-made blocks and transactions for tests.

All addresses, hashes and amounts made here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ledgerflow.sources import schemas

T0 = dt.datetime(2021, 3, 1, 0, 0, 0)


def attrs(**kv):
    return [(k, v, None) for k, v in kv.items()]


def event(kind, *pairs):
    return (kind, [(k, v, None) for k, v in pairs])


def tx(tx_hash, height, events, code=None, gas_wanted=200_000, fee="5000", fee_height=None,
       payer="lx1payer", tx_index=0, memo=None):
    return (tx_hash, height, tx_index, code, None, gas_wanted, 100_000, fee, "nhash",
            height if fee_height is None else fee_height, payer, [payer], memo, [], events, T0)


def block(height, time="2021-03-01T00:00:00.5Z", num_txs=1, received=None):
    return (height, time, "testnet", num_txs, 100, "lx1validator", received or T0)


def txs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LEDGER_TXS)


def blocks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CHAIN_BLOCKS)
