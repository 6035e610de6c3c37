"""Shared inputs of the named jobs: the landed tables of one folder and the
fact tables derived from them.

Every job reads the tables it needs from a folder of `<name>.parquet`
files and works on DataFrames only; nothing is collected.  Derived tables
are lazy plans, built on first use.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.fees import EventTypes, FeeRules
from ..operators import extract as X
from ..operators.flatten import distinct_transactions
from ..sources.tables import LedgerSource

# The chain's fee-collector module account: every fee transfer pays it.
FEE_COLLECTOR = "lx1tkyxg06460lngl2zwpcfz896hsfdjyn6nsvdm8"

# Defaults of the named jobs that take an account or a time span.  The
# exchange account pays for about a tenth of all transactions, which makes
# it the natural subject of the per-account reports.
EXCHANGE = "lx14jphtr5zkuak4mw4zfj8gqx4jyr7chj6xps3wj"
SPAN_START = "2021-01-01 00:00:00"
SPAN_END = "2021-12-31 23:59:59.999999"
REPORT_DAY = "2021-03-01"


class Ledger:
    """Landed tables of one folder and the fact tables derived from them."""

    def __init__(self, spark: SparkSession, root: str,
                 rules: FeeRules = FeeRules(), types: EventTypes = EventTypes()):
        self.spark = spark
        self.source = LedgerSource(root)
        self.rules = rules
        self.types = types

    @cached_property
    def blocks(self) -> DataFrame:
        return self.source.blocks(self.spark)

    @cached_property
    def txs(self) -> DataFrame:
        return self.source.txs(self.spark)

    @cached_property
    def distinct_txs(self) -> DataFrame:
        return distinct_transactions(self.txs)

    @cached_property
    def watch_accounts(self) -> DataFrame:
        return self.source.watch_accounts(self.spark)

    @cached_property
    def ingest_marks(self) -> DataFrame:
        return self.source.ingest_marks(self.spark)

    @cached_property
    def node_dumps(self) -> DataFrame:
        return self.source.node_dumps(self.spark)

    @cached_property
    def coin_transfer(self) -> DataFrame:
        return X.coin_transfers(self.txs, self.blocks)

    @cached_property
    def fees(self) -> DataFrame:
        return X.fees(self.txs, self.blocks, self.rules, self.types)

    @cached_property
    def marker_transfer(self) -> DataFrame:
        return X.marker_transfers(self.txs, self.blocks, self.types)

    @cached_property
    def marker_supply(self) -> DataFrame:
        return X.marker_supply(self.txs, self.blocks, self.types)

    @cached_property
    def attributes(self) -> DataFrame:
        return X.attribute_events(self.txs, self.blocks, self.types)

    @cached_property
    def tx_errors(self) -> DataFrame:
        return X.tx_errors(self.distinct_txs, self.blocks)


def _local_warehouse(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a job's own stored tables.

    It lies under the shared folder the session names in
    `spark.checkpoint.dir`, so every executor of a cluster can reach it.
    Without one a local session uses its warehouse; on a cluster that is an
    error.  Each call gets a fresh subfolder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        base = _local_warehouse(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "ledgerflow", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint` usable: point the context at the folder
    the session names in `spark.checkpoint.dir` when none is set yet."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    base = spark.conf.get("spark.checkpoint.dir", None) or _local_warehouse(spark)
    sc.setCheckpointDir(os.path.join(base, "ledgerflow-checkpoints"))
    return sc._jsc.sc().getCheckpointDir().get()
