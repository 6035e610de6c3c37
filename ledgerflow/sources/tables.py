"""Typed readers for the landed ledger tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def _parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_chain_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Delivered block headers, one row per delivery."""
    return _parquet(spark, path, schemas.CHAIN_BLOCKS)


def read_ledger_txs(spark: SparkSession, path: str) -> DataFrame:
    """Delivered transactions with their nested events, one row per delivery."""
    return _parquet(spark, path, schemas.LEDGER_TXS)


def read_node_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Landed node-RPC dump files, the JSON body kept as text."""
    return _parquet(spark, path, schemas.NODE_DUMPS)


def read_watch_accounts(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, schemas.WATCH_ACCOUNTS)


def read_ingest_marks(spark: SparkSession, path: str) -> DataFrame:
    return _parquet(spark, path, schemas.INGEST_MARKS)


@dataclass(frozen=True)
class LedgerSource:
    """A folder holding the landed tables as `<name>.parquet`."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def blocks(self, spark: SparkSession) -> DataFrame:
        return read_chain_blocks(spark, self.path("chain_blocks"))

    def txs(self, spark: SparkSession) -> DataFrame:
        return read_ledger_txs(spark, self.path("ledger_txs"))

    def node_dumps(self, spark: SparkSession) -> DataFrame:
        return read_node_dumps(spark, self.path("node_dumps"))

    def watch_accounts(self, spark: SparkSession) -> DataFrame:
        return read_watch_accounts(spark, self.path("watch_accounts"))

    def ingest_marks(self, spark: SparkSession) -> DataFrame:
        return read_ingest_marks(spark, self.path("ingest_marks"))
