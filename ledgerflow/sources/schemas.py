"""Explicit schemas for every input and stored table.

Nothing is inferred: readers always pass one of these, so a file with a
missing column reads it as null instead of changing the plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTE = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("index", BooleanType()),
])

EVENT = StructType([
    StructField("event_type", StringType()),
    StructField("attributes", ArrayType(ATTRIBUTE)),
])

CHAIN_BLOCKS = StructType([
    StructField("height", LongType()),
    StructField("block_time", StringType()),
    StructField("chain_id", StringType()),
    StructField("num_txs", IntegerType()),
    StructField("block_size", LongType()),
    StructField("proposer", StringType()),
    StructField("received_at", TimestampType()),
])

LEDGER_TXS = StructType([
    StructField("tx_hash", StringType()),
    StructField("height", LongType()),
    StructField("tx_index", IntegerType()),
    StructField("code", LongType()),
    StructField("codespace", StringType()),
    StructField("gas_wanted", LongType()),
    StructField("gas_used", LongType()),
    StructField("fee_amount", StringType()),
    StructField("fee_denom", StringType()),
    StructField("fee_height", LongType()),
    StructField("payer", StringType()),
    StructField("signers", ArrayType(StringType())),
    StructField("memo", StringType()),
    StructField("messages", ArrayType(StringType())),
    StructField("events", ArrayType(EVENT)),
    StructField("received_at", TimestampType()),
])

NODE_DUMPS = StructType([
    StructField("dump_id", LongType()),
    StructField("file_name", StringType()),
    StructField("body", StringType()),
    StructField("landed_at", TimestampType()),
])

WATCH_ACCOUNTS = StructType([
    StructField("address", StringType()),
    StructField("label", StringType()),
])

INGEST_MARKS = StructType([
    StructField("name", StringType()),
    StructField("block_height", LongType()),
])

# Node-RPC dump body.  Heights and numbers inside results are quoted in
# some dumps, so every scalar is read as text and cast afterwards.
_NODE_EVENT = StructType([
    StructField("type", StringType()),
    StructField("attributes", ArrayType(ATTRIBUTE)),
])

NODE_BODY = StructType([
    StructField("height", StringType()),
    StructField("block", StructType([
        StructField("header", StructType([
            StructField("chainId", StringType()),
            StructField("height", StringType()),
            StructField("time", StringType()),
        ])),
        StructField("data", StructType([
            StructField("txs", ArrayType(StringType())),
        ])),
    ])),
    StructField("blockResult", StructType([
        StructField("height", StringType()),
        StructField("txsResults", ArrayType(StructType([
            StructField("code", StringType()),
            StructField("data", StringType()),
            StructField("log", StringType()),
            StructField("info", StringType()),
            StructField("codespace", StringType()),
            StructField("gasWanted", StringType()),
            StructField("gasUsed", StringType()),
            StructField("events", ArrayType(_NODE_EVENT)),
        ]))),
        StructField("beginBlockEvents", ArrayType(_NODE_EVENT)),
    ])),
])

# ------------------------------------------------------------ fact tables
# Column order is the extract order; row hashes depend on it.

FACT_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "coin_transfer": [
        ("hash", "string"), ("event_type", "string"), ("block_height", "bigint"),
        ("block_timestamp", "timestamp"), ("tx_hash", "string"), ("recipient", "string"),
        ("sender", "string"), ("amount", "string"), ("denom", "string"),
    ],
    "fees": [
        ("hash", "string"), ("tx_hash", "string"), ("block_height", "bigint"),
        ("block_timestamp", "timestamp"), ("fee", "string"), ("fee_denom", "string"),
        ("sender", "string"),
    ],
    "marker_transfer": [
        ("hash", "string"), ("event_type", "string"), ("block_height", "bigint"),
        ("block_timestamp", "timestamp"), ("tx_hash", "string"), ("amount", "string"),
        ("denom", "string"), ("administrator", "string"), ("to_address", "string"),
        ("from_address", "string"),
    ],
    "marker_supply": [
        ("hash", "string"), ("event_type", "string"), ("block_height", "bigint"),
        ("block_timestamp", "timestamp"), ("tx_hash", "string"), ("coins", "string"),
        ("denom", "string"), ("amount", "string"), ("administrator", "string"),
        ("to_address", "string"), ("from_address", "string"), ("metadata_base", "string"),
        ("metadata_description", "string"), ("metadata_display", "string"),
        ("metadata_denom_units", "string"), ("metadata_name", "string"),
        ("metadata_symbol", "string"),
    ],
    "attributes": [
        ("hash", "string"), ("event_type", "string"), ("block_height", "bigint"),
        ("block_timestamp", "timestamp"), ("name", "string"), ("value", "string"),
        ("type", "string"), ("account", "string"), ("owner", "string"),
    ],
}

FACT_TABLES = tuple(FACT_COLUMNS)

REJECTS = StructType([
    StructField("source", StringType()),
    StructField("tx_hash", StringType()),
    StructField("block_height", LongType()),
    StructField("event_index", IntegerType()),
    StructField("reason", StringType()),
    StructField("detail", StringType()),
    StructField("row_id", LongType()),
])


def fact_schema(table: str) -> StructType:
    """The stored `StructType` of one fact table."""
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in FACT_COLUMNS[table]))
