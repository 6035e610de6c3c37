"""Older node-RPC block dumps: validate, quarantine, decode and extract.

A dump is one landed JSON file.  It is parsed with an explicit schema and a
corrupt-record column, then checked for the fields the format requires
(numeric height, header time and the camelCase `txsResults`).  Raw
transactions pair with their results by position; a transaction's id is
the SHA-256 of its decoded bytes.  Event attribute keys and values are
base64 text in this format and are decoded once.  There is no fee record,
so no fee rows come from dumps.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.fees import EventTypes
from ..functions.values import clean_attributes, decode_base64_once
from ..operators.extract import staged_rejects, staged_tables, table_of
from ..operators.ingest import staged_aside, store_rejects
from ..sources.schemas import NODE_BODY
from ..sources.store import FactStore
from .context import Ledger, scratch_dir

UNPAIRED = "result_without_transaction"
_PARSE_SCHEMA = StructType([*NODE_BODY.fields, StructField("_corrupt", StringType())])


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Parsed dumps with a reject reason (null for a valid dump)."""
    j = F.from_json("body", _PARSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    p = dumps.select("dump_id", "file_name", "body", j.alias("j"))
    is_object = F.ltrim("body").startswith("{")
    reason = (
        F.when(~is_object | F.col("j._corrupt").isNotNull(), F.lit("not_a_json_object"))
        .when(~F.coalesce(F.col("j.height").rlike(r"\A[0-9]+\z"), F.lit(False)), F.lit("missing_height"))
        .when(F.col("j.block.header.time").isNull(), F.lit("missing_block_time"))
        .when(F.col("j.blockResult.txsResults").isNull(), F.lit("missing_txs_results"))
    )
    return p.withColumn("reason", reason)


def dump_rejects(dumps: DataFrame) -> DataFrame:
    """Files that are not valid dumps: dump_id, file_name and the reason."""
    return parse_dumps(dumps).where(F.col("reason").isNotNull()).select("dump_id", "file_name", "reason")


def valid_dumps(dumps: DataFrame) -> DataFrame:
    """One row per valid dump: block_height, block_time, raw txs, results and
    block events."""
    p = parse_dumps(dumps).where(F.col("reason").isNull())
    return p.select(
        F.col("j.height").cast("long").alias("block_height"),
        F.col("j.block.header.time").alias("block_time"),
        F.coalesce(F.col("j.block.data.txs"), F.array().cast("array<string>")).alias("txs"),
        F.col("j.blockResult.txsResults").alias("results"),
        F.coalesce(F.col("j.blockResult.beginBlockEvents"),
                   F.array().cast(NODE_BODY["blockResult"].dataType["beginBlockEvents"].dataType)).alias("block_events"),
    )


def transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per raw transaction of every valid dump: height, position, id (upper-
    case hex SHA-256 of the decoded payload) and whether a result exists."""
    return transaction_id_rows(valid_dumps(Ledger(spark, root).node_dumps))


def transaction_id_rows(v: DataFrame) -> DataFrame:
    """`transaction_ids` over already validated dumps (see `valid_dumps`)."""
    t = v.select("block_height", F.size("results").alias("_n"), F.posexplode("txs").alias("position", "raw"))
    return t.select(
        "block_height", F.col("position").cast("int").alias("position"),
        F.upper(F.sha2(F.unbase64("raw"), 256)).alias("tx_hash"),
        (F.col("position") < F.col("_n")).alias("has_result"),
    ).distinct()


def filter_node_blocks(spark: SparkSession, root: str, tx_types: Sequence[str] = ("lex.marker.v1.EventMarkerAdd",),
                       block_types: Sequence[str] = ("mint",)) -> DataFrame:
    """Heights of node dumps with a listed transaction or block-level event."""
    return heights_with_events(valid_dumps(Ledger(spark, root).node_dumps), tx_types, block_types)


def heights_with_events(v: DataFrame, tx_types: Sequence[str], block_types: Sequence[str]) -> DataFrame:
    """block_height, tx_match and block_match of valid dumps where either holds.

    Results of failed transactions count.  An empty list turns its filter
    off; with both empty every height is returned.  Several dumps of one
    height are taken together.
    """
    def among(events, types):
        return F.coalesce(F.exists(events, lambda e: F.coalesce(e["type"].isin(*types), F.lit(False))), F.lit(False)) \
            if types else F.lit(False)

    in_results = F.coalesce(F.exists("results", lambda r: among(r["events"], tx_types)), F.lit(False))
    found = v.groupBy("block_height").agg(F.max(in_results).alias("tx_match"),
                                          F.max(among("block_events", block_types)).alias("block_match"))
    return found.where("tx_match OR block_match") if tx_types or block_types else found


def _results(v: DataFrame) -> DataFrame:
    """One row per transaction result, paired with its raw transaction."""
    r = v.select("block_height", "block_time", "txs", F.posexplode("results").alias("tx_index", "res"))
    raw = F.try_element_at("txs", F.col("tx_index") + 1)
    return r.select("block_height", "block_time", F.col("tx_index").cast("int").alias("tx_index"), "res",
                    raw.alias("raw"), F.upper(F.sha2(F.unbase64(raw), 256)).alias("tx_hash"))


def _decoded(attrs: F.Column) -> F.Column:
    return F.transform(attrs, lambda a: F.struct(
        decode_base64_once(a["key"]).alias("key"), decode_base64_once(a["value"]).alias("value"),
        F.coalesce(a["index"], F.lit(False)).alias("index")))


def decode_event_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute of transaction-result and block-level events of valid
    dumps, key and value base64-decoded once."""
    v = valid_dumps(Ledger(spark, root).node_dumps)
    tx_ev = _results(v).select("block_height", F.lit("tx").alias("scope"), "tx_index",
                               F.posexplode("res.events").alias("event_index", "ev"))
    blk_ev = v.select("block_height", F.lit("block").alias("scope"), F.lit(None).cast("int").alias("tx_index"),
                      F.posexplode("block_events").alias("event_index", "ev"))
    ev = tx_ev.unionByName(blk_ev)
    a = ev.select("block_height", "scope", "tx_index", F.col("event_index").cast("int").alias("event_index"),
                  F.col("ev.type").alias("event_type"),
                  F.posexplode(_decoded(F.col("ev.attributes"))).alias("attr_index", "a"))
    return a.select("block_height", "scope", "tx_index", "event_index",
                    F.col("attr_index").cast("int").alias("attr_index"), "event_type",
                    F.col("a.key").alias("key"), F.col("a.value").alias("value"), F.col("a.index").alias("index")
                    ).distinct()


def dump_rows(dumps: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    """What node dumps hold, read once: events of successful results that a fact
    table takes, as `staged_rows` has them for delivered transactions, and
    under the table `node_dumps` what is held back, with `reason` and `detail`.

    Each row brings its block's time.  There are no fees: the format has no fee
    record.
    """
    p = parse_dumps(dumps).select(
        F.concat_ws(" ", "dump_id", "file_name").alias("detail"), "reason", F.col("j.height").alias("height"),
        F.col("j.block.header.time").alias("block_time"),
        F.coalesce(F.col("j.block.data.txs"), F.array().cast("array<string>")).alias("txs"),
        F.when(F.col("reason").isNull(), F.col("j.blockResult.txsResults")).alias("results"))
    r = p.select("*", F.posexplode_outer("results").alias("tx_index", "res")).withColumn("raw", F.try_element_at("txs", F.col("tx_index") + 1))
    # The first result beyond the transactions speaks for all of its file.
    r = r.withColumn("reason", F.coalesce("reason", F.when(F.col("tx_index") == F.size("txs"), F.lit(UNPAIRED))))
    paired = F.col("reason").isNull() & F.col("raw").isNotNull() & (F.col("res.code").isNull() | (F.col("res.code") == "0"))
    ev = r.select("detail", "reason", "height", "block_time", F.when(paired, F.upper(F.sha2(F.unbase64("raw"), 256))).alias("tx_hash"),
                  F.posexplode_outer(F.when(paired, F.col("res.events"))).alias("event_index", "ev"))
    held = F.col("reason").isNotNull()
    return ev.select(
        F.when(held, F.lit("node_dumps")).otherwise(table_of("ev.type", types)).alias("table"), "tx_hash",
        F.when(~held, F.col("height").cast("long")).alias("block_height"), "block_time",
        F.when(~held, F.xxhash64("tx_hash")).alias("row_id"), "event_index", F.col("ev.type").alias("event_type"),
        clean_attributes(_decoded(F.col("ev.attributes"))).alias("attributes"), "reason", "detail",
    ).where("table IS NOT NULL")


def ingest_dumps(dumps: DataFrame, store: FactStore, types: EventTypes = EventTypes()) -> dict[str, int]:
    """Add what node dumps hold to the fact tables; returns rows added by table.

    Bad files, results without a transaction and events that no table can take
    go to the rejects and stop nothing else.  Dumps that land again add nothing.
    """
    with staged_aside(store, dump_rows(dumps, types)) as staged:
        files = staged.where("table = 'node_dumps'").select(
            F.col("table").alias("source"), "tx_hash", "block_height", "event_index", "reason", "detail", "row_id")
        store_rejects(store, files.unionByName(staged_rejects(staged, types)))
        return {name: store.append_new(name, rows) for name, rows in staged_tables(staged, None, types).items()}


def unpaired_results(dumps: DataFrame) -> DataFrame:
    """Results with no raw transaction at their position: rejected."""
    p = parse_dumps(dumps).where(F.col("reason").isNull())
    r = p.select("dump_id", "file_name", F.size("j.block.data.txs").alias("_n"),
                 F.size("j.blockResult.txsResults").alias("_m"))
    return r.where(F.col("_m") > F.coalesce("_n", F.lit(0))).select(
        "dump_id", "file_name", F.lit(UNPAIRED).alias("reason"))


def node_dump_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load node dumps: rejected files (and unpaired results) are written to
    a quarantine table with a reason; coin transfers are returned."""
    dumps = Ledger(spark, root).node_dumps
    quarantine = os.path.join(scratch_dir(spark, "node_dumps"), "rejects")
    dump_rejects(dumps).unionByName(unpaired_results(dumps)).write.mode("append").parquet(quarantine)
    return staged_tables(dump_rows(dumps), None)["coin_transfer"]
