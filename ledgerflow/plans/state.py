"""State over time folded from the event log: account attributes, live and
past, and the latest metadata of each marker.

Attribute events replace, update and delete entries of one (account, name)
in order, and which entry an Update touches depends on everything before
it, so the fold is sequential per (account, name).  Spark partitions the
events by that key and sorts them; a small function reads them as a stream and
holds only the live entries of one key, however long its history is.  Applied
events are kept beside the state, so repeated ones are skipped and late ones
lead to the state that one ordered pass would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..operators.extract import VALID_ATTRIBUTE_TYPES, attribute_family, project_events
from ..operators.flatten import distinct_transactions
from ..sources.pointer import Pointer
from .context import Ledger, scratch_dir

STATE_SCHEMA = "account string, name string, value string, type string, owner string, set_height bigint"

# An entry from the transaction that set it to the one that ended it (null: live).
LIFETIME_SCHEMA = STATE_SCHEMA + ", since string, until string"

HEIGHTS_PER_BUCKET = 100_000


def position(height: str = "height") -> F.Column:
    """A transaction's place in the ledger as text that sorts like
    (height, tx_index, tx_hash)."""
    return F.format_string("%020d%010d%s", F.col(height), F.coalesce("tx_index", F.lit(0)), F.coalesce("tx_hash", F.lit("")))


def attribute_events_ordered(txs: DataFrame, types) -> DataFrame:
    """Valid attribute events with their position (height, transaction
    index and hash, event index) and kind (Add, Update, Delete,
    DistinctDelete); repeated deliveries collapse."""
    ev = project_events(distinct_transactions(txs), attribute_family(types),
                        tx_cols=("tx_hash", "block_height", "tx_index"))
    ev = ev.where(F.col("type").isNull() | F.col("type").isin(*VALID_ATTRIBUTE_TYPES))
    kind = F.regexp_replace("event_type", "^" + types.attribute_prefix.replace(".", "\\."), "")
    return ev.select("account", "name", "value", "type", "owner", "block_height", "tx_index", "tx_hash",
                     "event_index", kind.alias("kind")).dropDuplicates()


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lifetimes of entries from events sorted by account, name and position."""
    columns = ["account", "name", "value", "type", "owner", "set_height", "since", "until"]
    key: tuple = ()
    live: dict = {}  # value: (type, owner, set_height, since), in the order they were last set
    ended: list[tuple] = []

    def end(value, until=None) -> tuple | None:
        entry = live.pop(value, None)
        if entry is not None:
            ended.append((*key, value, *entry, until))
        return entry

    for batch in batches:
        batch = batch.astype(object).where(batch.notna(), None)
        for account, name, value, kind_of, owner, height, at, kind in batch.itertuples(index=False):
            if (account, name) != key:
                for left in list(live):
                    end(left)
                key = (account, name)
            if kind == "Delete":
                for gone in list(live):
                    end(gone, at)
                continue
            if kind == "Update" and live:
                owner = end(next(reversed(live)), at)[1]
            end(value, at)
            if kind != "DistinctDelete":
                live[value] = (kind_of, owner, height, at)
        yield pd.DataFrame(ended, columns=columns)
        ended.clear()
    for left in list(live):
        end(left)
    yield pd.DataFrame(ended, columns=columns)


def attribute_lifetimes(events: DataFrame) -> DataFrame:
    """Every entry that `events` (see `attribute_events_ordered`) ever set:
    the state's columns, and the positions at which it was set and ended."""
    ordered = events.withColumn("at", position("block_height")).repartition("account", "name") \
        .sortWithinPartitions("account", "name", "at", "event_index")
    return ordered.select("account", "name", "value", "type", "owner", "block_height", "at", "kind") \
        .mapInPandas(_follow, LIFETIME_SCHEMA)


def _latest_version(spark: SparkSession, versions: str) -> str | None:
    """Folder of the committed version under `versions`, or None."""
    name = Pointer(spark, f"{versions}/latest").read()
    return name and f"{versions}/{name}"


def _new_version_name() -> str:
    return f"v{pd.Timestamp.utcnow().value}"


def merge_attribute_state(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Merge events into the state table stored at `path` and return it.

    Each merge writes a version folder with the events that are new, the names
    of all merges so far and the whole state; the pointer `latest` names the committed one.
    Only (account, name) pairs with new events are folded again, from their
    whole history, so the order in which events arrive doesn't matter.
    """
    versions = path.rstrip("/")
    previous, nxt = _latest_version(spark, versions), _new_version_name()
    entry = F.xxhash64("account", "name").alias("entry")
    fresh = events.withColumn("event_id", F.md5(F.to_json(F.struct(*events.columns)))).dropDuplicates(["event_id"])
    merges, log = [], None
    if previous is not None:
        merges = [r.value for r in spark.read.text(f"{previous}/merges").collect()]
        log = spark.read.schema(fresh.schema).parquet(*[f"{versions}/{v}/events" for v in merges])
        fresh = fresh.join(log.select("event_id"), "event_id", "left_anti").select(*log.columns)
    fresh.write.parquet(f"{versions}/{nxt}/events")
    history = fresh = spark.read.schema(fresh.schema).parquet(f"{versions}/{nxt}/events")
    touched = fresh.select(entry).distinct()
    if log is not None:
        history = log.unionByName(fresh).withColumn("entry", entry).join(touched, "entry", "left_semi").drop("entry")
    state = attribute_lifetimes(history).where(F.col("until").isNull()).drop("since", "until")
    if previous is not None:
        kept = spark.read.schema(STATE_SCHEMA).parquet(f"{previous}/state").withColumn("entry", entry)
        state = state.unionByName(kept.join(touched, "entry", "left_anti").drop("entry"))
    state.write.parquet(f"{versions}/{nxt}/state")
    spark.createDataFrame([(v,) for v in [*merges, nxt]], "value string").coalesce(1).write.text(f"{versions}/{nxt}/merges")
    Pointer(spark, f"{versions}/latest").replace(nxt)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{versions}/{nxt}/state")


def names_held(transfers: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """hash and names: the attribute names that `to_address` held just before
    each of `transfers` (hash, to_address, block_height, at).

    Lifetimes are first dealt to the height buckets in which their account
    receives anything, so that a transfer meets only what was live around it.
    """
    bucket = lambda height: F.floor(height / HEIGHTS_PER_BUCKET)
    received = transfers.select(F.col("to_address").alias("account"), bucket(F.col("block_height")).alias("bucket"), "hash", "at")
    height_of = lambda at: F.substring(at, 1, 20).cast("bigint")
    spans = lifetimes.where("name IS NOT NULL").select("account", "name", "since", "until").distinct()
    near = spans.join(received.select("account", "bucket").distinct(), "account").where(
        (F.col("bucket") >= bucket(height_of("since")))
        & (F.col("until").isNull() | (F.col("bucket") <= bucket(height_of("until")))))
    held = received.join(near, ["account", "bucket"]).where("since < at AND (until IS NULL OR at <= until)")
    return held.groupBy("hash").agg(F.array_sort(F.collect_set("name")).alias("names"))


# ------------------------------------------------------------ marker metadata

METADATA_COLUMNS = ("description", "display", "denom_units", "name", "symbol", "administrator")

METADATA_STATE_SCHEMA = ("base string, description string, display string, denom_units string, name string, "
                         "symbol string, administrator string, set_height bigint, versions bigint, last_hash string")


def metadata_events(marker_supply: DataFrame, types) -> DataFrame:
    """SetDenomMetadata rows of the supply log with a base, as (hash, base,
    block_height, metadata columns)."""
    rows = marker_supply.where((F.col("event_type") == types.marker("SetDenomMetadata"))
                               & F.col("metadata_base").isNotNull())
    return rows.select("hash", F.col("metadata_base").alias("base"), "block_height",
                       *[F.col(f"metadata_{c}" if c != "administrator" else c).alias(c) for c in METADATA_COLUMNS])


def _latest_per_base(rows: DataFrame, order: list[str], count: F.Column) -> DataFrame:
    latest = F.max_by(F.struct(*METADATA_COLUMNS, "set_height", "last_hash"), F.struct(*order))
    return rows.groupBy("base").agg(latest.alias("m"), count.alias("versions")).select(
        "base", *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS], "m.set_height", "versions", "m.last_hash")


def merge_metadata_state(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Merge metadata events (see `metadata_events`) into the current-state
    table stored at `path` and return it.

    Each version folder holds the state and the hashes of every event
    applied so far; the pointer `latest` names the committed one.  Events whose hash is
    already applied are skipped, so a replay changes nothing, and a crash
    before the commit leaves the previous version in force.  The state has
    one row per base; the applied hashes grow with the (rare) metadata
    events, not with the ledger.
    """
    versions = path.rstrip("/")
    previous = _latest_version(spark, versions)
    fresh = events.dropDuplicates(["hash"])
    if previous is not None:
        applied = spark.read.parquet(f"{previous}/applied")
        fresh = fresh.join(applied, "hash", "left_anti")
    batch = _latest_per_base(
        fresh.withColumnRenamed("block_height", "set_height").withColumnRenamed("hash", "last_hash"),
        ["set_height", "last_hash"], F.count(F.lit(1)))
    state = batch
    if previous is not None:
        stored = spark.read.schema(METADATA_STATE_SCHEMA).parquet(f"{previous}/state")
        state = _latest_per_base(stored.unionByName(batch), ["set_height", "last_hash"], F.sum("versions"))
    nxt = _new_version_name()
    state.write.parquet(f"{versions}/{nxt}/state")
    new_hashes = fresh.select("hash")
    if previous is not None:
        new_hashes = spark.read.parquet(f"{previous}/applied").unionByName(new_hashes)
    new_hashes.write.parquet(f"{versions}/{nxt}/applied")
    Pointer(spark, f"{versions}/latest").replace(nxt)
    return spark.read.schema(METADATA_STATE_SCHEMA).parquet(f"{versions}/{nxt}/state")


def _attribute_log(L: Ledger) -> DataFrame:
    """Attribute events of transactions whose block header was delivered."""
    heights = L.blocks.select(F.col("height").alias("block_height")).distinct()
    return attribute_events_ordered(L.txs, L.types).join(heights, "block_height", "left_semi")


def account_attributes_current(spark: SparkSession, root: str) -> DataFrame:
    """Live attributes per account and name after every stored event,
    merged into a state table of this run."""
    return merge_attribute_state(spark, _attribute_log(Ledger(spark, root)), scratch_dir(spark, "attribute_state"))


def marker_transfer_attributes(spark: SparkSession, root: str) -> DataFrame:
    """For each marker transfer, the attribute names its recipient held just
    before the transfer's transaction: what a compliance check saw then."""
    L = Ledger(spark, root)
    transfers = X.marker_transfers(L.txs.withColumn("at", position()), L.blocks, L.types, earliest=("at",))
    names = names_held(transfers, attribute_lifetimes(_attribute_log(L)))
    return transfers.join(names, "hash", "left").select(
        "hash", "block_height", "tx_hash", "denom", "to_address",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"))


def denom_metadata_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest published metadata per marker base with its number of
    versions, merged into a current-state table of this run."""
    L = Ledger(spark, root)
    state = merge_metadata_state(spark, metadata_events(L.marker_supply, L.types),
                                 scratch_dir(spark, "metadata_state"))
    return state.select("base", *METADATA_COLUMNS, "set_height", "versions")
