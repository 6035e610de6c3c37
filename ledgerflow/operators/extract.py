"""The five fact-table extractors, transaction errors, and user-declared
event families.

Every extractor is a narrow plan over the transactions: filter events inside
their array, explode the survivors, read attributes by key, clean values -
all built-in expressions, no shuffle - followed by `finish_fact`, which joins
block times on height and keeps one row per content hash.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.fees import (
    DEC,
    EventTypes,
    FeeRules,
    charged_fee,
    fee_rule,
    is_success,
    msg_fee_amount,
    msg_fee_value,
    needs_msg_fee,
)
from ..functions.ledger import attr_last, coin_amount, coin_denom, coin_items, exact_amount, has_attr, row_hash
from ..functions.values import clean_attributes
from ..sources.schemas import FACT_COLUMNS
from .flatten import distinct_transactions, explode_events, finish_fact, indexed_events, row_fingerprint, with_block_time

# Valid account attribute types: the prefix followed by one of these names.
ATTRIBUTE_TYPE_NAMES = ("UNSPECIFIED", "UUID", "JSON", "STRING", "URI", "INT", "FLOAT", "PROTO", "BYTES")
VALID_ATTRIBUTE_TYPES = tuple(f"ATTRIBUTE_TYPE_{n}" for n in ATTRIBUTE_TYPE_NAMES)

# Marker lifecycle events kept in the supply log, and the columns each fills.
MARKER_SUPPLY_COLUMNS: dict[str, tuple[str, ...]] = {
    "Activate": ("denom", "administrator"),
    "Burn": ("amount", "denom", "administrator"),
    "Cancel": ("denom", "administrator"),
    "Delete": ("denom", "administrator"),
    "Finalize": ("denom", "administrator"),
    "Mint": ("amount", "denom", "administrator"),
    "SetDenomMetadata": (
        "administrator", "metadata_base", "metadata_description", "metadata_display",
        "metadata_denom_units", "metadata_name", "metadata_symbol",
    ),
    "Withdraw": ("coins", "denom", "administrator", "to_address"),
}

MARKER_TRANSFER_COLUMNS = ("amount", "denom", "administrator", "to_address", "from_address")


def _columns(table: str) -> list[str]:
    return [n for n, _ in FACT_COLUMNS[table] if n != "hash"]


# ------------------------------------------------------------ event families

@dataclass(frozen=True)
class EventFamily:
    """A declared family of events projected into one wide table.

    `spec` maps an event type to {output column: attribute key, or a list of
    keys tried in order}.  Columns a type does not list are null for it even
    when the event carries that key; a missing key gives null.  Values are
    cleaned unless `clean` is false.
    """

    spec: Mapping[str, Mapping[str, str | Sequence[str]]]
    columns: Sequence[str] = field(default=())
    clean: bool = True

    def output_columns(self) -> list[str]:
        if self.columns:
            return list(self.columns)
        seen: list[str] = []
        for mapping in self.spec.values():
            for c in mapping:
                if c not in seen:
                    seen.append(c)
        return seen


def _key_expr(family: EventFamily, col: str, position: int) -> Column | None:
    """Attribute key the column reads for each event type (the `position`-th
    choice when a type lists fallbacks), or None when no type has one."""
    expr = None
    for etype, mapping in family.spec.items():
        keys = mapping.get(col)
        if keys is None:
            continue
        keys = [keys] if isinstance(keys, str) else list(keys)
        if position >= len(keys):
            continue
        cond = F.col("event_type") == F.lit(etype)
        expr = F.when(cond, F.lit(keys[position])) if expr is None else expr.when(cond, F.lit(keys[position]))
    return expr


def attr_by_key(attrs: Column, key: Column) -> Column:
    """Value of the last attribute whose key equals the `key` column."""
    return F.try_element_at(F.filter(attrs, lambda a: a["key"] == key), F.lit(-1))["value"]


def project_events(
    txs: DataFrame,
    family: EventFamily,
    success_only: bool = True,
    tx_cols: Sequence[str] = ("tx_hash", "block_height"),
) -> DataFrame:
    """Rows of the family's event types with one column per declared field.

    Output: tx_cols, event_index, event_type, then the family's columns.
    Only listed types survive; values are cleaned after the type filter,
    once per event.  A column reads the key its event type maps it to, so
    each column is one lookup whatever the number of types.
    """
    types = list(family.spec)
    ev = explode_events(txs, lambda t: t.isin(types), success_only=success_only, tx_cols=tx_cols)
    if family.clean:
        ev = ev.withColumn("attributes", clean_attributes("attributes"))
    return family_columns(ev, family, tx_cols)


def family_columns(ev: DataFrame, family: EventFamily, tx_cols: Sequence[str] = ("tx_hash", "block_height")) -> DataFrame:
    """`project_events` over events that are already exploded and cleaned."""
    attrs = F.col("attributes")
    depth = max((len(k) if not isinstance(k, str) else 1)
                for m in family.spec.values() for k in m.values()) if family.spec else 1
    out = []
    for col in family.output_columns():
        choices = [k for k in (_key_expr(family, col, p) for p in range(depth)) if k is not None]
        if not choices:
            out.append(F.lit(None).cast("string").alias(col))
            continue
        vals = [attr_by_key(attrs, k) for k in choices]
        out.append((vals[0] if len(vals) == 1 else F.coalesce(*vals)).alias(col))
    return ev.select(*tx_cols, "event_index", "event_type", *out)


def family_table(
    txs: DataFrame,
    blocks: DataFrame,
    family: EventFamily,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """A declared family as its own hashed table.

    `columns` is the stored order after `hash` (default: event_type,
    block_height, block_timestamp, tx_hash, then the family's columns).
    """
    cols = list(columns) if columns else [
        "event_type", "block_height", "block_timestamp", "tx_hash", *family.output_columns()
    ]
    rows = project_events(txs, family)
    return finish_fact(rows, blocks, cols)


# ------------------------------------------------------------ coin transfers

def coin_transfer_rows(txs: DataFrame, split: str = "leading", extra: Sequence[str] = ()) -> DataFrame:
    """Extracted coin transfer rows before block times and hashes: one per
    coin of each `transfer` event of a successful transaction.  `extra`
    transaction columns are carried along."""
    ev = explode_events(txs, lambda t: t == F.lit("transfer"), success_only=True,
                        tx_cols=("tx_hash", "block_height", *extra))
    ev = ev.where(has_attr("attributes", "amount")).withColumn("attributes", clean_attributes("attributes"))
    return coin_columns(ev, split, extra)


def coin_columns(ev: DataFrame, split: str = "leading", extra: Sequence[str] = ()) -> DataFrame:
    """`coin_transfer_rows` over transfer events that are already exploded and cleaned."""
    attrs = F.col("attributes")
    rows = ev.select(
        "tx_hash", "block_height", *extra, "event_index",
        F.lit("transfer").alias("event_type"),
        attr_last(attrs, "recipient").alias("recipient"),
        attr_last(attrs, "sender").alias("sender"),
        F.explode(coin_items(attr_last(attrs, "amount"))).alias("coin"),
    )
    return rows.select(
        "tx_hash", "block_height", *extra, "event_type", "recipient", "sender",
        coin_amount("coin", split).alias("amount"),
        coin_denom("coin", split).alias("denom"),
    )


def coin_transfers(txs: DataFrame, blocks: DataFrame, split: str = "leading", time_as_text: bool = False,
                   earliest: Sequence[str] = ()) -> DataFrame:
    """The coin_transfer table, one row per content hash.  `earliest` adds
    transaction columns with their smallest value (see `finish_fact`)."""
    return finish_fact(coin_transfer_rows(txs, split, earliest), blocks, _columns("coin_transfer"),
                       time_as_text=time_as_text, earliest=earliest)


# ------------------------------------------------------------ fees

def fee_candidates(txs: DataFrame, rules: FeeRules = FeeRules(), types: EventTypes = EventTypes(),
                   extra: Sequence[str] = ()) -> DataFrame:
    """Transactions that get a fee row, with the message fee and rule.

    A failed transaction with at least one event, or a successful one with
    at least one transfer event.  Columns: tx_hash, block_height, fee_height,
    code, gas_wanted, fee_amount, fee_denom, payer, `extra` columns carried
    along, msg_fee_text (as given), msg_fee, needed, declared, rule, charged.
    """
    t = txs.where(has_fee_row()).select(
        "tx_hash", F.col("height").alias("block_height"), "fee_height", "code", "gas_wanted",
        "fee_amount", "fee_denom", "payer", *extra, *_message_fee(types))
    return _with_charge(t, rules)


def has_fee_row() -> Column:
    """Whether a transaction gets a fee row."""
    ok = is_success("code")
    return (~ok & (F.size("events") > 0)) | (ok & F.exists("events", lambda e: e["event_type"].eqNullSafe("transfer")))


def _message_fee(types: EventTypes) -> list[Column]:
    return [msg_fee_value("events", types).alias("msg_fee_text"), msg_fee_amount("events", types).alias("msg_fee")]


def _with_charge(t: DataFrame, rules: FeeRules) -> DataFrame:
    t = t.withColumn("needed", needs_msg_fee(F.col("code"), F.col("fee_height"), rules))
    t = t.withColumn("declared", exact_amount("fee_amount", empty_as_zero=False))
    t = t.withColumn("rule", fee_rule(F.col("code"), F.col("fee_height"), F.col("msg_fee"), rules))
    return t.withColumn("charged", charged_fee(F.col("rule"), F.col("gas_wanted"), F.col("declared"), rules))


def fee_row_ok() -> Column:
    """Whether a fee candidate can be stored: its needed message fee and its
    charged fee are both known."""
    return ~(F.col("needed") & F.col("msg_fee").isNull()) & F.col("charged").isNotNull()


def fees(txs: DataFrame, blocks: DataFrame, rules: FeeRules = FeeRules(), types: EventTypes = EventTypes(),
         earliest: Sequence[str] = ()) -> DataFrame:
    """The fees table: the fee charged per transaction and its payer.

    Transactions whose needed message fee cannot be read are left out here
    and reported by `fee_rejects`.
    """
    c = fee_candidates(txs, rules, types, earliest)
    rows = c.where(fee_row_ok()).select(
        "tx_hash", "block_height", *earliest,
        F.col("charged").cast("string").alias("fee"),
        "fee_denom", F.col("payer").alias("sender"),
    )
    return finish_fact(rows, blocks, _columns("fees"), time_text="fee", earliest=earliest)


def fee_reject_reason() -> Column:
    """Why a fee candidate cannot be stored."""
    return F.when(F.col("needed") & F.col("msg_fee").isNull(), F.lit("bad_msg_fee")).otherwise(F.lit("bad_fee_amount"))


def fee_rejects(txs: DataFrame, rules: FeeRules = FeeRules(), types: EventTypes = EventTypes()) -> DataFrame:
    """Distinct transactions that cannot get a fee row, with the reason."""
    c = fee_candidates(_with_row_id(txs), rules, types, extra=("row_id",))
    return c.where(~fee_row_ok()).select(
        F.lit("fees").alias("source"), "tx_hash", "block_height",
        F.lit(None).cast("int").alias("event_index"), fee_reject_reason().alias("reason"),
        _fee_reject_detail().alias("detail"), "row_id",
    ).dropDuplicates()


def _fee_reject_detail() -> Column:
    return F.when(F.col("needed") & F.col("msg_fee").isNull(), F.col("msg_fee_text")).otherwise(F.col("fee_amount"))


def _with_row_id(txs: DataFrame) -> DataFrame:
    """Transactions with `row_id`, which tells differing deliveries apart."""
    return txs if "row_id" in txs.columns else txs.withColumn("row_id", row_fingerprint(txs))


# ------------------------------------------------------------ markers

def marker_transfer_family(types: EventTypes = EventTypes()) -> EventFamily:
    return EventFamily({types.marker("Transfer"): {c: c for c in MARKER_TRANSFER_COLUMNS}})


def marker_supply_family(types: EventTypes = EventTypes()) -> EventFamily:
    spec = {types.marker(kind): {c: c for c in cols} for kind, cols in MARKER_SUPPLY_COLUMNS.items()}
    return EventFamily(spec, columns=[c for c in _columns("marker_supply")
                                      if c not in ("event_type", "block_height", "block_timestamp", "tx_hash")])


def marker_transfers(txs: DataFrame, blocks: DataFrame, types: EventTypes = EventTypes(),
                     earliest: Sequence[str] = ()) -> DataFrame:
    """The marker_transfer table: one row per marker Transfer event."""
    rows = project_events(txs, marker_transfer_family(types), tx_cols=("tx_hash", "block_height", *earliest))
    return finish_fact(rows, blocks, _columns("marker_transfer"), earliest=earliest)


def marker_supply(txs: DataFrame, blocks: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    """The marker_supply table: eight lifecycle event types in one wide log."""
    return finish_fact(project_events(txs, marker_supply_family(types)), blocks, _columns("marker_supply"))


# ------------------------------------------------------------ account attributes

def attribute_family(types: EventTypes = EventTypes()) -> EventFamily:
    return EventFamily({
        types.attribute("Add"): {"name": "name", "value": "value", "type": "type",
                                 "account": "account", "owner": "owner"},
        types.attribute("Update"): {"name": "name", "value": ["update_value", "original_value"],
                                    "type": ["update_type", "original_type"],
                                    "account": "account", "owner": "owner"},
        types.attribute("Delete"): {"name": "name", "account": "account", "owner": "owner"},
        types.attribute("DistinctDelete"): {"name": "name", "value": "value", "type": "attribute_type",
                                            "account": "account", "owner": "owner"},
    }, columns=["name", "value", "type", "account", "owner"])


def _type_ok() -> Column:
    return F.col("type").isNull() | F.col("type").isin(*VALID_ATTRIBUTE_TYPES)


def attribute_event_rows(txs: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    return project_events(txs, attribute_family(types))


def attribute_events(txs: DataFrame, blocks: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    """The attributes table.  An event with an invalid attribute type is left
    out (see `attribute_rejects`); the others still load."""
    rows = attribute_event_rows(txs, types).where(_type_ok())
    return finish_fact(rows, blocks, _columns("attributes"))


def attribute_rejects(txs: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    """Attribute events left out for their type, each place in each distinct
    transaction once."""
    return _attribute_rejects(project_events(_with_row_id(txs), attribute_family(types),
                                             tx_cols=("tx_hash", "block_height", "row_id")))


def _attribute_rejects(rows: DataFrame) -> DataFrame:
    return rows.where(~_type_ok()).select(
        F.lit("attributes").alias("source"), "tx_hash", "block_height", "event_index",
        F.lit("bad_attribute_type").alias("reason"), F.col("type").alias("detail"), "row_id",
    ).dropDuplicates()


# ------------------------------------------------------------ errors

def tx_errors(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Failed transactions with error code and module, one row per hash."""
    t = txs.where(~is_success("code")).select(
        "tx_hash", F.col("height").alias("block_height"),
        F.col("code").alias("error_code"), "codespace", "gas_wanted", "gas_used",
    )
    info = F.when(F.coalesce(F.col("codespace"), F.lit("")) == "", F.col("error_code").cast("string")) \
        .otherwise(F.concat_ws(":", "codespace", F.col("error_code").cast("string")))
    t = t.withColumn("info", info)
    columns = ["tx_hash", "block_height", "block_timestamp", "error_code", "codespace",
               "gas_wanted", "gas_used", "info"]
    return finish_fact(t, blocks, columns,
                       hash_columns=["tx_hash", "block_height", "block_timestamp", "error_code", "info"])


# ------------------------------------------------------------ registry

Extractor = Callable[[DataFrame, DataFrame], DataFrame]


def builtin_extractors(rules: FeeRules = FeeRules(), types: EventTypes = EventTypes()) -> dict[str, Extractor]:
    """The five stored tables, keyed by name."""
    return {
        "coin_transfer": lambda t, b: coin_transfers(t, b),
        "fees": lambda t, b: fees(t, b, rules, types),
        "marker_transfer": lambda t, b: marker_transfers(t, b, types),
        "marker_supply": lambda t, b: marker_supply(t, b, types),
        "attributes": lambda t, b: attribute_events(t, b, types),
    }


def rejects(txs: DataFrame, rules: FeeRules = FeeRules(), types: EventTypes = EventTypes()) -> DataFrame:
    """All rows held back from the fact tables, with a reason."""
    return fee_rejects(txs, rules, types).unionByName(attribute_rejects(txs, types))


# ------------------------------------------------------------ all tables in one pass

FEE = "fee"  # stands for an event type in the rows that a transaction's fee gives


def event_sources(types: EventTypes = EventTypes()) -> dict[str, list[str]]:
    """The event types that each fact table takes; fees come from no event."""
    return {"coin_transfer": ["transfer"], "marker_transfer": list(marker_transfer_family(types).spec),
            "marker_supply": list(marker_supply_family(types).spec), "attributes": list(attribute_family(types).spec)}


def table_of(event_type: str, types: EventTypes = EventTypes()) -> Column:
    """The fact table that takes an event, or null."""
    return F.coalesce(*[F.when(F.col(event_type).isin(kinds), F.lit(name)) for name, kinds in event_sources(types).items()])


def staged_rows(txs: DataFrame, rules: FeeRules = FeeRules(), types: EventTypes = EventTypes()) -> DataFrame:
    """What the five fact tables and the rejects need of the transactions, read once.

    One row for each event that a table takes and for each fee, named by
    `table`, with cleaned attributes.  `staged_tables` makes the tables of it.
    """
    taken = [kind for kinds in event_sources(types).values() for kind in kinds]
    t = _with_charge(_with_row_id(txs).withColumnRenamed("height", "block_height").select(
        "tx_hash", "block_height", "row_id", "code", "fee_height", "gas_wanted", "fee_amount", "fee_denom", "payer",
        "events", *[F.when(has_fee_row(), c).alias(n) for c, n in zip(_message_fee(types), ("msg_fee_text", "msg_fee"))]), rules)
    fee = F.struct(F.when(fee_row_ok(), F.col("charged").cast("string")).alias("fee"), "fee_denom", F.col("payer").alias("sender"),
                   F.when(~fee_row_ok(), fee_reject_reason()).alias("reason"), F.when(~fee_row_ok(), _fee_reject_detail()).alias("detail"))
    no_attributes = F.lit(None).cast(txs.schema["events"].dataType.elementType["attributes"].dataType)
    fee_event = F.array(F.struct(F.lit(None).cast("int").alias("event_index"), F.lit(FEE).alias("event_type"),
                                 no_attributes.alias("attributes")))
    events = F.filter(indexed_events("events"), lambda e: e["event_type"].isin(taken))
    none = F.slice(fee_event, 1, 0)
    ev = t.select("tx_hash", "block_height", "row_id", fee.alias("fee"), F.explode(F.concat(
        F.when(has_fee_row(), fee_event).otherwise(none), F.when(is_success("code"), events).otherwise(none))).alias("ev"))
    return ev.select(F.coalesce(table_of("ev.event_type", types), F.lit("fees")).alias("table"), "tx_hash", "block_height", "row_id", "ev.event_index", "ev.event_type",
                     clean_attributes("ev.attributes").alias("attributes"),
                     F.when(F.col("ev.event_type") == FEE, F.col("fee")).alias("fee"))


def staged_tables(staged: DataFrame, blocks: DataFrame | None, types: EventTypes = EventTypes()) -> dict[str, DataFrame]:
    """The fact tables of `staged_rows`, equal to those of their extractors.

    Rows that carry a block_time of their own need no `blocks`; rows without
    fees give the four tables that come from events.
    """
    own = ("block_time",) if "block_time" in staged.columns else ()
    ids = ("tx_hash", "block_height", *own)

    def of(name: str) -> DataFrame:
        return staged.where(F.col("table") == name)

    rows = {
        "coin_transfer": coin_columns(of("coin_transfer"), extra=own),
        "marker_transfer": family_columns(of("marker_transfer"), marker_transfer_family(types), ids),
        "marker_supply": family_columns(of("marker_supply"), marker_supply_family(types), ids),
        "attributes": family_columns(of("attributes"), attribute_family(types), ids).where(_type_ok()),
    }
    if "fee" in staged.columns:
        rows["fees"] = of("fees").where("fee.reason IS NULL").select(*ids, "fee.*")
    return {name: finish_fact(r, blocks, _columns(name), time_text="fee" if name == "fees" else "iso") for name, r in rows.items()}


def staged_rejects(staged: DataFrame, types: EventTypes = EventTypes()) -> DataFrame:
    """The rejects of `staged_rows`, equal to `rejects`."""
    ids = ("tx_hash", "block_height", "row_id")
    events = _attribute_rejects(family_columns(staged.where("table = 'attributes'"), attribute_family(types), ids))
    if "fee" not in staged.columns:
        return events
    held = staged.where("table = 'fees' AND fee.reason IS NOT NULL").select(
        F.lit("fees").alias("source"), "tx_hash", "block_height", "event_index", "fee.reason", "fee.detail", "row_id")
    return held.dropDuplicates().unionByName(events)


def run_extractors(
    txs: DataFrame, blocks: DataFrame, extractors: Mapping[str, Extractor]
) -> dict[str, DataFrame | Exception]:
    """Apply user-supplied extractors; each result keeps its own name.

    Each is an independent lazy plan, so a failure while planning one does
    not stop the others: failures are returned as exceptions in place of
    the DataFrame.
    """
    out: dict[str, DataFrame | Exception] = {}
    for name, fn in extractors.items():
        try:
            out[name] = fn(txs, blocks)
        except Exception as exc:
            out[name] = exc
    return out


__all__ = [
    "EventFamily", "project_events", "family_table", "coin_transfer_rows", "coin_transfers",
    "fee_candidates", "fees", "fee_rejects", "marker_transfers", "marker_supply",
    "attribute_events", "attribute_rejects", "tx_errors", "builtin_extractors", "rejects",
    "run_extractors", "distinct_transactions", "with_block_time", "row_hash", "DEC",
]
