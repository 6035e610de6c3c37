"""Fee rules: which fee a transaction is really charged.

A failed transaction from a cut-over height on pays gas_wanted x price; a
successful one inside a known-bad height range that declared no message fee
pays the same; everything else pays its declared fee.  `h` is the height
written in the fee record (`fee_height`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .ledger import attr_last, coin_amount, exact_amount

MSG_FEE_SCHEMA = "array<struct<msg_type:string,count:string,total:string,recipient:string>>"


@dataclass(frozen=True)
class EventTypes:
    """Event type names of one chain; the module prefix is configurable."""

    namespace: str = "lex"

    @property
    def marker_prefix(self) -> str:
        return f"{self.namespace}.marker.v1.EventMarker"

    @property
    def attribute_prefix(self) -> str:
        return f"{self.namespace}.attribute.v1.EventAttribute"

    @property
    def msg_fees(self) -> str:
        return f"{self.namespace}.msgfees.v1.EventMsgFees"

    def marker(self, kind: str) -> str:
        return self.marker_prefix + kind

    def attribute(self, kind: str) -> str:
        return self.attribute_prefix + kind


@dataclass(frozen=True)
class FeeRules:
    """Heights and price of the fee rules."""

    msg_fee_height: int = 6214910
    bad_range_low: int = 8721085
    bad_range_high: int = 10046412
    gas_price: int = 1905


DEC = "decimal(38,0)"


def is_success(code: Column | str = "code") -> Column:
    """Null (field absent) and 0 both mean success."""
    c = F.col(code) if isinstance(code, str) else code
    return c.isNull() | (c == 0)


def msg_fee_value(events: Column | str = "events", types: EventTypes = EventTypes()) -> Column:
    """Raw text of the last attribute of the last message-fee event, or null."""
    ev = F.col(events) if isinstance(events, str) else events
    fee_events = F.filter(ev, lambda e: e["event_type"] == F.lit(types.msg_fees))
    last = F.try_element_at(fee_events, F.lit(-1))
    return F.try_element_at(last["attributes"], F.lit(-1))["value"]


def msg_fee_event_count(events: Column | str = "events", types: EventTypes = EventTypes()) -> Column:
    ev = F.col(events) if isinstance(events, str) else events
    return F.size(F.filter(ev, lambda e: e["event_type"] == F.lit(types.msg_fees)))


def msg_fees_readable(value: Column) -> Column:
    """Whether the value is a JSON array of objects."""
    arr = F.when(F.json_array_length(value).isNotNull(), F.from_json(value, MSG_FEE_SCHEMA))
    return arr.isNotNull() & F.forall(arr, lambda x: x.isNotNull())


def msg_fees_complete(value: Column) -> Column:
    """Whether the value is a JSON array of objects that all carry a `total`."""
    return msg_fees_readable(value) & F.forall(F.from_json(value, MSG_FEE_SCHEMA), lambda x: x["total"].isNotNull())


def msg_fee_amount(events: Column | str = "events", types: EventTypes = EventTypes()) -> Column:
    """The transaction's message fee as decimal(38,0).

    0 with no message-fee event or an empty array; else the leading-digit
    amount of `total` in the first element.  Null when the value cannot be
    read: missing, no JSON array, or a first total that starts with no digit.
    """
    value = msg_fee_value(events, types)
    elements = F.json_array_length(value)
    total = F.get_json_object(value, "$[0].total")
    return (
        F.when((msg_fee_event_count(events, types) == 0) | (elements == 0), F.lit(0).cast(DEC))
        .when(elements > 0, exact_amount(coin_amount(total), empty_as_zero=False))
    )


def fee_rule(code: Column, fee_height: Column, msg_fee: Column, rules: FeeRules = FeeRules()) -> Column:
    """Name of the first matching fee rule.  An unknown (null) message fee
    counts as 0."""
    failed = ~is_success(code)
    in_range = fee_height.between(rules.bad_range_low, rules.bad_range_high)
    return (
        F.when(failed & (fee_height >= rules.msg_fee_height), F.lit("failed_gas"))
        .when(failed, F.lit("failed_declared"))
        .when(in_range & (F.coalesce(msg_fee, F.lit(0).cast(DEC)) == 0), F.lit("corrected_gas"))
        .otherwise(F.lit("declared"))
    )


def charged_fee(rule: Column, gas_wanted: Column, declared: Column, rules: FeeRules = FeeRules()) -> Column:
    """Fee charged under `rule`, exact."""
    by_gas = gas_wanted.cast(DEC) * F.lit(rules.gas_price).cast(DEC)
    return F.when(rule.isin("failed_gas", "corrected_gas"), by_gas.cast(DEC)).otherwise(declared.cast(DEC))


def needs_msg_fee(code: Column, fee_height: Column, rules: FeeRules = FeeRules()) -> Column:
    """Whether the charged fee depends on the message fee."""
    return is_success(code) & F.coalesce(fee_height.between(rules.bad_range_low, rules.bad_range_high), F.lit(False))


__all__ = [
    "EventTypes", "FeeRules", "DEC", "is_success", "msg_fee_value", "msg_fee_event_count",
    "msg_fees_readable", "msg_fees_complete", "msg_fee_amount", "fee_rule", "charged_fee",
    "needs_msg_fee", "attr_last",
]
