"""Column expressions for coins, row hashes, block times and attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- coins

def coin_items(col: Column | str) -> Column:
    """Split a comma-joined coin string into its items, with no trimming.

    The empty string gives one empty item; null gives null.
    """
    return F.split(_as_col(col), ",", -1)


def coin_amount(item: Column | str, split: str = "leading") -> Column:
    """Amount part of one coin item such as `2979nhash`.

    `leading` (default): the leading run of digits.  `trailing`: everything
    before the trailing run of non-digits, which splits a denom that
    contains digits (`10ibc/AB12CD`) inside the denom.
    """
    c = _as_col(item)
    if split == "leading":
        return F.regexp_extract(c, r"\A([0-9]*)", 1)
    if split == "trailing":
        return F.regexp_extract(c, r"(?s)\A(.*?)([^0-9]*)\z", 1)
    raise ValueError(f"split must be 'leading' or 'trailing', not {split!r}")


def coin_denom(item: Column | str, split: str = "leading") -> Column:
    """Denom part of one coin item; see `coin_amount`."""
    c = _as_col(item)
    if split == "leading":
        return F.regexp_extract(c, r"(?s)\A[0-9]*(.*)\z", 1)
    if split == "trailing":
        return F.regexp_extract(c, r"(?s)\A(.*?)([^0-9]*)\z", 2)
    raise ValueError(f"split must be 'leading' or 'trailing', not {split!r}")


def exact_amount(col: Column | str, empty_as_zero: bool = True) -> Column:
    """An amount string as `decimal(38,0)`.

    1 to 38 digits convert.  With `empty_as_zero`, meant for sums over stored
    amounts, the empty string is 0 and a longer number stops the job: a sum
    that left it out would be wrong unnoticed.  Without it everything else is
    null, for callers that report such amounts themselves.
    """
    c = _as_col(col)
    digits = c.rlike(r"\A[0-9]{1,38}\z")
    value = F.when(digits, c.cast("decimal(38,0)"))
    if empty_as_zero:
        value = value.when(c == "", F.lit(0).cast("decimal(38,0)")).when(
            c.rlike(r"\A[0-9]{39,}\z"), F.raise_error(F.concat(F.lit("amount over 38 digits: "), c)).cast("decimal(38,0)"))
    return value


# ---------------------------------------------------------------- hashes

def row_hash(cols: Sequence[Column | str]) -> Column:
    """Content key: upper-case hex SHA-256 of the non-null values, joined with
    no separator, in the given column order.  Null and '' hash alike."""
    parts = [_as_col(c).cast("string") for c in cols]
    return F.upper(F.sha2(F.concat_ws("", *parts), 256))


def packed_hex(col: Column | str) -> Column:
    """Upper-case hexadecimal text as bytes, half as long, for rows that are
    moved.  Other text stays as it is, behind a mark; see `unpacked_hex`."""
    c = _as_col(col)
    return F.when(F.hex(F.unhex(c)) == c, F.concat(F.unhex(F.lit("00")), F.unhex(c))).otherwise(
        F.concat(F.unhex(F.lit("01")), c.cast("binary")))


def unpacked_hex(col: Column | str) -> Column:
    """The text that `packed_hex` was given."""
    c = _as_col(col)
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.unhex(F.lit("00")), F.hex(rest)).otherwise(rest.cast("string"))


# ---------------------------------------------------------------- times

def block_timestamp(text: Column | str) -> Column:
    """RFC 3339 block time text as a UTC timestamp, cut to microseconds."""
    return _as_col(text).cast("timestamp")


def _fraction(text: Column) -> Column:
    return F.regexp_extract(text, r"\.([0-9]+)", 1)


def iso_time_text(text: Column | str) -> Column:
    """Block time text with trailing fraction zeros removed, and the dot too
    when no digit remains (`10:00:05.500Z` -> `10:00:05.5Z`)."""
    c = _as_col(text)
    cut = F.regexp_replace(c, r"(\.[0-9]*?)0+(Z|[+-][0-9:]+)\z", "$1$2")
    return F.regexp_replace(cut, r"\.(Z|[+-][0-9:]+)\z", "$1")


def fee_time_text(text: Column | str) -> Column:
    """Block time text in the shape used by the fee table's row hash.

    The fraction is padded to the fewest of 3, 6 or 9 digits that hold its
    significant digits, or dropped when zero; when it is dropped and the
    seconds are zero, the `:00` seconds are dropped as well
    (`10:00:00Z` -> `10:00Z`, `19:27:44.63516394Z` -> `19:27:44.635163940Z`).
    """
    c = _as_col(text)
    frac = F.regexp_replace(_fraction(c), r"0+\z", "")
    n = F.length(frac)
    padded = (
        F.when(n == 0, F.lit(""))
        .when(n <= 3, F.concat(F.lit("."), F.rpad(frac, 3, "0")))
        .when(n <= 6, F.concat(F.lit("."), F.rpad(frac, 6, "0")))
        .otherwise(F.concat(F.lit("."), F.rpad(frac, 9, "0")))
    )
    head = F.regexp_extract(c, r"\A([^.Z+]*?)(\.[0-9]+)?(Z|[+-][0-9:]+)\z", 1)
    zone = F.regexp_extract(c, r"(Z|[+-][0-9:]+)\z", 1)
    head = F.when((n == 0) & head.endswith(":00") & (F.length(head) > 16),
                  head.substr(F.lit(1), F.length(head) - 3)).otherwise(head)
    return F.concat(head, padded, zone)


# ---------------------------------------------------------------- attributes

def attr_last(attrs: Column | str, key: str) -> Column:
    """Value of the last attribute with `key` (a repeated key: last wins);
    null when the key is absent."""
    matches = F.filter(_as_col(attrs), lambda a: a["key"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["value"]


def has_attr(attrs: Column | str, key: str) -> Column:
    return F.exists(_as_col(attrs), lambda a: a["key"].eqNullSafe(F.lit(key)))


def attrs_as_map(attrs: Column | str) -> Column:
    """Attribute list as a map; the last value of a repeated key wins.

    Entries with a null key are skipped (a map key cannot be null).  Null
    values stay null.  Keys and values are not decoded.
    """
    a = _as_col(attrs)
    keep = F.filter(
        a,
        lambda x, i: x["key"].isNotNull()
        & ~F.exists(F.slice(a, i + 2, F.size(a)), lambda y: y["key"].eqNullSafe(x["key"])),
    )
    return F.map_from_entries(F.transform(keep, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value"))))
