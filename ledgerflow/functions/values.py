"""Attribute value decoding as built-in Spark expressions.

Ledger event values arrive JSON-quoted and often base64-encoded, sometimes
several times over.  Everything here is a Catalyst expression, so it runs
inside the JVM next to the scan with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decode-and-unquote passes applied when cleaning a value.
CLEAN_PASSES = 10

# `\A` and `\z` anchor the whole string: Java's `$` would also match before
# a trailing newline.
_BASE64_PADDED = r"\A[A-Za-z0-9+/]*=*\z"
_PRINTABLE_TEXT = r"\A[\x20-\x7E]*\z"


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _base64_body(s: Column) -> tuple[Column, Column]:
    """The text with trailing '=' removed, and whether it is valid base64.

    Valid means only the base64 alphabet and a length that is not 1 mod 4.
    The alphabet check also admits trailing '=', so one regular expression
    settles it before the padding is cut.
    """
    ok = s.rlike(_BASE64_PADDED)
    body = F.rtrim(s, F.lit("="))
    return body, ok & ((F.length(body) % 4) != 1)


def _unquote(t: Column) -> Column:
    """Remove one leading and one trailing double quote when both are present."""
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` (a one-element transform),
    so a sub-expression used several times is not recomputed."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _clean_step(s: Column) -> Column:
    body, ok = _base64_body(s)
    # Bytes read as text; malformed UTF-8 becomes U+FFFD, which then fails
    # the printable check below, so the step keeps `s`.
    decoded = F.when(ok, F.unbase64(body).cast("string")).otherwise(s)
    return _let(
        decoded,
        lambda d: _let(_unquote(d), lambda t: F.when(t.rlike(_PRINTABLE_TEXT), t).otherwise(s)),
    )


def clean_value(col: Column | str, passes: int = CLEAN_PASSES) -> Column:
    """Strip up to `passes` layers of base64 and surrounding quotes.

    One pass maps s to t = unquote(decode(s)) when t is entirely printable
    ASCII (0x20..0x7E) and leaves s otherwise.  The passes are folded with
    `aggregate`, so the expression stays small whatever the pass count.  A
    pass that changes nothing would change nothing again, so the fold
    carries a `settled` flag and later passes skip the work; most values
    settle after one or two passes.  Null stays null and the empty string
    stays empty.
    """
    value = _as_col(col)
    # Most values are plain.  What is neither quoted nor base64 stays as it is,
    # and the length alone tells so for many, before any regular expression.
    fits = F.length(F.rtrim(value, F.lit("="))) % 4 != 1
    encoded = value.startswith('"') | (fits & value.rlike(_BASE64_PADDED))
    start = F.struct(value.alias("v"), F.lit(False).alias("settled"))

    def step(acc, _i):
        return F.when(acc["settled"], acc).otherwise(
            _let(_clean_step(acc["v"]), lambda t: F.struct(
                t.alias("v"), F.coalesce(t == acc["v"], F.lit(True)).alias("settled"))))

    cleaned = F.aggregate(F.sequence(F.lit(1), F.lit(int(passes))), start, step, lambda acc: acc["v"])
    return F.when(encoded, cleaned).otherwise(value)


def decode_base64_once(col: Column | str) -> Column:
    """Base64-decode a value once; text that is not base64 or not UTF-8 stays.

    No unquoting or printable check is applied.  Null stays null.
    """
    c = _as_col(col)
    body, ok = _base64_body(c)
    raw = F.unbase64(body)
    # A UTF-8 round trip that reproduces the bytes means they were valid
    # UTF-8.  The decode sits inside the base64 branch: CASE evaluates only
    # the branch taken, so text that is not base64 is never decoded.
    utf8 = F.encode(raw.cast("string"), "UTF-8") == raw
    return F.when(ok, F.when(utf8, raw.cast("string")).otherwise(c)).otherwise(c)


def clean_attributes(attrs: Column | str, passes: int = CLEAN_PASSES) -> Column:
    """An attribute array with every value cleaned by `clean_value`.

    One cleaning expression serves all keys of an event, which keeps plans
    small when many columns are read from the same event.
    """
    return F.transform(
        _as_col(attrs),
        lambda a: F.struct(
            a["key"].alias("key"),
            clean_value(a["value"], passes).alias("value"),
            a["index"].alias("index"),
        ),
    )
