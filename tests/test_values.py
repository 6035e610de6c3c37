"""Value cleaning and one-pass decoding against a plain Python model."""

from __future__ import annotations

import base64

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.values import clean_value, decode_base64_once


def model_step(s):
    body = s.rstrip("=")
    t = s
    if all(c.isascii() and (c.isalnum() or c in "+/") for c in body) and len(body) % 4 != 1:
        raw = base64.b64decode(body + "=" * (-len(body) % 4))
        t = raw.decode("utf-8", errors="replace")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1]
    return t if all(0x20 <= ord(c) <= 0x7E for c in t) else s


def model_clean(s):
    if s is None:
        return None
    for _ in range(10):
        s = model_step(s)
    return s


def clean_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(clean_value("v")).collect()]


def b64(text, times=1):
    for _ in range(times):
        text = base64.b64encode(text.encode()).decode()
    return text


@pytest.mark.parametrize("raw,expected", [
    ("nhash", "nhash"), ("send", "send"), ("1000", "1000"), ("", ""),
    ('"nhash"', "nhash"), ("Im5oYXNoIg==", "nhash"), ('"café"', '"café"'), ("ab", "i"),
    (None, None),
])
def test_clean_examples(spark, raw, expected):
    assert clean_all(spark, [raw]) == [expected]


def test_eleven_layers_leave_one(spark):
    inner = "lx1abcdefabcdefabcdefabcdefabcdefabcdefab"
    assert clean_all(spark, [b64(inner, 11)]) == [b64(inner, 1)]


def test_trailing_newline_is_not_printable(spark):
    assert clean_all(spark, ['"x"\n']) == ['"x"\n']


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=12),
    st.builds(lambda s, n: b64('"' + s + '"', n), st.text(max_size=8), st.integers(0, 4)),
), min_size=1, max_size=8))
def test_clean_matches_model(spark, values):
    assert clean_all(spark, values) == [model_clean(v) for v in values]


def test_decode_once(spark):
    df = spark.createDataFrame([("YW1vdW50",), ("not base64!",), (None,), ("/w==",)], "v string")
    got = [r[0] for r in df.select(decode_base64_once("v")).collect()]
    assert got == ["amount", "not base64!", None, "/w=="]


def test_clean_plan_has_no_python(spark):
    df = spark.createDataFrame([("x",)], "v string").select(clean_value("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
