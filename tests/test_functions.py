"""Coins, row hashes, time texts and attribute maps."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.ledger import (
    attrs_as_map, coin_amount, coin_denom, coin_items, fee_time_text, iso_time_text, packed_hex, row_hash,
    unpacked_hex,
)


def one(spark, value, fn, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("v"))).first()[0]


@pytest.mark.parametrize("text,amount,denom", [
    ("7abc", "7", "abc"), ("100nhash", "100", "nhash"), ("", "", ""), ("10ibc/AB12CD", "10", "ibc/AB12CD"),
])
def test_leading_split(spark, text, amount, denom):
    assert one(spark, text, coin_amount) == amount
    assert one(spark, text, coin_denom) == denom


def test_trailing_split_keeps_old_result(spark):
    assert one(spark, "10ibc/AB12CD", lambda c: coin_amount(c, "trailing")) == "10ibc/AB12"
    assert one(spark, "10ibc/AB12CD", lambda c: coin_denom(c, "trailing")) == "CD"


def test_coin_items_no_trimming(spark):
    assert one(spark, "7abc, 100nhash", coin_items) == ["7abc", " 100nhash"]
    assert one(spark, "", coin_items) == [""]


def test_row_hash_rules(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "", "b")], "x string, y string, z string")
    h = [r[0] for r in df.select(row_hash(["x", "y", "z"])).collect()]
    assert h[0] == h[1] == hashlib.sha256(b"ab").hexdigest().upper()
    swapped = df.select(row_hash(["z", "y", "x"])).first()[0]
    assert swapped != h[0]


@pytest.mark.parametrize("text,iso,fee", [
    ("2021-04-06T18:42:45.484546479Z", "2021-04-06T18:42:45.484546479Z", "2021-04-06T18:42:45.484546479Z"),
    ("2021-04-06T19:27:44.63516394Z", "2021-04-06T19:27:44.63516394Z", "2021-04-06T19:27:44.635163940Z"),
    ("2021-04-06T10:00:05.500Z", "2021-04-06T10:00:05.5Z", "2021-04-06T10:00:05.500Z"),
    ("2021-04-06T10:00:00Z", "2021-04-06T10:00:00Z", "2021-04-06T10:00Z"),
    ("2021-04-06T10:00:00.000Z", "2021-04-06T10:00:00Z", "2021-04-06T10:00Z"),
    ("2021-04-06T10:00:07.100000Z", "2021-04-06T10:00:07.1Z", "2021-04-06T10:00:07.100Z"),
])
def test_time_texts(spark, text, iso, fee):
    assert one(spark, text, iso_time_text) == iso
    assert one(spark, text, fee_time_text) == fee


def test_attribute_map_last_wins(spark):
    df = spark.createDataFrame([([("k", "1", None), ("j", None, True), ("k", "2", None), (None, "x", None)],)],
                               "a array<struct<key:string,value:string,index:boolean>>")
    assert df.select(attrs_as_map("a")).first()[0] == {"k": "2", "j": None}


@pytest.mark.parametrize("text,size", [
    ("0A" * 32, 33), ("0a" * 32, 65), ("A", 2), ("", 1), ("h\u00e9x", 5), ("00", 2), (None, None),
])
def test_hashes_are_moved_as_bytes_and_come_back_as_they_were(spark, text, size):
    assert one(spark, text, lambda c: F.octet_length(packed_hex(c))) == size
    assert one(spark, text, lambda c: unpacked_hex(packed_hex(c))) == text
