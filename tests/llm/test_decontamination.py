"""Benchmark passages in documents against a comparison of all windows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from ledgerflow.llm.decontamination import WINDOW, benchmark_spans, contamination_report

DOCS = "doc_id long, text string, run string, items int"
ITEMS = "item_id long, text string, doc_id string"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def compared(docs, items):
    windows = {}
    for item_id, text in items:
        own = words(text)
        size = min(WINDOW, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(item_id)
    found = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids |= windows[tuple(own[i:i + size])]
        ids = sorted(str(i) for i in ids if i is not None)
        found.append((doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return found


def order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_report_is_that_of_comparing_all_windows(spark):
    rng = random.Random(4)
    few = ["a", "b", "É", "ü1", "tree"]

    def made_up(n, letters=few):
        return " ".join(rng.choice(letters) + rng.choice(["", ",", "\n", " -"]) for _ in range(n))

    items = [(i, made_up(n)) for i, n in enumerate([1, 2, 3, 9, 10, 11, 40, 40])]
    items += [(9, None), (10, " ,;"), (11, items[6][1]), (3, items[7][1]), (None, made_up(12))]
    many = [f"w{i}" for i in range(300)]
    long = " ".join(rng.choices(many, k=60))
    items += [(12, long)]
    docs = [(i, made_up(rng.choice([0, 1, 5, 30]), many)) for i in range(40)]
    docs += [(i, f"{made_up(8, many)} {items[rng.randrange(len(items))][1]} {made_up(5, many)}") for i in range(40, 80)]
    docs += [(80, None), (81, ""), (None, items[6][1].upper()), (41, docs[41][1]), (41, "other"), (2 ** 60 + 1, long)]
    docs += [(82, "start " * 300_000 + long), (83, long.replace(" ", "  ..")), (84, " ".join(long.split()[5:14]))]
    found = contamination_report(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3),
                                 spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    assert order(found.collect()) == order(compared(docs, items))


def test_spans_name_their_items(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(7, f"so {text} then", "x", 1)], DOCS)
    found = benchmark_spans(docs, spark.createDataFrame([(1, text, "x"), (2, text, "x")], ITEMS)).collect()
    assert sorted((r.doc_id, r["first"], r["last"], sorted(r["items"])) for r in found) == [
        (7, i, i + 10, ["1", "2"]) for i in (1, 2, 3)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "one two three", "x", 1)], DOCS), spark.createDataFrame([], ITEMS)
    assert [tuple(r)[:4] for r in contamination_report(docs, none).collect()] == [(1, 3, 0, 0)]
    assert contamination_report(docs.limit(0), spark.createDataFrame([(1, "one two", "x")], ITEMS)).collect() == []
