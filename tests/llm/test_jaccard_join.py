"""The similarity join against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm import jaccard_join as J


def plain_components(rows):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    up = list(range(len(rows)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                up[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(40):
        base = [word() for _ in range(rng.choice([1, 3, 5, 6, 9, 13, 20, 80, 200]))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) if rng.random() < 0.5 else "\n".join(copy).upper())
    rows += [None, "", " \t\n", "x" * 5000, "a b c", "A  B\nc"]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("tile", [4096, 8])
def test_components_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(J, "TILE_SETS", tile)
    rows = made_up_rows(tile)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, label string")
    assert sorted(map(tuple, J.similar_documents(docs).collect())) == plain_components(rows)


def test_empty_table(spark):
    assert J.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_ids_are_separate_documents(spark):
    rows = [(1, "a b c d e f"), (1, "p q r s t u"), (2, "p q r s t u"), (3, "a b c d e f")]
    got = J.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1)]


def test_tree_prunes_but_keeps_every_link():
    rng = np.random.default_rng(5)
    pool = np.sort(rng.integers(0, 1 << 60, 400).astype(np.uint64))
    sets = [np.sort(rng.choice(pool, rng.integers(3, 60), replace=False)) for _ in range(60)]
    sets += [np.sort(np.unique(np.r_[s[1:], pool[i:i + 1]])) for i, s in enumerate(sets)]
    pairs = {(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}

    def groups(links):
        up = list(range(len(sets)))
        for a, b in links:
            up = [up[a] if x == up[b] else x for x in up]
        return [up.index(x) for x in up]

    assert groups(J.linked_sets(sets)) == groups(pairs)
