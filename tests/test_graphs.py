"""Graph jobs against brute-force versions on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np

from ledgerflow.plans.graphs import connected_components, pagerank


def random_graph(seed, n=30, m=70):
    rnd = random.Random(seed)
    names = [f"n{i:02d}" for i in range(n)]
    edges = {}
    for _ in range(m):
        # A hub takes part in many edges, as a busy exchange account would.
        a = "n00" if rnd.random() < 0.3 else rnd.choice(names)
        b = rnd.choice(names)
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0.0) + rnd.choice([1.0, 5.0, 250.0])
    return names, edges


def test_pagerank_matches_power_iteration(spark):
    names, edges = random_graph(3)
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for (a, b), x in edges.items():
        w[idx[a], idx[b]] = x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * (w[out > 0] / out[out > 0, None])).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + dangling / n)
        done = np.abs(nxt - r).sum() < 1e-12
        r = nxt
        if done:
            break
    e = spark.createDataFrame([(a, b, x) for (a, b), x in edges.items()], "src string, dst string, w double")
    v = spark.createDataFrame([(x,) for x in names], "node string")
    got = {row.node: row.rank for row in pagerank(e, v).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name in names:
        assert abs(got[name] - r[idx[name]]) < 1e-8


def test_components_match_union_find(spark):
    names, edges = random_graph(5, n=40, m=25)
    parent = {x: x for x in names}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in names:
        members.setdefault(find(x), []).append(x)
    want = {x: min(group) for group in members.values() for x in group}
    e = spark.createDataFrame(list(edges), "src string, dst string")
    v = spark.createDataFrame([(x,) for x in names], "node string")
    got = {row.node: row.label for row in connected_components(e, v).collect()}
    assert got == want


def test_rank_rounds_do_not_extract_transfers_again(spark, sf001, monkeypatch):
    from ledgerflow.plans import graphs as module
    plans = []

    def watched(edges, nodes):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (edges, nodes))
        return nodes.selectExpr("node", "1D AS rank")

    monkeypatch.setattr(module, "pagerank", watched)
    module.fund_flow_rank(spark, sf001)
    assert len(plans) == 2 and not any("events" in plan for plan in plans)
