"""Exact top-k search by integer inner product, pruned as MaxScore does.

A query is a bag of terms: its dimensions, each with the largest score that
any vector of a shard can get from it.  The half of the terms whose scores vary
most is summed for every vector, which gives a first k-th best score.  The other
terms are probed, a few at a time, only for vectors that their bounds can still
lift to that score.  Shards are searched apart and their k best merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024
PROBE_TERMS = 8


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id, copy and terms: floor(scale * x) of each component, as double.

    Vectors that are null or hold a null, NaN or infinite component are left
    out.  `copy` tells rows that repeat a vec_id apart.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    same = Window.partitionBy("vec_id").orderBy("terms")
    return (vectors.where(F.col("embedding").isNotNull() & fit).select("vec_id", terms.alias("terms"))
            .withColumn("copy", F.row_number().over(same)))


def best_in_shard(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query row its k best vectors: query index, places, scores.

    `ids` breaks ties, smaller first; `own` is the place of the query's own
    row, or -1.  Sums stay exact: doubles while they hold every possible sum,
    else 64-bit integers.
    """
    high, low = vectors.max(axis=0), vectors.min(axis=0)
    peak = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if peak < 1 << 53 else np.int64
    by_term = np.ascontiguousarray(vectors.T).astype(kind)
    for q in range(len(queries)):
        query = queries[q].astype(kind)
        bound = np.maximum(query * high.astype(kind), query * low.astype(kind))
        order = np.argsort(-np.abs(query * (high - low).astype(kind)), kind="stable")
        rest = np.concatenate([np.cumsum(bound[order][::-1])[::-1], [0]])  # the most that terms from i on can add
        taken = len(order) // 2
        alive = np.arange(len(vectors))
        score = query[order[:taken]] @ by_term[order[:taken]]
        if own[q] >= 0:
            alive = np.delete(alive, own[q])
            score = np.delete(score, own[q])
        if len(alive) > k:  # k full scores give the first threshold
            probe = np.argpartition(-score, k - 1)[:k]
            threshold = (score[probe] + query[order[taken:]] @ by_term[order[taken:]][:, alive[probe]]).min()
        while True:
            if len(alive) > k:
                fits = score + rest[taken] >= threshold
                alive, score = alive[fits], score[fits]
            if taken == len(order):
                break
            terms = order[taken:taken + PROBE_TERMS]
            score = score + query[terms] @ by_term[terms][:, alive]
            taken += len(terms)
        best = np.lexsort((ids[alive], -score))[:k]
        yield q, alive[best], score[best]


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """The k best partners of every query row among all other rows.

    `vectors` has vec_id and embedding.  Queries are dealt in blocks and
    vectors in shards; every block meets every shard.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id.  A
    shorter vector counts as zero in the components it lacks.
    """
    rows = quantised(vectors)
    queries = rows.where(is_query)
    counts = rows.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    shards, blocks = -(-counts.n // SHARD_ROWS) or 1, -(-counts.q // QUERY_ROWS) or 1
    place = lambda parts: F.pmod(F.xxhash64("vec_id", "copy"), F.lit(parts)).cast("int")
    left = queries.select("vec_id", "copy", "terms", place(blocks).alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    right = rows.select("vec_id", "copy", "terms", place(shards).alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(stored):
            width = max(max(map(len, asked["terms"])), max(map(len, stored["terms"])), 1)
            places = {key: i for i, key in enumerate(zip(stored["vec_id"], stored["copy"]))}
            own = np.array([places.get(key, -1) for key in zip(asked["vec_id"], asked["copy"])])
            ids = stored["vec_id"].to_numpy()
            for q, at, score in best_in_shard(_matrix(asked["terms"], width), _matrix(stored["terms"], width), ids, own, k):
                parts.append(pd.DataFrame({"query_id": asked["vec_id"].iloc[q], "copy": asked["copy"].iloc[q],
                                           "vec_id": ids[at], "score": score.astype(np.int64)}))
        return pd.concat(parts) if parts else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "copy", "vec_id", "score")})

    found = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
             .applyInPandas(search, "query_id bigint, copy int, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
