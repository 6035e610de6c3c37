"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their sets of n-word
shingles reaches a threshold.  The join runs in three steps:

1. *Keys.*  Each distinct set is put in the order of its shingles' hashes.
   Sets that are alike have runs of neighbours in common there, so every run
   of three neighbours becomes a key.  Documents without a common key can't
   reach a similarity of 0.75 (see `RUN_KEYS`).
2. *Candidate groups.*  Sets that share keys, directly or through others,
   form a group.  Large groups are split by set size, as sets of too
   different sizes can't link.
3. *Signature trees.*  Inside a group every set is a bitmap over the shingles
   that at least two members have.  Tree nodes hold the OR of their
   children's bitmaps and the range of their sizes.  Two trees are walked
   together, leaving out node pairs whose largest possible overlap is too
   small, and the leaves that remain are compared exactly.

Equal sets are one node of the link graph from the start, and pairs that are
already connected are not compared again, so a group of n near copies costs
about n comparisons and yields n - 1 links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .stored import stored
from .words import Words, mix, shingles, slices

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75

# Smallest hashes of a set whose runs of three become keys.  At a similarity
# of 0.75 a shingle of the union is in both sets with probability 3/4, and the
# chance that no three neighbours among the first n are all shared falls as
# 0.75**n: under 1 in 10**8 here.  Sets within that size have no such chance at
# all: a quarter of the union can't break up the other three quarters into
# runs under three, but for unions of 4, 5 and 8, where runs of two do.
RUN_KEYS = 72
PAIR_KEYS_UP_TO = 8

TILE_SETS = 1024  # most sets of one side that one task compares
FANOUT = 32


def _distinct_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in order of row and hash, and first index by row."""
    hashes, rows = shingles(words, size)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(words.first)))


def _set_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each set, whatever the order of its members."""
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _describe(size: int):
    """Rows of (doc_id, text) to n_shingles, node (hash of the set) and keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column("text")):
                hashes, first = _distinct_sets(Words(data, offsets), size)
                counts = np.diff(first)
                node = _set_hashes(hashes, first)
                place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
                room = np.minimum(np.repeat(counts, counts), RUN_KEYS) - place
                pairs = hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:] if len(hashes) > 1 else hashes[:0]
                is_run = np.flatnonzero(room >= 3)
                runs = mix(pairs[is_run] * np.uint64(0xA0761D6478BD642F) + hashes[is_run + 2]) if len(is_run) else hashes[:0]
                is_pair = np.flatnonzero((room >= 2) & (np.repeat(counts, counts) <= PAIR_KEYS_UP_TO))
                keys = np.concatenate([runs, mix(pairs[is_pair])]).view(np.int64)
                row = np.repeat(np.arange(end - start), counts)
                row = np.concatenate([row[is_run], row[is_pair]])
                order = np.argsort(row, kind="stable")
                lists = pa.ListArray.from_arrays(
                    np.searchsorted(row[order], np.arange(end - start + 1)).astype(np.int32), keys[order])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(counts.astype(np.int64)),
                     pa.array(node), lists], names=["doc_id", "n_shingles", "node", "keys"])
    return describe


class _Forest:
    """Sets joined so far, by index."""

    def __init__(self, size: int):
        self.up = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = self.root(i), self.root(j)
        if a != b:
            self.up[max(a, b)] = min(a, b)
            self.links.append((i, j))

    def one(self, members: np.ndarray) -> bool:
        return len({self.root(i) for i in members}) == 1


def _tree(bits: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (bitmaps, smallest size, largest size) from the leaves up."""
    levels = [(bits, sizes, sizes)]
    while len(levels[-1][0]) > 1:
        bits, low, high = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, at, axis=0), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))
    return levels


def linked_sets(sets: list[np.ndarray], percent: int = THRESHOLD_PERCENT,
                left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Index pairs that connect all linked sets (a forest of the links).

    `sets` holds sorted distinct hashes.  With `left`, a mask, only pairs of
    a marked and an unmarked set are compared.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, token, seen = np.unique(flat, return_inverse=True, return_counts=True)
    shared = seen > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    token, owner = column[token[keep]], owner[keep]
    width = max(1, -(-int(shared.sum()) // 64))
    bits = np.zeros((len(sets), width), dtype=np.uint64)
    np.bitwise_or.at(bits, (owner, token >> 6), np.uint64(1) << (token & 63).astype(np.uint64))
    first_token = np.full(len(sets), width * 64)
    np.minimum.at(first_token, owner, token)
    forest = _Forest(len(sets))

    def side(members: np.ndarray):
        members = members[np.lexsort((sizes[members], first_token[members]))]  # like beside like
        return members, _tree(bits[members], sizes[members])

    if left is None:
        members = side(np.arange(len(sets)))
        sides = (members, members)
    else:
        sides = (side(np.flatnonzero(left)), side(np.flatnonzero(~left)))
    (rows, tree_a), (cols, tree_b) = sides
    if not len(rows) or not len(cols):
        return []
    top = max(len(tree_a), len(tree_b)) - 1
    stack = [(top, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        below = level - 1
        spans = []
        for tree, k in ((tree_a, i), (tree_b, j)):
            if below < 0 or level >= len(tree):  # a lower tree waits at its root
                spans.append((min(level, len(tree) - 1), k, k + 1))
            else:
                spans.append((below, k * FANOUT, min((k + 1) * FANOUT, len(tree[below][0]))))
        (la, a0, a1), (lb, b0, b1) = spans
        reach = FANOUT ** max(level, 0)
        if forest.one(np.concatenate([rows[i * reach:(i + 1) * reach], cols[j * reach:(j + 1) * reach]])):
            continue
        bits_a, low_a, high_a = (x[a0:a1] for x in tree_a[la])
        bits_b, low_b, high_b = (x[b0:b1] for x in tree_b[lb])
        overlap = np.bitwise_count(bits_a[:, None, :] & bits_b[None, :, :]).sum(axis=2, dtype=np.int64)
        overlap = np.minimum(overlap, np.minimum(high_a[:, None], high_b[None, :]))
        fits = 100 * overlap >= percent * (low_a[:, None] + low_b[None, :] - overlap)
        fits &= (100 * high_a[:, None] >= percent * low_b[None, :]) & (100 * high_b[None, :] >= percent * low_a[:, None])
        for x, y in zip(*np.nonzero(fits)):
            x, y = int(x) + a0, int(y) + b0
            if la == 0 and lb == 0:
                if rows[x] != cols[y]:
                    forest.join(int(rows[x]), int(cols[y]))
            elif rows is not cols or x <= y:
                stack.append((max(la, lb), x, y))
    return forest.links


def _compare(size: int, percent: int):
    """Sorted rows of (tile, side, node, text) to links between their nodes."""
    def links_of(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(parts, ignore_index=True)
        column = pa.array(rows["text"], type=pa.large_string())
        sets: list[np.ndarray] = []
        found: list[np.ndarray] = []
        for _, _, data, offsets in slices(column):
            hashes, first = _distinct_sets(Words(data, offsets), size)
            sets += [hashes[a:b].copy() for a, b in zip(first[:-1], first[1:])]
            found.append(_set_hashes(hashes, first))
        own = np.flatnonzero(np.concatenate(found) == rows["node"].to_numpy())  # not another text with the same doc_id
        rows, sets = rows.iloc[own], [sets[i] for i in own]
        node, side = rows["node"].to_numpy(), rows["side"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, rows["tile"].to_numpy()[1:] != rows["tile"].to_numpy()[:-1], True])
        a, b = [], []
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start > 1:
                left = side[start:end] == 0
                for i, j in linked_sets(sets[start:end], percent, None if left.all() else left):
                    a.append(node[start + i])
                    b.append(node[start + j])
        yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        held = 0
        for batch in batches:
            while len(batch):
                tiles = batch["tile"].to_numpy()
                if waiting and waiting[-1]["tile"].iloc[-1] != tiles[0] and held > 2000:
                    yield from links_of(waiting)
                    waiting, held = [], 0
                cut = int(np.flatnonzero(tiles != tiles[-1])[-1]) + 1 if tiles[0] != tiles[-1] else len(batch)
                waiting.append(batch.iloc[:cut])
                held += cut
                batch = batch.iloc[cut:]
        if waiting:
            yield from links_of(waiting)
    return compare


def _tiles(groups: DataFrame, percent: int) -> DataFrame:
    """Tiles that together hold every pair of a group that could link.

    `groups` has node, n_shingles, label.  A group within `TILE_SETS` is one
    tile.  A larger one is cut into bands of set sizes, one threshold apart,
    and a band into blocks; blocks of the same and of neighbouring bands meet.
    Returns node, tile, side (1: compared only with side 0).
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    total = groups.groupBy("label").agg(F.count("*").alias("total")).where(F.col("total") > 1)
    small = groups.join(total.where(F.col("total") <= TILE_SETS), "label")
    large = groups.join(total.where(F.col("total") > TILE_SETS), "label").withColumn("band", band)
    blocks = (large.groupBy("label", "band").agg(F.count("*").alias("n"))
              .select("label", "band", F.ceil(F.col("n") / TILE_SETS).cast("int").alias("blocks")))
    others = blocks.select("label", (F.col("band") - 1).alias("band"), F.col("blocks").alias("above"))
    below = blocks.select("label", (F.col("band") + 1).alias("band"), F.col("blocks").alias("under"))
    placed = (large.join(blocks, ["label", "band"]).join(others, ["label", "band"], "left")
              .join(below, ["label", "band"], "left")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    def meets(count: str, band_a: str, mine_first: bool):
        mine, theirs = F.col("block"), lambda x: x
        return F.transform(F.sequence(F.lit(0), F.coalesce(F.col(count), F.lit(0))), lambda x: F.when(
            x < F.coalesce(F.col(count), F.lit(0)),
            F.struct(F.expr(band_a).alias("band"), F.lit("next").alias("kind"),
                     (mine if mine_first else theirs(x)).alias("i"), (theirs(x) if mine_first else mine).alias("j"),
                     F.lit(0 if mine_first else 1).alias("side"))))
    same = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(
        F.col("band").alias("band"), F.lit("same").alias("kind"), F.least(x, F.col("block")).alias("i"),
        F.greatest(x, F.col("block")).alias("j"), F.when(x < F.col("block"), 1).otherwise(0).alias("side")))
    tiled = placed.select("node", "label", F.explode(F.filter(
        F.concat(same, meets("above", "band", True), meets("under", "band - 1", False)),
        lambda x: x.isNotNull())).alias("t"))
    return (small.select("node", F.col("label").alias("tile"), F.lit(0).alias("side"))
            .union(tiled.select("node", F.xxhash64("label", "t.band", "t.kind", "t.i", "t.j"), "t.side")))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Component of every document of `docs` (doc_id, text) under the join.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links reach.  Words are compared without regard to the case of A-Z.  A
    text with fewer than `size` words has its whole sequence as its one
    shingle; a null or wordless text has none and links with nothing.  Rows
    that repeat a doc_id are documents of their own.  Other columns are
    ignored.  `percent` may not be under 75, which the keys rely on.
    """
    if percent < 75:
        raise ValueError("the keys find pairs from a similarity of 75 percent on")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = stored(docs.mapInArrow(_describe(size), "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>"), "sets")
    keys = sets.select("node", F.explode("keys").alias("key"))
    hubs = (keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where("hub < last").select("key", "hub"))
    near = keys.join(hubs, "key").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    groups = components(stored(near, "candidates"))
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("doc_id").alias("first_doc"))
    tiles = _tiles(stored(groups.join(nodes, "node"), "groups"), percent)
    # One text stands for each set; a struct keeps id and text of one row together.
    wanted = sets.select("doc_id", "node").join(nodes.withColumnRenamed("first_doc", "doc_id"), ["doc_id", "node"])
    texts = docs.join(wanted.join(tiles, "node"), "doc_id").select("tile", "side", "node", "text")
    compared = texts.repartition("tile").sortWithinPartitions("tile", "side", "node")
    links = stored(compared.mapInPandas(_compare(size, percent), "a bigint, b bigint"), "links")
    labels = components(links)
    classes = nodes.join(labels, "node", "left").select("node", "first_doc", F.coalesce("label", "node").alias("label"))
    smallest = classes.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    found = classes.join(smallest, "label").select("node", "component_id")
    linked = sets.where("n_shingles > 0").join(found, "node").select("doc_id", "n_shingles", "component_id")
    return linked.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id")))
