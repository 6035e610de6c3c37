"""Benchmark passages inside documents, by a prefix-filtered set join.

An item's text is cut into windows of ten words, and each window is looked for
in every document.  A document that holds a window holds all its runs of three
words, so the rarest of these in the corpus is enough to find the candidates:
only places where a document has that run meet the window.  The place must
leave room for the window's words before and behind the run, and then the words
themselves are compared.

Documents are read twice: once to count how often the items' runs occur, once
to list the places of the rarest ones.  Both readings pass over other runs by a
bit table of fixed size, so nothing that is broadcast grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored
from .words import LOWER, PUNCTUATED, Words, mix, slices

WINDOW = 10        # words that must agree in a row; a shorter item must be found whole
RUN = 3            # words of a run that leads to candidates; a shorter item is one run
SIEVE_BITS = 26    # the bit table has 2 ** 26 bits: 8 MB


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of `size` words of one row."""
    n = max(0, len(words.hash) - size + 1)
    sums = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        part = words.hash[k:k + n] * np.uint64(2 * 0x5851F42D4C957F2D * (k + 1) + 1 & 0xFFFFFFFFFFFFFFFF)
        sums += part ^ (part >> np.uint64(31))
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:size - 1 + n])
    return at, mix(sums[at]).view(np.int64)


class Phrases:
    """Words of a run of rows in lower case, one space behind each."""

    def __init__(self, data: np.ndarray, words: Words):
        gap = PUNCTUATED[data]
        kept = ~gap
        kept[1:] |= ~gap[:-1]  # the byte behind a word becomes its space
        self.text = np.where(gap, np.uint8(32), LOWER[data])[kept].tobytes()
        place = np.concatenate([[0], np.cumsum(kept)])
        self.begin, self.end = place[words.begin], place[words.end]

    def cut(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Texts from word `first` to before word `last`; each word has its space."""
        ends = self.end[np.maximum(last, 1) - 1]
        return [self.text[b:e] + b" " if n else b"" for b, e, n in
                zip(self.begin[first].tolist(), ends.tolist(), (last > first).tolist())]


def _item_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of every item in order, and the window that starts at each."""
    item = TaskContext.get().partitionId() << 33
    for batch in batches:
        for low, high, data, offsets in slices(batch["text"]):
            words = Words(data, offsets, PUNCTUATED)
            phrases, counts = Phrases(data, words), np.diff(words.first)
            for size in range(1, RUN + 1):
                at, hashes = runs(words, size)
                row = words.row[at]
                own = np.minimum(counts[row], RUN) == size
                at, hashes, row = at[own], hashes[own], row[own]
                length = np.minimum(counts[row], WINDOW)
                start = at - words.first[row]
                whole = start + length <= counts[row]
                texts = phrases.cut(at, np.where(whole, at + length, at))
                yield pa.record_batch({
                    "item": item + row, "item_id": batch["item_id"].slice(low, high - low).take(pa.array(row)),
                    "start": start, "run": hashes, "size": np.full(len(at), size), "length": length,
                    "window": pa.array([t or None for t in texts], pa.string())})
            item += high - low


def sieve(runs: DataFrame) -> Broadcast:
    """A bit table that has a bit for every `run`: of other runs it lets few through."""
    bit = F.col("run").bitwiseAND((1 << SIEVE_BITS) - 1)
    slots = (runs.groupBy(F.shiftright(bit, 6).cast("int").alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(run & 63 AS int)))").alias("bits")).toPandas())
    table = np.zeros(1 << SIEVE_BITS - 6, dtype=np.int64)
    table[slots["slot"]] = slots["bits"]
    return runs.sparkSession.sparkContext.broadcast(table)


def passing(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[(hashes & (1 << SIEVE_BITS) - 1) >> 6] >> (hashes & 63) & 1)


def _counting(known: Broadcast, sizes: list[int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                words = Words(data, offsets, PUNCTUATED)
                found = [hashes[passing(known.value, hashes)] for _, hashes in (runs(words, s) for s in sizes)]
                hashes, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"run": hashes, "times": counts})
    return run


PLACES = "doc bigint, doc_id string, n_words bigint, run bigint, at bigint, before string, behind string"


def _placing(known: Broadcast, sizes: list[int]) -> Callable:
    """One row for each document (run is null) and for each place of a known run."""
    names = [part.split()[0] for part in PLACES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc = TaskContext.get().partitionId() << 33
        for batch in batches:
            for low, high, data, offsets in slices(batch["text"]):
                words = Words(data, offsets, PUNCTUATED)
                n, counts = high - low, np.diff(words.first)
                none, no_text = pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())
                yield pa.record_batch([pa.array(doc + np.arange(n)), batch["doc_id"].slice(low, n).cast(pa.string()),
                                       pa.array(counts), none, none, no_text, no_text], names)
                phrases = None
                for size in sizes:
                    at, hashes = runs(words, size)
                    kept = passing(known.value, hashes)
                    if not len(kept):
                        continue
                    phrases = phrases or Phrases(data, words)
                    at, hashes = at[kept], hashes[kept]
                    row = words.row[at]
                    first, last = words.first[row], words.first[row + 1]
                    before = phrases.cut(np.maximum(first, at - WINDOW + size), at)
                    behind = phrases.cut(at, np.minimum(last, at + WINDOW))
                    yield pa.record_batch([
                        pa.array(doc + row), pa.nulls(len(at), pa.string()), pa.array(counts[row]), pa.array(hashes),
                        pa.array(at - first), pa.array([b" " + t for t in before], pa.string()),
                        pa.array(behind, pa.string())], names)
                doc += n
    return run


def item_windows(items: DataFrame, docs: DataFrame) -> tuple[DataFrame, list[int]]:
    """Windows that may occur in `docs`, each with its rarest run, and the run sizes in use."""
    of_items = stored(items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_runs, "item bigint, item_id string, start bigint, run bigint, size bigint, length bigint, window string"),
        "benchmark-runs")
    sizes = sorted(r[0] for r in of_items.select("size").distinct().collect())
    if not sizes:
        return of_items.selectExpr("run", "start AS place", "length", "window AS head", "window AS tail",
                                   "array(item_id) AS items"), sizes
    counts = (docs.select("text").mapInArrow(_counting(sieve(of_items), sizes), "run bigint, times bigint")
              .groupBy("run").agg(F.sum("times").alias("times")))
    frame = Window.partitionBy("item").orderBy("start").rowsBetween(0, WINDOW - RUN)
    counted = of_items.join(counts, "run", "left").select(
        "item", "item_id", "start", "length", "window",
        F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "run", "start")).over(frame).alias("rarest"))
    windows = (counted.where("window IS NOT NULL AND rarest.times > 0")
               .groupBy("window", "length", "rarest.run", (F.col("rarest.start") - F.col("start")).alias("place"))
               .agg(F.collect_set("item_id").alias("items")))
    words = F.split(F.rtrim("window"), " ")
    place = F.col("place").cast("int")
    head = F.concat(F.lit(" "), F.array_join(F.slice(words, F.lit(1), place), " "),
                    F.when(place > 0, F.lit(" ")).otherwise(F.lit("")))
    tail = F.concat(F.array_join(F.slice(words, place + 1, F.size(words)), " "), F.lit(" "))
    return stored(windows.select("run", "place", "length", head.alias("head"), tail.alias("tail"), "items"),
                  "benchmark-windows"), sizes


def _placed(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their numbers, and where windows occur in them."""
    windows, sizes = item_windows(items, docs)
    places = stored(docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(
        _placing(sieve(windows), sizes), PLACES), "benchmark-places")
    room = "at >= place AND n_words - at >= length - place"
    found = (places.where("run IS NOT NULL").join(windows, "run").where(room)
             .where(F.endswith("before", F.col("head")) & F.startswith("behind", F.col("tail")))
             .select("doc", (F.col("at") - F.col("place")).alias("first"),
                     (F.col("at") - F.col("place") + F.col("length")).alias("last"), "items"))
    return places.where("run IS NULL").select("doc", F.col("doc_id").cast("bigint").alias("doc_id"), "n_words"), found


def benchmark_spans(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every window of an item in every document: doc_id, first and last (words
    from 0, last not included) and the items that have it.

    Words are letters and digits, in lower case for A-Z; a null text has none.
    """
    rows, found = _placed(docs, items)
    return found.join(rows, "doc").select("doc_id", "first", "last", "items")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items (items with such windows), items_sha256 (of their ids, sorted as
    text and joined with commas) and contaminated (n_hit > 0).

    A null or empty text has no words, and an item without words none to find.
    Every row is a document, also when it repeats another; rows of `items` that
    share an id are one item, and one without an id marks words but isn't counted.
    """
    rows, found = _placed(docs, items)
    earlier = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(earlier), F.lit(0))
    new = F.greatest(F.lit(0), F.col("last") - F.greatest("first", reached))
    hit = found.withColumn("new", new).groupBy("doc").agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hit, "doc", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
