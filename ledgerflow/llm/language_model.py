"""Scoring texts with a language model trained on the corpus itself.

Word counts cover all training texts, and the recurrent network learns from each
of them once, in rounds: trainers start from the same weights, read their own
texts and their weights are averaged, so more text means more trainers and not
longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import recurrent_model as R
from .labelled import held_out
from .stored import stored
from .words import LOWER, Words, slices

TABLE_WORDS = 1 << 17        # most frequent words whose counts every task holds
TRAINER_WORDS = 400_000      # words that one trainer reads in a round
ROUNDS = 3
WEIGHT_SUMS = 8              # tasks that add up the trainers' weights, and sums that reach the driver
SCORED_WORDS = 3_000_000     # words that a task scores side by side


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text"), 1 << 23):
            words, shapes, n = [], [], []
            starts = np.searchsorted(offsets, np.arange(0, len(data), 1 << 20))
            for a, b in zip(starts, [*starts[1:], len(offsets) - 1]):
                own = Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                word, at, count = np.unique(own.hash, return_index=True, return_counts=True)
                words.append(word)
                shapes.append(R.SHAPE[LOWER[data[offsets[a] + own.end[at] - 1]]] if len(at) else at)
                n.append(count)
            word, at, back = np.unique(np.concatenate(words or [np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
            if len(word):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(np.concatenate(shapes)[at].astype(np.int32)),
                     pa.array(np.bincount(back, weights=np.concatenate(n)).astype(np.int64))], names=["word", "shape", "n"])


class Vocabulary:
    """Counts of frequent words, and totals of all others by last letter."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, texts: int, tokens: int, distinct: int,
                 other_tokens: np.ndarray, other_words: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts, self.symbol = words[order], counts[order], order  # words come by falling count
        self.texts, self.tokens, self.distinct = texts, tokens, distinct
        self.others = np.log10(other_tokens + other_words + 1)
        self.symbol_counts = np.zeros(R.SYMBOLS)
        head = min(R.HEAD_WORDS, len(counts))
        self.symbol_counts[:head] = counts[:head]
        self.symbol_counts[R.END] = texts
        self.symbol_counts[R.END + 1:] = other_tokens

    def read(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; -1 for words not in the table."""
        shapes = R.END + 1 + R.SHAPE[LOWER[data[words.end - 1]]] if len(words.end) else np.zeros(0, np.int64)
        if not len(self.words):
            return shapes, np.full(len(shapes), -1)
        at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        known = self.words[at] == words.hash
        symbols = np.where(known & (self.symbol[at] < R.HEAD_WORDS), self.symbol[at], shapes)
        return symbols, np.where(known, self.counts[at], -1)


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Gathers the table of frequent words (bounded) and the totals of `counts`."""
    top = counts.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).toArrow()
    words = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    n, shape = top["n"].to_numpy(), top["shape"].to_numpy()
    other = np.zeros((2, R.SHAPES), dtype=np.int64)
    for row in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        other[:, row["shape"]] = row["n"], row["words"]
    tokens, distinct = int(other[0].sum()) + texts, int(other[1].sum()) + (texts > 0)
    head = slice(0, R.HEAD_WORDS)
    other[0] -= np.bincount(shape[head], weights=n[head], minlength=R.SHAPES).astype(np.int64)
    other[1] -= np.bincount(shape[head], minlength=R.SHAPES)
    return Vocabulary(words, n, texts, tokens, distinct, *other)


def _with_ends(symbols: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Symbols with `END` after each row, and where each row begins."""
    return np.insert(symbols, words.first[1:], R.END), words.first + np.arange(len(words.first))


def _sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all weights of a partition, and how many trainers they come from."""
    total, trainers = 0.0, 0
    for batch in batches:
        for weights in batch.column("weights"):
            total, trainers = total + weights.values.to_numpy().astype(np.float64), trainers + 1
    if trainers:
        yield pa.RecordBatch.from_arrays([pa.array([trainers], pa.int32()), pa.array([total], pa.list_(pa.float64()))],
                                         names=["trainers", "weights"])


def train(texts: DataFrame, known: Vocabulary) -> R.Model:
    """The network, trained on all `texts` (doc_id, text): one trainer reads each, in one round."""
    spark = texts.sparkSession
    weights = R.Model.untrained(known.symbol_counts).flat
    trainers = max(1, round(known.tokens / ROUNDS / TRAINER_WORDS))
    pick = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(ROUNDS))
    words = spark.sparkContext.broadcast(known)
    for turn in range(ROUNDS if known.tokens else 0):
        start = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            read = []
            for batch in batches:
                for _, _, data, offsets in slices(batch.column("text")):
                    own = Words(data, offsets)
                    read.append(_with_ends(words.value.read(data, own)[0], own)[0])
            if read:
                model = R.Model(start.value.copy())
                model.train(np.concatenate(read))
                yield pa.RecordBatch.from_arrays([pa.array([model.flat.tolist()], pa.list_(pa.float32()))], names=["weights"])

        trained = (texts.where(pick == turn).select("text", F.pmod(F.xxhash64("doc_id"), F.lit(trainers)).cast("int").alias("trainer"))
                   .repartitionById(trainers, "trainer").select("text").mapInArrow(run, "weights array<float>"))
        sums = trained.repartition(WEIGHT_SUMS).mapInArrow(_sum_weights, "trainers int, weights array<double>").toArrow()
        if sums.num_rows:
            weights = sum(w.values.to_numpy() for w in sums["weights"]) / sum(sums["trainers"].to_pylist())
    return R.Model(weights)


def language_model_scores(docs: DataFrame, parts: int = 7, part: int = 2) -> DataFrame:
    """Log10 chance of every text under the network and under word counts.

    Words are split at white space and compared in lower case (A-Z); the end
    of a text counts as one more token.  Learns from the texts that aren't held
    out.  Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (counts with one added to each) and
    score.  A null text is empty: its end alone is scored.
    """
    docs = docs.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    training = docs.where(~F.col("held_out"))
    counts = stored(training.select("text").mapInArrow(_counts, "word bigint, shape int, n bigint")
                    .groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n")), "word-counts")
    known = vocabulary(counts, training.count())
    model = docs.sparkSession.sparkContext.broadcast((known, train(training, known).flat))
    tokens, distinct = known.tokens, known.distinct
    floor = float(np.log10(tokens + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = model.value
        network = R.Model(weights)
        for batch in batches:
            parts, rows = [], 0
            pieces = list(slices(batch.column("text")))
            for k, (start, end, data, offsets) in enumerate(pieces):
                words = Words(data, offsets)
                symbols, counts = vocabulary.read(data, words)
                seen = counts >= 0
                by_row = lambda x: np.bincount(words.row, weights=x, minlength=end - start)
                logs = np.where(seen, np.log10(np.maximum(counts, 0) + 1), 0)
                rest = np.flatnonzero(~seen)
                cuts = np.searchsorted(rest, words.first)
                other = symbols > R.END
                from_counts = by_row(np.where(other, logs - vocabulary.others[np.where(other, symbols - R.END - 1, 0)], 0))
                parts.append((np.diff(words.first) + 1, by_row(seen), by_row(logs), from_counts,
                              words.hash[rest].view(np.int64), np.diff(cuts), *_with_ends(symbols.astype(np.int32), words)))
                rows += len(words.hash)
                if rows < SCORED_WORDS and k + 1 < len(pieces):
                    continue
                n, known_words, logs, from_counts, rest, sizes, symbols, _ = (np.concatenate(x) for x in zip(*parts))
                first = np.concatenate([[0], np.cumsum(n)])
                score = network.score(symbols, first) / np.log(10) + from_counts
                begin = end - len(n)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, len(n)) for c in ("row", "doc_id", "held_out")),
                     pa.array(n.astype(np.int64)), pa.array(known_words.astype(np.int64)), pa.array(logs), pa.array(score),
                     pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), rest)],
                    names=["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rest"])
                parts, rows = [], 0

    scored = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double, rest array<bigint>"), "scores")
    # Counts of rarer words come by join: their table grows with the corpus.
    rare = (scored.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    end = float(np.log10(known.texts + 1))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(known.texts > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more + end - F.col("n_tokens") * floor).alias("base_score"), (F.col("score") + more).alias("score"))
