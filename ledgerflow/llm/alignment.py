"""Alignment of two tokenizers' tokens over the same text.

Both token sequences cover the same bytes.  Each token's start is looked up
among the other side's starts (`pandas.merge_asof`, keyed by document), which
gives the token that covers it; both directions together are all overlaps.
Where two overlapping tokens end at the same byte, a group ends: the shortest
stretches that both sides cut alike.

How often two ids belong together is counted over all documents.  Tasks hold a
block of texts at a time and number the block's different id pairs, so that a
pair travels once for each block, however many documents of the block have it.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import PATTERN, _byte_letters, read_vocabulary
from .stored import stored

PIECES = "piece_bpe_32k.model"

BLOCK_CHARS = 1_500_000  # texts that a task aligns at once; a longer one is alone
SMALL_GROUP = 256        # id pairs of a group that are listed without counting equal ids first

# Longer runs of white space exhaust the stack of the faster encoder.
LONG_SPACE = re.compile(r"\s{20000}")


def read_pieces(path: str | None = None) -> str:
    """Content of a piece model in base64; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return base64.b64encode(file.read()).decode()


class Side:
    """Bytes of each token id of one tokenizer, and their lengths.

    `written` has each id in decimals with a comma, and behind these each with
    `mark`, which ends the side's part of a group.
    """

    def __init__(self, tokens: list[bytes], mark: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.bits = max(1, (len(tokens) - 1).bit_length())
        self.written = np.array([f"{i}{end}" for end in (",", mark) for i in range(len(tokens))], dtype=object)

    def covers(self, ids: np.ndarray, data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == data


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, vocabulary: str, pieces: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.library.no_truncation()
        self.library.no_padding()
        letters = _byte_letters()
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        ids = self.library.get_vocab()
        first = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            first[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        self.a = Side(first, "|")
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            first[i]: i for token, i in ids.items() if token not in special})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(pieces))
        self.b = Side([self.piece_bytes(i) for i in range(self.model.get_piece_size())], ";")

    def piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none for an empty text and for one whose tokens
        don't give back a space and the text."""
        left, right = [], []
        none = np.zeros(0, dtype=np.int64)
        for text, pieces in zip(texts, self.model.encode(texts, num_threads=1)):
            spaced = " " + text
            a = none
            if text:
                ids = (self.library.encode(spaced, add_special_tokens=False).ids if LONG_SPACE.search(text)
                       else self.fast.encode_ordinary(spaced))
                a, b = np.array(ids, dtype=np.int64), np.array(pieces, dtype=np.int64)
                data = spaced.encode()
                if not (self.a.covers(a, data) and self.b.covers(b, data)):
                    a = none
            left.append(a)
            right.append(b if len(a) else none)
        return left, right

    def align(self, texts: list[str]) -> Aligned:
        return Aligned(self, *self.encode(texts))


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: str, pieces: str) -> Aligner:
    """The aligner of two vocabularies, kept by each worker."""
    return Aligner(vocabulary, pieces)


def token_frame(side: Side, ids: list[np.ndarray]) -> pd.DataFrame:
    """One row a token: doc, id, start and end.  Bytes are counted on from
    text to text, so starts are in order, as `merge_asof` needs them."""
    flat = np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)
    end = np.cumsum(side.sizes[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(i) for i in ids]), "id": flat,
                         "start": end - side.sizes[flat], "end": end, "at": np.arange(len(flat))})


def covering(tokens: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """For each token the other side's token that covers its start."""
    return pd.merge_asof(tokens[["doc", "start", "end", "at"]], other[["doc", "start", "end", "at"]],
                         on="start", by="doc", suffixes=("", "_other"))


class Aligned:
    """Groups of a block of texts: tokens that end at the same byte close one."""

    def __init__(self, own: Aligner, left: list[np.ndarray], right: list[np.ndarray]):
        self.own, self.docs = own, len(left)
        self.a, self.b = token_frame(own.a, left), token_frame(own.b, right)
        ends_a, ends_b = np.zeros(len(self.a), dtype=bool), np.zeros(len(self.b), dtype=bool)
        for tokens, other, ends, other_ends in ((self.a, self.b, ends_a, ends_b), (self.b, self.a, ends_b, ends_a)):
            overlap = covering(tokens, other)
            alike = overlap[overlap["end"] == overlap["end_other"]]
            ends[alike["at"]] = True
            other_ends[alike["at_other"].astype(np.int64)] = True
        self.ends_a, self.ends_b = ends_a, ends_b
        self.group_a, self.group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        self.groups = int(ends_a.sum())
        self.size_a = np.bincount(self.group_a, minlength=self.groups)
        self.size_b = np.bincount(self.group_b, minlength=self.groups)
        self.group_doc = self.a["doc"].to_numpy()[ends_a]

    def per_doc(self, docs: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(docs, weights, minlength=self.docs).astype(np.int64)

    def texts(self) -> list[str]:
        """Each document's groups as `a1,a2|b1;a3|b2,b3`; empty without tokens."""
        before_a, before_b = np.cumsum(self.size_a), np.cumsum(self.size_b) - self.size_b
        place_a = np.arange(len(self.a)) + before_b[self.group_a]
        place_b = np.arange(len(self.b)) + before_a[self.group_b]
        parts = np.empty(len(self.a) + len(self.b), dtype=object)
        for side, tokens, places, ends in ((self.own.a, self.a, place_a, self.ends_a),
                                           (self.own.b, self.b, place_b, self.ends_b)):
            parts[places] = side.written[tokens["id"].to_numpy() + ends * len(side.tokens)]
        cuts = np.concatenate([[0], np.cumsum(self.per_doc(self.a["doc"]) + self.per_doc(self.b["doc"]))])
        return ["".join(parts[start:end])[:-1] for start, end in zip(cuts[:-1], cuts[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, id pair and number of links of each pair that a document
        holds linked, in document order.  A pair is one number."""
        bits_a, bits_b = self.own.a.bits, self.own.b.bits
        a, b = self.a["id"].to_numpy(), self.b["id"].to_numpy()
        small = (self.size_a * self.size_b <= SMALL_GROUP)[self.group_a]
        group = self.group_a[small]
        times = self.size_b[group]
        first_b = np.cumsum(self.size_b) - self.size_b
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        keys = [np.repeat((self.group_doc[group] << bits_a | a[small]) << bits_b, times)
                | b[np.repeat(first_b[group], times) + step]]
        counts = [np.ones(len(keys[0]), dtype=np.int64)]
        first_a = np.cumsum(self.size_a) - self.size_a
        for g in np.flatnonzero(self.size_a * self.size_b > SMALL_GROUP):
            ids_a, n_a = np.unique(a[first_a[g]:first_a[g] + self.size_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[g]:first_b[g] + self.size_b[g]], return_counts=True)
            keys.append((((self.group_doc[g] << bits_a | ids_a) << bits_b)[:, None] | ids_b).ravel())
            counts.append(np.outer(n_a, n_b).ravel())
        key, count = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(key, kind="stable")
        key, count = key[order], count[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        both = bits_a + bits_b
        return key[first] >> both, key[first] & ((1 << both) - 1), np.add.reduceat(count, first) if len(key) else count


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of rows with about BLOCK_CHARS characters of text each."""
    for batch in batches:
        batch = batch.assign(text=batch["text"].fillna(""))
        ends = batch["text"].str.len().cumsum().to_numpy()
        start = 0
        while start < len(batch):
            limit = (ends[start - 1] if start else 0) + BLOCK_CHARS
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.iloc[start:end]
            start = end


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id as text, since pandas has no whole numbers beside nulls, and text."""
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")


def aligned_groups(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Groups of tokens that cover the same bytes, to carry labels or weights
    from one tokenizer to the other.

    Returns doc_id and groups: `a1,a2|b1;a3|b2,b3`, ids of the byte-level
    vocabulary before the bar and of the piece model behind it.  A text that is
    null or empty, or that a tokenizer doesn't give back, has no groups.  Rows
    that repeat a doc_id are told apart by nothing but their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(vocabulary), read_pieces(pieces)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(*shared.value)
        for block in blocks(batches):
            yield pd.DataFrame({"doc_id": block["doc_id"], "groups": own.align(block["text"].tolist()).texts()})
    return _texts(docs).mapInPandas(run, "doc_id string, groups string").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def _counted_blocks(docs: DataFrame, vocabulary: str | None, pieces: str | None) -> DataFrame:
    """Rows of two kinds for each block: its documents, whose links name id
    pairs by their number in the block, and the block's pairs (row is null)
    with the number of documents that hold each."""
    shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(vocabulary), read_pieces(pieces)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for block in blocks(batches):
            aligned = own.align(block["text"].tolist())
            doc, pair, links = aligned.links()
            pairs, pair_no, n_docs = np.unique(pair, return_inverse=True, return_counts=True)
            cuts = np.searchsorted(doc, np.arange(1, len(block)))
            yield pd.DataFrame({
                "block": number, "row": np.arange(len(block)), "doc_id": block["doc_id"].array,
                "n_a": aligned.per_doc(aligned.a["doc"]), "n_b": aligned.per_doc(aligned.b["doc"]),
                "n_groups": aligned.per_doc(aligned.group_doc),
                "n_links": aligned.per_doc(aligned.group_doc, aligned.size_a * aligned.size_b),
                "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in aligned.texts()],
                "pairs": np.split(pair_no, cuts), "counts": np.split(links, cuts)})
            yield pd.DataFrame({"block": [number], "row": [None], "doc_id": [None], "n_a": [None], "n_b": [None],
                                "n_groups": [None], "n_links": [None], "groups_sha256": [None],
                                "pairs": [pairs], "counts": [n_docs]})
            number += 1
    return _texts(docs).mapInPandas(
        run, "block bigint, row int, doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
             "groups_sha256 string, pairs array<bigint>, counts array<bigint>")


def alignment_report(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """How each document's tokens line up, and how usual its pairings are.

    Two ids are linked when tokens of theirs share a group; their count is the
    number of documents that hold them linked.  Returns doc_id, n_a, n_b
    (tokens), n_groups, n_links (linked token pairs), n_best (links whose count
    is the highest of their first id, ties included), count_sum (counts summed
    over links) and groups_sha256 (of the groups as `aligned_groups` gives
    them).

    A text that is null or empty, or that a tokenizer doesn't give back, counts
    zero throughout and has an empty groups_sha256.  Every row is a document,
    also when it repeats another.
    """
    table = stored(_counted_blocks(docs, vocabulary, pieces), "token-alignment")
    model = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(read_pieces(pieces)))
    bits_b = max(1, (model.get_piece_size() - 1).bit_length())
    of_block = table.where("row IS NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("no", "p"))
    of_block = of_block.select("block", "no", "p.pairs", "p.counts")
    count = of_block.groupBy("pairs").agg(F.sum("counts").alias("count"))
    count = stored(count.withColumn("a", F.shiftright("pairs", bits_b).cast("int")), "token-pairs")
    best = count.groupBy("a").agg(F.max("count").alias("most"))
    count = count.join(best, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    looked_up = of_block.join(count, "pairs").select(F.col("block").alias("of_block"), "no", "count", "best")

    def summed(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(known), dtype=np.int64), np.zeros(len(known), dtype=np.int64)
        count[known["no"]], best[known["no"]] = known["count"], known["best"]
        rows["n_best"] = [int(best[p] @ n) for p, n in zip(rows["pairs"], rows["counts"])]
        rows["count_sum"] = [int(count[p] @ n) for p, n in zip(rows["pairs"], rows["counts"])]
        return rows[names]

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = table.where("row IS NOT NULL").drop("row")
    return rows.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInPandas(
        summed, ", ".join(f"{n} {'string' if n in ('doc_id', 'groups_sha256') else 'bigint'}" for n in names)
    ).withColumn("doc_id", F.col("doc_id").cast("bigint"))
