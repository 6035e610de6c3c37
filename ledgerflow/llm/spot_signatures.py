"""Document fingerprints from chains of content words after common words.

Running text is full of small words such as "the" or "und", and menus,
numbers and markup have few.  Each such anchor and the content words that
follow it give one signature; the set of signatures is the fingerprint.  An
edit changes only the signatures around it, so the Jaccard similarity of two
fingerprints says how much of their texts agree.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PUNCTUATED, Words, mix, slices, word_hash

# Anchors: frequent articles, prepositions and forms of "be" by language.
ANCHORS = {
    "en": "the a is of to in and are that",
    "de": "der die das und ist ein zu den",
    "fr": "le la les de et est un en",
    "es": "el los las del que una por es",
}
# Other frequent words, which chains pass over.
PASSED_OVER = {
    "en": "an it as on for with was by at or be this from not",
    "de": "eine mit sich auf für von nicht im dem des auch",
    "fr": "des une du que dans pour par sur pas qui avec au",
    "es": "y se con para no su al lo como más",
}
# One word in so many also starts a chain, chosen by its hash, so that lists,
# tables and other text without common words have signatures too.
PICKED_ONE_IN = 4
CHAIN = 2     # content words in a chain
DISTANCE = 1  # from one word of a chain to the next


def _hashes(words: dict[str, str]) -> np.ndarray:
    return np.array(sorted({word_hash(w) for line in words.values() for w in line.split()}), dtype=np.uint64)


def _member(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values


def signature_sets(texts: list[str], chain: int = CHAIN, distance: int = DISTANCE) -> list[np.ndarray]:
    """Sorted 32-bit signatures of each text.

    A text without any full chain has one signature for all its words, or for
    its characters if it has no words; only the empty text has none.
    """
    anchors, common = _hashes(ANCHORS), _hashes(PASSED_OVER)
    out: list[np.ndarray] = []
    for start, end, data, offsets in slices(pa.array(texts, type=pa.large_string())):
        words = Words(data, offsets, PUNCTUATED)
        is_anchor = _member(words.hash, anchors)
        content = np.flatnonzero(~is_anchor & ~_member(words.hash, common))
        at = np.flatnonzero(is_anchor | (words.hash % np.uint64(PICKED_ONE_IN) == 0))
        follow = np.searchsorted(content, at, side="right")
        last = follow + (chain - 1) * distance
        fits = last < len(content)
        at, follow, last = at[fits], follow[fits], last[fits]
        inside = words.row[content[last]] == words.row[at] if len(at) else np.zeros(0, bool)
        at, follow = at[inside], follow[inside]
        signature = words.hash[at]
        for k in range(chain):
            signature = mix(signature + words.hash[content[follow + k * distance]] + np.uint64(k + 1))
        key = np.unique((words.row[at].astype(np.uint64) << np.uint64(32)) | (signature >> np.uint64(32)))
        first = np.searchsorted(key, np.arange(end - start + 1, dtype=np.uint64) << np.uint64(32))
        values = key.astype(np.uint32)
        for r in range(end - start):
            own = values[first[r]:first[r + 1]]
            if not len(own) and texts[start + r]:
                whole = words.hash[words.first[r]:words.first[r + 1]].tobytes() or texts[start + r].encode()
                own = np.frombuffer(hashlib.sha256(whole).digest()[:4], dtype=np.uint32)
            out.append(own)
    return out


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 if it can't reach `least`.

    Sets whose lengths alone rule `least` out are not compared.  Two empty
    sets are alike.
    """
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a) or not len(b):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (len(a) + len(b) - both)
    return found if found >= least else 0.0


def encoded(signatures: np.ndarray) -> str:
    """The fingerprint as text: base64 of little-endian 32-bit signatures."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def length_partition(column: str, least: float) -> F.Column:
    """Partition of a signature count: sets at a similarity of `least` or more
    lie in the same or in neighbouring partitions."""
    return F.floor(F.log(F.greatest(F.col(column), F.lit(1)).cast("double")) / float(-np.log(least)) + 1e-9).cast("int")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint and number of signatures of each (doc_id, text);
    a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = signature_sets(batch["text"].fillna("").tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [encoded(s) for s in sets],
                                "signatures": [len(s) for s in sets]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, fingerprint string, signatures int")


def similar_pairs(prints: DataFrame, least: float = 0.75) -> DataFrame:
    """Pairs of different fingerprints with a similarity of `least` or more.

    `prints` is the result of `fingerprints`.  Equal fingerprints are one
    class, shown by its smallest doc_id.  Classes are dealt by length
    partition and by the signatures of their prefix: two sets this alike
    share one of the smallest size - ceil(least * size) + 1 signatures.
    Returns a, b (a < b) and likeness.
    """
    classes = prints.where("signatures > 0").groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc"), F.first("signatures").alias("n")).withColumn("part", length_partition("n", least))
    prefix = F.udf(lambda f: decoded(f)[:len(f) and _prefix(len(decoded(f)), least)].astype(int).tolist(), "array<bigint>")
    posted = classes.select("doc", "n", "part", F.explode(prefix("fingerprint")).alias("signature"))
    nearby = posted.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "signature",
                           F.explode(F.array(F.col("part"), F.col("part") + 1, F.col("part") - 1)).alias("part"))
    pairs = (posted.withColumnRenamed("doc", "a").join(nearby, ["signature", "part"])
             .where((F.col("a") < F.col("b")) & (F.least("n", "n_b") >= least * F.greatest("n", "n_b")))
             .select("a", "b").distinct())
    compare = F.udf(lambda x, y: likeness(decoded(x), decoded(y), least), "double")
    return (pairs.join(classes.select(F.col("doc").alias("a"), F.col("fingerprint").alias("fa")), "a")
            .join(classes.select(F.col("doc").alias("b"), F.col("fingerprint").alias("fb")), "b")
            .select("a", "b", compare("fa", "fb").alias("likeness")).where(F.col("likeness") > 0))


def _prefix(size: int, least: float) -> int:
    return size - int(np.ceil(least * size - 1e-9)) + 1


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows (part, doc_id, text, guest) in order of doc_id within each part.

    Every part ends with a guest: the first row of the next part, so that
    each row finds its successor beside it.  The last part's guest is the
    first row of all.  Rows with a null doc_id come first.
    """
    lowest = -(1 << 63)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(lowest)).alias("at"))
    # Values that split the ids about evenly.  They are doubles, so large ids are rounded.
    cuts = docs.select("at").approxQuantile("at", [i / partitions for i in range(partitions)], 0.2 / partitions)
    near = np.unique(np.array([min(int(x), -lowest - 1) for x in cuts], dtype=np.int64))

    @F.pandas_udf("int")
    def rough(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(near, at.to_numpy(), side="right"))

    # The first id of each part.
    firsts = docs.groupBy(rough("at").alias("part")).agg(F.min("at").alias("at")).collect()
    bounds = np.array(sorted(row["at"] for row in firsts), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def parts(at: pd.Series) -> pd.Series:
        own = np.maximum(np.searchsorted(bounds, at.to_numpy(), side="right") - 1, 0)
        starts = bounds[own] == at.to_numpy()
        return pd.Series([[int(p), int(p - 1) % len(bounds)] if s else [int(p)] for p, s in zip(own, starts)])

    placed = docs.select("doc_id", "text", "at", F.posexplode(parts("at")).alias("guest", "part"))
    return (placed.repartitionById(max(1, len(bounds)), "part")
            .sortWithinPartitions("part", "guest", "at", "text").select("part", "doc_id", "text", "guest"))


def edit_report(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """How fingerprints react to an edit and to another text.

    The edited text of a document has its last quarter (rounded down, in
    characters) replaced by as many of the first characters of the next
    document by doc_id; the last document's next is the first.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (similarities from 0 to 1).  A null text is
    empty; rows that repeat a doc_id follow each other by text; an only
    document is its own next.
    """
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def report(rows: list[tuple]) -> pd.DataFrame:
        texts = [t for _, t in rows]
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        own, changed = signature_sets(texts), signature_sets(edited)
        return pd.DataFrame({
            "doc_id": pd.Series([i for i, _ in rows[:-1]], dtype="Int64"),
            "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [encoded(s) for s in own[:-1]], "edited_fingerprint": [encoded(s) for s in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]})

    def ended(part: int | None, closed: bool) -> None:
        if not closed:
            raise RuntimeError(f"part {part} of the documents ends without the first row of the next part")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size, part, closed = 0, None, True
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            for p, i, text, guest in zip(batch["part"], ids, batch["text"], batch["guest"]):
                if p != part:
                    ended(part, closed)
                    held, size, part, closed = [], 0, p, False
                if closed:  # more rows with the id of the guest
                    continue
                held.append((i, text))
                size += len(text)
                closed = bool(guest)
                if len(held) > 1 and (closed or size > 1 << 20):
                    yield report(held)
                    held, size = held[-1:], len(text)
        ended(part, closed)

    return with_next(docs, partitions).mapInPandas(
        run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")
