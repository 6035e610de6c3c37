"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word ends in exactly one possible last token: the one that
is compatible with the last token of the prefix before it.  An automaton with
suffix links finds all vocabulary tokens ending at each character in one pass,
so a word is encoded in time linear in its length, and following the stored
tokens back from the end gives the ids that merging step by step would give.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

VOCABULARY = "byte_bpe_50k.json"

# How byte-level vocabularies cut text into words before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

KEPT_WORDS = 300_000  # encoded words a worker remembers before it starts anew
KEPT_LENGTH = 40      # longer words are not remembered


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable Latin-1
    characters stand for themselves, the rest take code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder(dict):
    """Maps a word to its ids, as little-endian 32-bit integers in bytes."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.token = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(self.token, -1)  # rank of the merge that makes a token
        self.halves: dict[int, tuple[int, int]] = {}
        self.alone: set[int] = set()               # tokens that their own text is encoded to
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.rank[pair] = rank
            if token not in self.halves:
                self.made[token], self.halves[token] = rank, pair
        self.ends = ahocorasick.Automaton()
        for token in sorted(ids.values(), key=self.made.get):
            halves = self.halves.get(token)
            if halves is None or self.alone.issuperset(halves) and self.stays_apart(*halves, self.made[token]):
                self.alone.add(token)
                text = self.token[token]
                self.ends.add_word(text.decode("latin-1"), (len(text), token))
        self.ends.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.words = regex.compile(PATTERN)
        self.split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def stays_apart(self, left: int, right: int, until: int = 1 << 62) -> bool:
        """Whether no merge before rank `until` joins two neighbouring tokens
        across their border.

        The tokens are taken apart again, latest merge first.  A pair at the
        border would have merged if its rank comes before either part goes
        into its own token; of equal merges the left one comes first.
        """
        left_until = right_until = until
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            made_left, made_right = self.made[left], self.made[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                left_until, left = made_left, self.halves[left][1]
            else:
                right_until, right = made_right, self.halves[right][0]

    def __missing__(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        last = [-1] * (len(text) + 1)
        sizes = [0] * (len(text) + 1)
        apart = self.apart
        for end, (size, token) in self.ends.iter(text):
            end += 1
            if last[end] < 0:
                start = end - size
                if start:
                    pair = (last[start], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stays_apart(*pair)
                    if not fits:
                        continue
                last[end], sizes[end] = token, size
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        found = np.array(ids[::-1], dtype="<u4").tobytes()
        if len(apart) > 4 * KEPT_WORDS:
            apart.clear()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text; a special token's text gives its id."""
        out, at = [], 0
        for special in self.split.finditer(text):
            out += map(self.__getitem__, self.words.findall(text, at, special.start()))
            out.append(np.array([self.special[special[0]]], dtype="<u4").tobytes())
            at = special.end()
        out += map(self.__getitem__, self.words.findall(text[at:] if at else text))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file's content, kept by each worker."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file; by default that of TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ids (array) of each text; a null text is empty and has none."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [
                    np.frombuffer(encode(t or ""), dtype="<u4").astype(np.int32) for t in part["text"]]})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, ids array<int>")


def encoding_report(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encodes and decodes each text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).  A
    null text is empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = own.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
