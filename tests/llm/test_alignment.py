"""Token alignment against a plain walk over both token sequences.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ledgerflow.llm import alignment
from ledgerflow.llm.bpe import VOCABULARY, read_vocabulary

SCHEMA = "doc_id long, text string, block string, pairs int"
TEXTS = ["The tree stands here.", "the tree", "", None, " ", "a▁b", "naïve Übung 12345", "日本語のテキスト", "<|endoftext|> </s>",
         "=" * 100 + "-" * 31, "x" * 3000, "the tree", "tabs\tand\nlines\r\n", "👩‍👩‍👧 ok", " " * 50_000 + "far", "it's  two  gaps",
         "１２ ﬁne", "the " * 4000]


def walked(texts):
    """Groups of each text, found by moving along both sides to the next common end."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    own = alignment.Aligner(read_vocabulary(), alignment.read_pieces())
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[(i, side.tokens[i]) for i in ids] for side, ids in ((own.a, a), (own.b, b))]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        groups, (left, right) = [], sides
        i = j = 0
        while i < len(left):
            group, ends = ([], []), [0, 0]
            while not group[0] or ends[0] != ends[1]:
                if ends[0] <= ends[1]:
                    group[0].append(left[i][0])
                    ends[0] += len(left[i][1])
                    i += 1
                else:
                    group[1].append(right[j][0])
                    ends[1] += len(right[j][1])
                    j += 1
            groups.append(group)
        yield groups


def written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_groups_and_counts_are_those_of_a_plain_walk(spark):
    groups = list(walked(TEXTS))
    assert sum(map(bool, groups)) > 10
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    count = Counter(pair for own in links for pair in own)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = []
    for i, (g, own) in enumerate(zip(groups, links)):
        expected.append((i + 2 ** 60, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(),
                         sum(n for pair, n in own.items() if count[pair] == most[pair[0]]),
                         sum(n * count[pair] for pair, n in own.items()),
                         hashlib.sha256(written(g).encode()).hexdigest() if g else ""))
    expected[-1] = (None, *expected[-1][1:])
    ids = [*range(2 ** 60, 2 ** 60 + len(TEXTS) - 1), None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, TEXTS)], SCHEMA).repartition(3)
    found = [tuple(r) for r in alignment.alignment_report(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    texts = {r.doc_id: r.groups for r in alignment.aligned_groups(docs).collect()}
    assert texts == dict(zip(ids, map(written, groups)))


def test_no_documents(spark):
    assert alignment.alignment_report(spark.createDataFrame([], SCHEMA)).collect() == []
