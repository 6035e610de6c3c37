"""Toxicity by a weighted grammar over clauses.

Terms of abuse are learned from labelled text; threats, targets, negations and
reporting words are given.  Small transducers read a clause word by word: one
marks what a negation covers, one what is reported speech and one what is aimed
at somebody.  Chained, they turn each insult or threat into one clause kind
("insult aimed at you", "negated insult").  The score weighs the kinds found, so
a word counts by its role in its clause.  The weights start from given ones
and are fitted to labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import held_out, sample_texts

TOXIC_ROWS = 3000  # most toxic documents to learn from
CLEAN_ROWS = 5000  # most other documents to learn from
STEMS = (4, 5, 6, 7, 8)  # letters of word beginnings that may be terms
SURE = 0.95    # share of toxic texts from which on a term is an insult and not a hint

# Given words by role, in English, German, French and Spanish.
THREATS = ("kill hurt destroy punch stab murder töten umbringen schlagen vernichten "
           "tuer frapper détruire matar golpear destruir").split()
TARGETS = ("you your he she they them him her these those du dich dein ihr euch sie er "
           "tu toi ton vous il elle ils vosotros ustedes él ella ellos tú").split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

WORD = re.compile(r"[^\W\d_]+(?:'t)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
COVERED_BY_NEGATION = 3  # words after a negation that it covers

KINDS = ("insult", "insult aimed", "insult negated", "insult reported", "threat", "threat aimed", "hint")
GIVEN_WEIGHTS = np.array([-3.0, 2.5, 3.0, 1.0, 1.0, 0.5, 2.5, 1.0])  # of a document's bias and of the kinds
MOST_OF_A_KIND = 4
LEAST = 0.3  # score from which on a document counts as toxic


class Transducer:
    """Rewrites symbols one by one: rules map (state, symbol) to (state, symbol).

    `None` as a rule's symbol stands for any other one, which passes unchanged.
    """

    def __init__(self, rules: dict):
        self.rules = rules

    def __call__(self, symbols):
        state = 0
        for symbol in symbols:
            if (state, symbol) in self.rules:
                state, symbol = self.rules[state, symbol]
            elif (state, None) in self.rules:
                state = self.rules[state, None]
            yield symbol


# State n: a negation covers n more words.
NEGATION = Transducer({(s, "negation"): (COVERED_BY_NEGATION, "negation") for s in range(COVERED_BY_NEGATION + 1)}
                      | {(s, "insult"): (s - 1, "insult negated") for s in range(1, COVERED_BY_NEGATION + 1)}
                      | {(s, "threat"): (s - 1, "word") for s in range(1, COVERED_BY_NEGATION + 1)}
                      | {(s, None): s - 1 for s in range(1, COVERED_BY_NEGATION + 1)})
# State 1: within reported speech, to the end of the clause.
REPORTED = Transducer({(0, "report"): (1, "report"), (1, "insult"): (1, "insult reported"), (1, "threat"): (1, "word")})
# State 1: somebody has been addressed or named.
AIMED = Transducer({(0, "target"): (1, "target"), (1, "insult"): (1, "insult aimed"), (1, "threat"): (1, "threat aimed")})


def clause_kinds(symbols: list[str]) -> Counter:
    """Kinds of insults and threats in one clause, given its words' roles."""
    return Counter(s for s in AIMED(REPORTED(NEGATION(symbols))) if s in KINDS)


class Grammar:
    """Finds and weighs clauses with terms of abuse.

    `terms` maps each term to its role, "insult" or "hint"; `stem*` stands for
    any word that begins so.
    """

    def __init__(self, terms: dict[str, str], weights: np.ndarray = GIVEN_WEIGHTS):
        self.terms, self.weights = terms, weights
        self.roles = {w: role for role, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                                  ("threat", THREATS)) for w in words}
        self.triggers = ahocorasick.Automaton()
        for term in [*(t.rstrip("*") for t in terms), *THREATS]:
            self.triggers.add_word(term, len(term))
        self.triggers.make_automaton()

    def role(self, word: str) -> str:
        for term in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)):
            if term in self.terms:
                return self.terms[term]
        return self.roles.get(word, "word")

    def kinds(self, text: str) -> np.ndarray:
        """1 and the number of clauses' findings by kind, at most `MOST_OF_A_KIND`."""
        text = text.lower()
        found: Counter = Counter()
        done = 0
        for end, size in self.triggers.iter(text):
            begin = end + 1 - size
            if begin < done or begin and text[begin - 1].isalpha():
                continue
            start = max(done, *(text.rfind(c, done, begin) + 1 for c in ".!?;:\n"))
            stop = CLAUSE_END.search(text, end + 1)
            done = stop.end() if stop else len(text)
            found += clause_kinds([self.role(w) for w in WORD.findall(text, start, done)])
        return np.array([1, *(min(found[k], MOST_OF_A_KIND) for k in KINDS)], dtype=float)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.kinds(text) @ self.weights)))


def learn_terms(toxic: list[str], clean: list[str]) -> dict[str, str]:
    """Words and word beginnings that mark toxic texts, with their roles.

    A term must be in toxic texts too often for chance, given how many terms
    there are, and seldom in others: it is an insult if nearly never, else a
    hint.  It must follow several different words, so that what copies of one
    text repeat is not taken for abuse.  Of terms that begin alike the most
    telling one stays.
    """
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    before: dict[str, set] = defaultdict(set)
    for label, texts in ((True, toxic), (False, clean)):
        for text in texts:
            words = WORD.findall(text.lower())
            own = {}
            for last, word in zip(["", *words], words):
                own[word] = last
                for n in STEMS:
                    if len(word) > n:
                        own[word[:n] + "*"] = last
            counts[label].update(own.keys())
            if label:
                for term, last in own.items():
                    before[term].add(last)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    chance = np.log(1 + len(counts[True]))
    told = []
    for term, n in counts[True].items():
        others = counts[False][term]
        part = n / (n + others)
        surprise = n * np.log(part / share) + (others * np.log((1 - part) / (1 - share)) if others else 0)
        if part >= max(0.5, 2 * share) and surprise > chance and len(before[term]) >= max(3, n / 3):
            told.append((-surprise, term, "insult" if part >= SURE else "hint"))
    terms: dict[str, str] = {}
    for _, term, role in sorted(told):
        text = term.rstrip("*")
        if not any(text.startswith(t.rstrip("*")) or t.startswith(text) for t in terms):
            terms[term] = role
    return terms


def fit(toxic: list[str], clean: list[str]) -> Grammar:
    """A grammar with learned terms and with weights fitted to the labels, held
    near the given ones where examples are few."""
    grammar = Grammar(learn_terms(toxic, clean))
    x = np.array([grammar.kinds(t) for t in [*toxic, *clean]]).reshape(-1, len(KINDS) + 1)
    y = np.repeat([1.0, 0.0], [len(toxic), len(clean)])
    weights = GIVEN_WEIGHTS.copy()
    for _ in range(30 if len(x) else 0):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (p - y) + (weights - GIVEN_WEIGHTS)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    return Grammar(grammar.terms, weights)


def learned_grammar(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2) -> Grammar:
    """Learns from at most `TOXIC_ROWS` and `CLEAN_ROWS` rows of `labels`
    (doc_id, toxic) that aren't held out, and their texts in `docs`."""
    known = labels.where(~held_out("doc_id", parts, part))
    collect = lambda toxic, rows: [r.text for r in sorted(sample_texts(
        docs, known.where(F.col("toxic") == toxic).select("doc_id"), rows).select("doc_id", "text").collect())]
    return fit(collect(1, TOXIC_ROWS), collect(0, CLEAN_ROWS))


def toxicity_scores(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2, least: float = LEAST) -> DataFrame:
    """doc_id, held_out, score and predicted for every document.

    `predicted` is 1 from a score of `least` on.  Null and empty texts get the
    score of a text without findings.
    """
    grammar = learned_grammar(docs, labels, parts, part)
    terms, weights = grammar.terms, grammar.weights

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Grammar(terms, weights)
        for batch in batches:
            scores = np.array([own.score(t or "") for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                "predicted": (scores >= least).astype(int)})
    return docs.select("doc_id", held_out("doc_id", parts, part).alias("held_out"), "text").mapInPandas(
        run, "doc_id bigint, held_out boolean, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = LEAST) -> DataFrame:
    """The rows of `docs`, whatever their columns, with a score under `least`."""
    grammar = learned_grammar(docs, labels)
    terms, weights = grammar.terms, grammar.weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Grammar(terms, weights)
        for batch in batches:
            yield batch.filter(pa.array([own.score(t or "") < least for t in batch.column("text").to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
