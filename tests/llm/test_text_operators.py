"""Text operators against plain versions, exact round trips and labels.

All texts, keys and addresses here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import bpe, jobs, labelled, language_model, main_text, mixture, quality, recurrent_model
from ledgerflow.llm import secret_scan, spot_signatures, toxicity
from ledgerflow.llm import top_inner_products as top
from ledgerflow.llm.words import Words, shingles, slices, word_hash

SCHEMA = "doc_id long, text string, source string, size string, slot int"


def documents(spark, texts, sources=("b", "a", None)):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x", 1) for i, t in enumerate(texts)], SCHEMA)


def odd_texts(n=60):
    rng = random.Random(3)
    words = ["the", "of", "é", "tree", "river's", "a", "und", "12", "x" * 30, "<b>", "|"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 4, 30, 300]))) for _ in range(n)]
    return [*texts, None, "", " \n\t", texts[3], texts[3], "long " * 20_000]


def test_words_are_those_of_a_plain_split():
    texts = odd_texts()
    found = []
    for start, end, data, offsets in slices(pa.array(texts), 500):
        words = Words(data, offsets)
        found += [[bytes(data[a:b]) for a, b in zip(words.begin[x:y], words.end[x:y])]
                  for x, y in zip(words.first[:-1], words.first[1:])]
    assert found == [(t or "").encode().split() for t in texts]


def test_short_texts_have_the_same_shingles_alone_as_together():
    texts = pa.array(["one two", "one two three", "", "a b c d e f"])
    found = [[shingles(Words(data, offsets), 5)[0].tolist() for _, _, data, offsets in slices(texts, limit)] for limit in (1, 1000)]
    assert len(found[1]) == 1 and sum(found[0], []) == found[1][0]


def test_edits_use_the_next_document_and_keep_likeness(spark):
    texts = odd_texts()
    rows = {r.doc_id: r for r in spot_signatures.edit_report(documents(spark, texts), 4).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        k, after = len(text) // 4, plain[(i + 1) % len(plain)]
        edited = text[:len(text) - k] + after[:k]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
    copies = [i for i, t in enumerate(plain) if t == plain[3]]
    assert len({rows[i].fingerprint for i in copies}) == 1 and rows[copies[-2]].near_next == 1


def test_edits_keep_documents_with_large_ids(spark):
    rng = random.Random(4)
    ids = sorted([-(1 << 63), (1 << 63) - 1, *(rng.randrange(-(1 << 63), 1 << 63) for _ in range(60))])
    docs = spark.createDataFrame([(i, f"text {i} of the table") for i in ids], "doc_id long, text string")
    rows = {r.doc_id: r.edited_sha256 for r in spot_signatures.edit_report(docs, 4).collect()}
    assert sorted(rows) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, k = f"text {i} of the table", len(f"text {i} of the table") // 4
        assert rows[i] == hashlib.sha256((text[:len(text) - k] + f"text {after}"[:k]).encode()).hexdigest()


def test_similar_fingerprints_are_found(spark):
    rng = random.Random(1)
    base = " ".join("the " + "".join(rng.choices("abcdefg", k=5)) + " house" for _ in range(50))
    texts = [base, base + " the quick brown fox", base, " ".join("the " + "".join(rng.choices("hijkl", k=5)) for _ in range(50))]
    pairs = spot_signatures.similar_pairs(spot_signatures.fingerprints(documents(spark, texts))).collect()
    assert [(r.a, r.b) for r in pairs] == [(0, 1)] and pairs[0].likeness > 0.9


def plain_targets(sizes, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    free, left, target = set(names), 1.5 * sum(sizes.values()), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_mix_meets_its_targets(spark):
    docs = documents(spark, odd_texts())
    rows = mixture.mix_report(docs, block_words=64).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    target = plain_targets(sizes)
    assert len(rows) == len(source)
    for r in rows:
        assert r.target == pytest.approx(target[source[r.doc_id]])
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_mixed_documents_keep_rows_whole_and_repeated_rows_apart(spark):
    docs = documents(spark, ["a b c d"] * 6 + ["e f g h i", None], ("s",))
    docs = docs.unionByName(docs.where("doc_id = 2"))
    mixed = mixture.mixed_documents(docs, block_words=2).collect()
    counts = Counter(tuple(r) for r in mixed)
    assert set(counts) <= {tuple(r) for r in docs.collect()}
    assert len([r for r in mixed if r.text]) in range(11, 14)  # one and a half times eight documents
    assert max(n for r, n in counts.items() if r[0] != 2) <= 2


def test_secrets_are_those_of_a_plain_search(spark):
    key = base64.b64encode(hashlib.sha256(b"made up 0").digest()).decode()[:24]
    texts = ["é password = 'abcdefgh1' and TOKEN:short", "AKIA" + "ABCDEFGHIJKL12" + " x", "0123456789abcdef" * 2 + "g",
             "secret=token: abcdefghij", f"key {key} here", "section-10-of-the-very-long-chapter-name-of-that-chapter-name", None, ""]
    rows = {r.doc_id: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    assign = re.compile(secret_scan.ASSIGN.replace("(?:(?i)", "(?ai:"))
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        plain = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert rows[i].base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
    assert rows[4].spans == f"random:4:{4 + len(key)}"
    clean = {r.doc_id: r.text for r in secret_scan.without_secrets(documents(spark, texts)).collect()}
    assert clean[4] == "key [secret] here" and clean[0].startswith("é [secret]'") and clean[6] is None


def test_very_long_tokens_are_judged_as_short_ones_are(spark):
    # Made-up tokens: one drawn evenly, one of a repeated word with a number.
    draw = random.Random(4)
    even = "".join(draw.choices(secret_scan.ALPHABETS["0-9A-Za-z"], k=1_000_000))
    rows = {r.doc_id: r for r in secret_scan.secret_report(documents(spark, [f"see {even}.", "chapter1" * 100_000])).collect()}
    assert rows[0].spans == "random:4:1000004" and rows[1].spans == ""


def test_encoding_equals_the_tokenizers_library(spark):
    import os

    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    texts = [*odd_texts(), "a<|endoftext|>  b\n\n", "aaaaaaaaaaaaaaa", "漢字 👍🏽 I'll we've"]
    rows = {r.doc_id: r.ids for r in bpe.encoded(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert rows[i] == plain.encode(text or "", add_special_tokens=False).ids
    report = {r.doc_id: r for r in bpe.encoding_report(documents(spark, texts)).collect()}
    assert all(report[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))


def test_top_products_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i // 2 if i < 6 else i, rng.normal(0, 0.2, 8).round(1).tolist()) for i in range(70)]
    rows += [(100, None), (101, [1.0, None]), (102, [float("nan")] * 8), (103, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    valid = [(i, np.floor(64 * np.array(v, dtype=np.float32).astype(float))) for i, v in rows if i < 100]
    plain = sorted((i, rank + 1, j, s) for at, (i, q) in enumerate(valid) if i % 20 == 0 for rank, (s, j) in enumerate(
        sorted(((int(q @ v), j) for other, (j, v) in enumerate(valid) if other != at), key=lambda x: (-x[0], x[1]))[:5]))
    assert sorted(map(tuple, top.top_inner_products(frame, frame.vec_id % 20 == 0, 5).collect())) == plain


def test_page_keeps_its_article_alone():
    long = "A sentence of the article that is long enough to be taken for running text by its length. "
    page = (f'<nav><a href="/">Home</a></nav><div class="cookie-notice">{long}</div><div id=main><h2>Title</h2><p>{long}&amp;  more'
            f'<p>Short.</div><script>if (a < b) "</p>"</script><aside>{long}</aside><div class="comments"><p>{long}</div><footer>{long}')
    assert main_text.main_text(page) == f"Title\n\n{long}& more\n\nShort."
    assert [main_text.main_text(x) for x in ("", "<", "<p", "<!--", "</div></p>")][:1] == [""]


def test_page_keeps_short_parts_of_its_article():
    long = "A sentence of the article. " * 200
    page = (f"<article><p>{long}</p><div class=ad><div>Buy</div></div><p>The end.</p>"
            "<table><tr><td>one</td></tr><tr><td>two</td></tr></table><div><div><div><p>Note.</p></div></div></div></article>")
    assert main_text.main_text(page) == "\n\n".join([long.strip(), "The end.", "one", "two", "Note."])


@pytest.mark.parametrize("page, text", [
    ('<ul><li><a href="/">Home</a></li><li><a href="/about">About</a></li></ul>', ""),
    ('<div data-id="search"><article><p>{long}</p></article></div>', "{long}"),
    ("<div><p>{longer}</p></div><div><div><p>{long}</p></div></div>", "{longer}\n\n{long}"),
    ("<div><p>{long}</p></div><div><div><p>Short.</p></div></div><div><div><a>More</a></div></div><div><p>{long}</p></div>",
     "{long}\n\nShort.\n\n{long}"),
    ("<ul><li><a>Home</a></li></ul><h1><a>Title</a></h1><p>{long}</p><p><a>Next</a></p>", "Title\n\n{long}"),
    ("<article><p>{long}</p></article><div><p>{longer}</p></div>", "{long}"), ("<p>Few words", "Few words")])
def test_text_lies_between_surge_and_dive(page, text):
    long = "A sentence of the article that is long enough to be taken for running text by its length."
    texts = {"long": long, "longer": " ".join([long] * 30)}
    assert main_text.main_text(page.format(**texts)) == text.format(**texts)


def test_pages_with_many_unclosed_tags_or_none(spark):
    words = "\n\n".join(f"word {i}" for i in range(20_000))
    page = "<main><div>" + "".join(f"<section>word {i}</b1>" for i in range(20_000)) + "</i1>" * 20_000
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.main_texts(pages).collect()}
    assert rows[1].text == words and rows[1].n_chars == len(words)
    assert [(rows[i].text, rows[i].n_chars) for i in (2, None)] == [("", 0)] * 2
    assert main_text.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><p>{}</p></div>', '<div id="search-content"><p>{}</p></div>',
    '<article class="post comments-open"><p>{}</p></article>', '<article class="widget"><p>{}</p></article>',
    '<div class="sidebar"><div class="has-header"><article><p>{}</p></article></div></div>', '<form><main><p>{}</p></main></form>',
    '<div class="site-footer">{0}</div><div id="ad-1">{0}</div><aside><article>{0}</article></aside><main><p>{0}</p></main>'])
def test_names_of_wrappers_do_not_hide_the_article(page):
    long = "A sentence of the article that is long enough to be taken for running text by its length."
    assert main_text.main_text(page.format(long)) == long


def test_model_beats_word_counts_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = language_model.language_model_scores(docs).collect()
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_network_learns_from_every_text(spark):
    words = [f"w{i}" for i in range(recurrent_model.HEAD_WORDS)]
    shapes = np.zeros(recurrent_model.SHAPES, dtype=np.int64)
    # Counts as of a large table; each text has a word of another class.
    known = language_model.Vocabulary(np.array([word_hash(w) for w in words], dtype=np.uint64), np.full(len(words), 15_000),
                                      1000, 32_000_000, len(words), shapes, shapes)
    texts = [" ".join([w] * 30) for w in words[::recurrent_model.CLASS_WORDS]]
    before = recurrent_model.Model.untrained(known.symbol_counts).within_bias
    after = language_model.train(documents(spark, texts), known).within_bias
    assert (before != after).any(axis=1).all()


@pytest.mark.parametrize("job, label", [(jobs.document_quality, "quality"), (jobs.document_toxicity, "toxic")])
def test_labels_are_met_on_held_out_documents(spark, sf01, job, label):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in job(spark, sf01).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in rows]) > 0.9


def test_samples_hold_one_row_of_each_document(spark):
    docs = spark.createDataFrame([(i % 3 if i < 9 else 0, f"text {i}") for i in range(200)], "doc_id long, text string")
    rows = labelled.sample_texts(docs, docs.select("doc_id"), 2).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 2
    assert {(r.doc_id, r.text) for r in rows} <= set(map(tuple, docs.collect()))
    assert len(quality.sample_features(docs, docs.select("doc_id"), 5)) == 3


def test_clause_roles():
    kinds = lambda *roles: dict(toxicity.clause_kinds(list(roles)))
    assert kinds("word", "insult") == {"insult": 1}
    assert kinds("target", "word", "insult") == {"insult aimed": 1}
    assert kinds("negation", "word", "insult") == {"insult negated": 1}
    assert kinds("report", "target", "insult") == {"insult reported": 1}
    assert kinds("threat", "target") == {"threat": 1} and kinds("target", "threat") == {"threat aimed": 1}


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for frame in (spot_signatures.edit_report(docs), mixture.mix_report(docs), mixture.mixed_documents(docs),
                  secret_scan.secret_report(docs), bpe.encoding_report(docs), quality.quality_scores(docs, labels),
                  toxicity.toxicity_scores(docs, labels), language_model.language_model_scores(docs)):
        assert frame.count() == 0
