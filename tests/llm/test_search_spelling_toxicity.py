"""Lexical search, spelling variants and toxicity against plain versions, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import lexical, spelling, toxicity

ODD = [None, "", "  ", "...", "same text here", "same text here", "a", "É é x1 X1", "long " * 4000]


def made_up_words(rng, n, letters="abcdeéß"):
    return ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(n)]


# ------------------------------------------------------------------ lexical search

def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def full_scan(docs, queries, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    documents, words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in counts:
            length = 50 + 50 * sum(c.values()) * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 20 * length))
                        for w in set(terms(text)) if c[w])
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_search_equals_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES", 5)  # so that the queries need several blocks
    rng = random.Random(1)
    pool = made_up_words(rng, 120)
    docs = [(i, " ".join(rng.choices(pool, k=rng.randint(1, 60)))) for i in range(150)]
    docs += list(enumerate(ODD, 1000)) + [(2000 + i, docs[3][1]) for i in range(30)] + [(None, pool[0])]
    queries = [(i, " ".join(rng.choices(pool, k=8))) for i in range(11)] + [(50, None), (51, "nowhere"), (52, docs[3][1]), (53, "É")]
    got = lexical.search_documents(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int"),
                                   spark.createDataFrame(queries, "item_id int, text string"), 7)
    assert sorted(map(tuple, got.collect())) == full_scan(docs, queries, 7)


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert lexical.search_documents(docs.limit(0), queries).collect() == [] == lexical.search_documents(docs, queries.limit(0)).collect()


# ------------------------------------------------------------------ spelling variants

def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    cut = lambda w: {w[:i] + w[i + 1:] for i in range(len(w))}
    return b in cut(a) if len(a) > len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH", 60)  # so that the trie is spread over many partitions
    rng = random.Random(2)
    pool = [w for w in made_up_words(rng, 500, "abcé") if 4 < len(w) < 8] + ["x" * 300, "x" * 299, "x" * 299 + "y", "×÷×÷×", "×÷×÷"]
    texts = [" ".join(rng.choices(pool, [1 / (i % 40 + 1) for i in range(len(pool))], k=70)).title() for _ in range(90)] + ODD
    rows = spelling.spelling_variants(spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")).collect()
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {w: min(near[w], key=lambda x: (-count[x], x), default=None) for w in count}
    form = {w: f if f and count[f] >= 2 * count[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert sum(f is not None for f in form.values()) > 10


def test_variants_without_frequent_words(spark):
    docs = spark.createDataFrame([(None,), ("once only",)], "text string")
    assert spelling.spelling_variants(docs).collect() == [] == spelling.spelling_variants(docs.limit(0)).collect()


# ------------------------------------------------------------------ toxicity

@pytest.fixture(scope="module")
def judged():
    """Documents of filler words, a quarter of them with some mild insults."""
    rng = random.Random(3)
    filler = made_up_words(rng, 400, "klmnoprstu")
    texts, toxic = [], []
    for i in range(900):
        words = rng.choices(filler, k=rng.randint(5, 80))
        if i % 4 == 0:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randint(0, len(words)), rng.choice(["nitwit", "dimwit", "blockhead"]))
        texts.append(" ".join(words))
        toxic.append(float(i % 4 == 0))
    return texts, np.array(toxic)


def test_toxic_texts_are_told_apart(spark, judged):
    texts, toxic = judged
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(5000 + i, t, 0.1) for i, t in enumerate(ODD)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 600] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert len(rows) == len(texts) + len(ODD)
    unseen = range(600, 900)
    caught = sum(rows[i].predicted for i in unseen if toxic[i])
    wrong = sum(rows[i].predicted for i in unseen if not toxic[i])
    assert caught >= 70 and wrong <= 5
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    assert not any(rows[5000 + i].predicted for i in range(len(ODD)))
    assert rows[5004].score == rows[5005].score


def test_a_long_text_scores_like_its_strongest_part(judged, monkeypatch):
    texts, toxic = judged
    scorer = toxicity.Scorer(toxicity.train([toxicity.words_of(t) for t in texts[:300]], toxic[:300]))
    whole = scorer.outputs([*texts[300:340], " ".join(texts[300:340]), None])[0]
    monkeypatch.setattr(toxicity, "POSITIONS", 50)  # documents are cut many times
    assert np.allclose(scorer.outputs([*texts[300:340], " ".join(texts[300:340]), None])[0], whole, atol=1e-5)


def test_no_labels_give_no_toxic_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(9, 1), (8, 0)]):
        net = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in toxicity.score_toxicity(docs, net).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.limit(0), None).collect() == []
