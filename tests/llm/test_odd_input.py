"""Odd tables: empty, null and repeated rows, and columns whose names the operators use themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import licenses, mixing, near_dup, packing, pii, quality, secret_scan, token_counts, urls
from panelcast.llm.tokens import encoder


def test_special_tokens_in_a_text_equal_those_of_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    plain, own = Tokenizer.from_file(path), encoder(path)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|>  x ", "é\n<|endoftext|>é", "<|endoftext| >"):
        want = plain.encode(text, add_special_tokens=False)
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == want.ids
        assert own.widths[ids].sum() == len(text.encode())


def test_ip_parts_with_thousands_of_zeros():
    text = "0" * 5000 + ".1.1.1"
    assert pii.find_spans(text)[0] == [("ip", 0, len(text))]
    assert pii.find_spans("0" * 5000 + "256.1.1.1") == ([], [])


def test_quality_without_documents_or_matching_labels(spark):
    docs = spark.createDataFrame([(1, "word " * 60, 5), (1, "word " * 60, 5), (2, None, 6)], "doc_id long, text string, y long")
    labels = spark.createDataFrame([(9, 1), (None, 0), (1, None)], "doc_id long, quality int")
    for table in (docs, docs.limit(0)):
        trees = quality.fit_quality(table, labels)
        judged = quality.judge_quality(table, trees)
        assert judged.count() == table.count()
        assert quality.keep_good(table, trees).columns == docs.columns


def test_quality_learns_from_labels_and_keeps_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(80))
    bad = " ".join(f"word{i} !!! ###" for i in range(80))
    docs = spark.createDataFrame([(i, f"{bad if i % 3 == 0 else good} {i}") for i in range(300)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 != 0) AS quality").where("doc_id < 200")
    kept = quality.keep_good(docs, quality.fit_quality(docs, labels))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}


def test_near_duplicate_stage_keeps_a_column_named_like_its_own(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, 7, 1), (1, "another text of its own", 8, 2), (2, text + " more", 9, 3), (None, text, 10, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_number long, number long")
    kept = near_dup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.row_number, r.number) for r in kept.collect()) == [(7, 1), (8, 2), (10, 4)]


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "some words here", "a", i, -i, 2 * i) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repeats long, _key long, _copy long")
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert all((r.repeats, r["_key"], r["_copy"]) == (r.doc_id, -r.doc_id, 2 * r.doc_id) for r in taken.collect())


def test_mix_takes_each_place_as_often_as_its_probability():
    rng = np.random.default_rng(3)
    taken = np.zeros(60)
    for _ in range(1500):
        key = rng.integers(-2 ** 63, 2 ** 63, 60)
        size = np.sort(rng.integers(50, 500, 60))[::-1].astype(float)
        p = mixing._flight(np.full(60, 0.3), size, key)
        taken += p
        assert abs((p * size).sum() - 0.3 * size.sum()) < 1e-3
    assert np.abs(taken / 1500 - 0.3).max() < 0.07


@pytest.mark.parametrize("job, schema", [
    (lambda t: licenses.scan_licences(t), "doc_id long, text string"),
    (lambda t: token_counts.count_tokens(t, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)), "doc_id long, text string"),
    (lambda t: urls.filter_urls(t), "page_id long, url string, html string"),
    (lambda t: secret_scan.scan_secrets(t), "doc_id long, text string"),
    (lambda t: pii.find_personal_data(t), "doc_id long, text string")])
def test_an_empty_table_gives_no_rows(spark, job, schema):
    assert job(spark.createDataFrame([], schema)).collect() == []


def test_repeated_rows_are_answered_each_time(spark):
    docs = spark.createDataFrame([(1, "a@b.co")] * 3, "doc_id long, text string")
    assert [r.n_email for r in pii.find_personal_data(docs).collect()] == [1, 1, 1]
    pages = spark.createDataFrame([(1, "http://net/es/x", None)] * 2, "page_id long, url string, html string")
    assert [r.verdict for r in urls.filter_urls(pages).collect()] == ["block", "block"]


def test_many_secrets_in_one_text(spark):
    # Made-up keys.
    texts = [" é ".join(f"{i:020x}" for i in range(n)) for n in (1, 127, 128, 129, 5000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secret_scan.scan_secrets(docs).collect():
        assert [(s.start, s.end) for s in r.spans] == [(23 * i, 23 * i + 20) for i in range(len(texts[r.doc_id]) // 23 + 1)]
