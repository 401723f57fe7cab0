"""Top-k search and source mixing against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcast.llm import mixing, topk


def test_top_k_equals_a_full_scan(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * 60
    rows = [(i, np.floor(centres[i % 6] + rng.normal(size=8) * 9).tolist()) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(1000, 1040)]  # equal vectors tie
    sound = dict(rows)
    rows += [(2000, None), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, []), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for q in (i for i in sound if i % 50 == 0):
        best = sorted((-int(np.dot(sound[q], v)), i) for i, v in sound.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_k(table.limit(0), table.limit(0)).count() == 0


def test_a_repeated_query_gets_each_neighbour_once(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 9)], "vec_id long, embedding array<double>")
    query = table.where("vec_id = 1")
    got = topk.top_k(table, query.unionByName(query), 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [8, 7, 6, 5, 4]


def test_mix_meets_its_targets_again_and_again(spark):
    rng = random.Random(6)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(["a", "b", "B", "", None, "z"])) for i in range(1500)]
    rows += [(5000, None, "a"), (5001, "", "only empty"), (5002, "x y", "é"), (5002, "x y", "é"), (None, "p q r", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    key = lambda r: (r.doc_id or -1, r.source or "", r.repeats)
    assert sorted(map(key, first)) == sorted(map(key, again)) and len(first) == len(rows)
    assert all(0 <= r.repeats <= 3 for r in first)
    sources = {r.source: r for r in first}
    order = sorted(s for s in sources if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(r.size for r in first), set()
    while True:
        level = (total - sum(3 * sources[s].source_size for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and weight[s] * level > 3 * sources[s].source_size}
        if not over:
            break
        full |= over
    for s in order:
        assert sources[s].target == pytest.approx(3 * sources[s].source_size if s in full else weight[s] * level)
        taken = sum(r.size * r.repeats for r in first if r.source == s)
        assert abs(taken - sources[s].target) <= 0.02 * sources[s].target + 1
    assert mixing.take_mix(docs).count() == sum(r.repeats for r in first)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
