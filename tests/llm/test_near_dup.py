"""Near-duplicate groups equal those of comparing all pairs."""

from __future__ import annotations

import random

import pytest

from panelcast.llm import near_dup
from panelcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n_shingles string"


def brute_force(rows, width, percent=80):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                lo, hi = sorted((group[a], group[b]))
                group = {i: lo if g == hi else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(30):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            base = copy if i % 3 == 0 else base  # every third family drifts from copy to copy
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE"), (905, "É a"), (906, "é a"),
             (907, "long " * 30_000)]
    return rows


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, width):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    got = near_dup.near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_shared_differences_lose_no_link(spark):
    """Around one hub, every linked pair is listed unless both are linked with the hub."""
    rng = random.Random(8)
    hub = [f"w{i}" for i in range(120)]
    rows = [(0, " ".join(hub))]
    for i in range(1, 90):
        # Later texts repeat most edits of an earlier one, so some are linked only with each other.
        copy = rows[rng.randrange(1, i)][1].split() if i > 40 else list(hub)
        for _ in range(rng.choice([1, 2, 4]) if i > 40 else rng.choice([2, 5, 8, 14])):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(300)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    around = spark.createDataFrame([(0, i, 0, i) for i in range(1, 90)], "a long, b long, home long, component long")
    found = near_dup._differences(around, docs, 2, 80)
    listed = {tuple(r) for r in near_dup._sharing_differences(found, 80).collect()}
    sets = {i: set(near_dup.shingle_hashes(t, 2).tolist()) for i, t in rows}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    wanted = {(a, b) for a, b in linked if a and not ((0, a) in linked and (0, b) in linked)}
    assert {r.id for r in found.collect() if r.linked} == {b for a, b in linked if a == 0}
    assert len(wanted) > 20 and wanted <= listed


def test_one_of_each_group_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "x"), (3, "x"), (None, "x"), (None, "x"), (4, None)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in rows], SCHEMA)
    kept = near_dup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "x"), (0, "x"), (1, "a b c d e f"), (3, "x")]
    assert near_dup.near_duplicates(docs.limit(0)).count() == 0


def test_rows_of_one_id_with_other_texts_stay(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (3, "m n o p q r"), (3, "s t u v w x"), (3, "y"), (3, "z"), (4, "z")]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in reversed(rows)], SCHEMA)
    kept = near_dup.drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [rows[0], *rows[2:7]]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 150)}
