"""Group spelling variants: find words one edit apart and name the common form of each.

A word is described by how often each group of letters occurs in it. The trie arranges
words by these counts, one letter group per level. Inserting, deleting or replacing a
letter raises at most one count by one and lowers at most one by one, so a depth-first
search follows only branches that stay within a surplus of one and a deficit of one. The
words in the leaves it reaches are then compared letter by letter.

The upper levels of the trie are the partitioning of the Spark job: a partition holds the
words of one branch, and visiting words come from the branches within reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.staging import parquet_stage, stage_dir

# Letters are ASCII letters and U+00C0 to U+00FF; only A-Z are lower-cased.
RUN = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3

# One level of the trie for each group, frequent letters first; the last takes all others.
GROUPS = ("e", "n", "i", "t", "a", "r", "o", "s", "h", "l", "d", "u", "c", "b", "g", "m", "p", "v", "f", "w",
          "kq", "jxyz", "àáâãäåæ", "èéêë", "")
_LEVEL = np.full(256, len(GROUPS) - 1, np.int64)
for _i, _letters in enumerate(GROUPS):
    _LEVEL[list(_letters.encode("latin-1"))] = _i

# Words of a branch before it is split at the next level, and of a leaf.
BRANCH = 20_000
LEAF = 48
# Words remembered while counting, pairs compared at once, and letters compared in arrays.
REMEMBERED = 300_000
PAIRS = 200_000
LETTERS = 40


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) of the maximal letter runs in the whole texts of ``docs(text)``, A-Z lower-cased."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             names=["word", "n"])
            seen.clear()
            return out

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(RUN.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(seen) > REMEMBERED:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter group occurs in each Latin-1 word, a row for each word, modulo 256."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    size = len(GROUPS)
    return np.bincount(owner * size + _LEVEL[letters], minlength=len(words) * size).reshape(-1, size).astype(np.uint8)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differences of counts; those of one edit survive the wrap at 256."""
    return (a - b).view(np.int8)


def _one_edit(a: bytes, b: bytes) -> bool:
    if len(a) < len(b):
        a, b = b, a
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[head + 1:] == b[head + (len(a) == len(b)):]


class Trie:
    """Words of one branch in the order of their letter counts: every node is a range of rows."""

    def __init__(self, words: list[bytes], own: np.ndarray):
        self.words = words
        self.counts = letter_counts(words)
        self.odd = (self.counts & 1).astype(np.uint32) @ (1 << np.arange(len(GROUPS), dtype=np.uint32))
        self.sizes = np.array([len(w) for w in words])
        self.letters = np.array([w[:LETTERS] for w in words], f"S{LETTERS}").view(np.uint8).reshape(len(words), LETTERS)
        held = np.flatnonzero(own)
        self.order = held[np.lexsort(self.counts[held].T[::-1])]

    def _leaf(self, asking: np.ndarray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of asking words and words of the leaf that are one edit apart."""
        held = self.order[lo:hi]
        found = [(np.empty(0, np.int64),) * 2]
        for part in np.array_split(asking, len(asking) * len(held) // 4_000_000 + 1):
            i, j = np.nonzero(np.bitwise_count(self.odd[part][:, None] ^ self.odd[held]) <= 2)
            found.append(self._verified(part[i], held[j]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _verified(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), PAIRS):
            part = slice(at, at + PAIRS)
            apart = _apart(self.counts[a[part]], self.counts[b[part]])
            near = (np.abs(apart).sum(1) <= 2) & (np.abs(self.sizes[a[part]] - self.sizes[b[part]]) <= 1)
            keep[np.flatnonzero(near) + at] = True
        a, b = a[keep], b[keep]
        keep = np.zeros(len(a), bool)
        for at in range(0, len(a), PAIRS):
            keep[at:at + PAIRS] = self._edits(a[at:at + PAIRS], b[at:at + PAIRS])
        return a[keep], b[keep]

    def _edits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether exactly one inserted, deleted or replaced letter makes one word the other."""
        swap = self.sizes[a] < self.sizes[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        x, y = self.letters[a], self.letters[b]
        same = x == y
        replaced = (self.sizes[a] == self.sizes[b]) & ((~same).sum(1) == 1)
        head = np.where(same.all(1), LETTERS, same.argmin(1))
        moved = x[:, 1:] == y[:, :-1]
        last = np.where(moved.all(1), -1, LETTERS - 2 - moved[:, ::-1].argmin(1))
        out = replaced | ((self.sizes[a] == self.sizes[b] + 1) & (last < head))
        for i in np.flatnonzero(self.sizes[a] > LETTERS):
            out[i] = _one_edit(self.words[a[i]], self.words[b[i]])
        return out

    def near(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (asking word, word of this branch) one edit apart; the branch fixes ``depth`` counts."""
        found = [(np.empty(0, np.int64),) * 2]
        if len(self.order):
            asking = np.arange(len(self.words))
            apart = _apart(self.counts[:, :depth], self.counts[self.order[0], :depth])
            surplus, deficit = np.maximum(apart, 0).sum(1), -np.minimum(apart, 0).sum(1)
            fits = (surplus <= 1) & (deficit <= 1)
            stack = [(depth, 0, len(self.order), asking[fits], surplus[fits], deficit[fits])]
            while stack:
                level, lo, hi, asking, surplus, deficit = stack.pop()
                if hi - lo <= LEAF or level == len(GROUPS):
                    found.append(self._leaf(asking, lo, hi))
                    continue
                held = self.counts[self.order[lo:hi], level]
                cuts = [0, *(np.flatnonzero(held[1:] != held[:-1]) + 1).tolist(), hi - lo]
                own = self.counts[asking, level]
                for start, end in zip(cuts, cuts[1:]):
                    apart = _apart(own, held[start])
                    more, less = surplus + (apart == 1), deficit + (apart == -1)
                    fits = (np.abs(apart.astype(np.int16)) <= 1) & (more <= 1) & (less <= 1)
                    if fits.any():
                        stack.append((level + 1, lo + start, lo + end, asking[fits], more[fits], less[fits]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _branches(words: DataFrame, depth: int) -> DataFrame:
    """(branch, own, word, n): each word in its branch, and as a visitor in the later branches within reach.

    A pair from two branches meets once, in the later one.
    """
    steps = [np.zeros(depth, np.int64)]
    for i, j in permutations(range(-1, depth), 2):  # one count up, one down; -1 stands for none
        step = np.zeros(depth + 1, np.int64)
        step[i], step[j] = 1, -1
        if next(s for s in step if s) > 0:
            steps.append(step[:depth])
    place = 256 ** np.arange(depth)[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = letter_counts([w.encode("latin-1") for w in batch.column(0).to_pylist()])[:, :depth].astype(np.int64)
            for i, step in enumerate(steps):
                there = counts + step
                valid = np.flatnonzero((there >= 0).all(1) & (there < 256).all(1) if i else np.ones(len(there), bool))
                taken = batch.take(pa.array(valid))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(there[valid] @ place), pa.array(np.full(len(valid), i == 0)), *taken.columns],
                    names=["branch", "own", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "branch long, own boolean, word string, n long")


def _depth(words: DataFrame) -> int:
    """The number of upper levels that leaves no branch with more than BRANCH words, at most 7."""
    depth = 2
    while depth < 7:
        branches = _branches(words, depth).where("own").groupBy("branch").count()
        if (branches.agg(F.max("count")).first()[0] or 0) <= BRANCH:
            break
        depth += 1
    return depth


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for the words of ``words(word, n)`` with others one edit apart.

    ``n_near`` counts those, and ``form`` is the most frequent one, the first in code point order among equals.
    """
    depth = _depth(words)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        text, n = group["word"].to_numpy(object), group["n"].to_numpy()
        own = group["own"].to_numpy(bool)
        a, b = Trie([w.encode("latin-1") for w in text], own).near(depth)
        once = ~own[a] | (a < b)  # two words of this branch find each other twice
        a, b = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
        rank = np.empty(len(text), np.int64)
        rank[np.argsort(text, kind="stable")] = np.arange(len(text))
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        return pd.DataFrame({"word": text[a[first]], "n_near": np.diff(first, append=len(a)),
                             "form": text[b[first]], "form_n": n[b[first]]})

    found = _branches(words, depth).groupBy("branch").applyInPandas(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms(word, form)`` ends.

    Each round doubles the steps taken. Counts at least double from form to form, so a few rounds suffice.
    """
    spark = forms.sparkSession
    roots = parquet_stage(forms.select("word", F.col("form").alias("root")), stage_dir(spark, "spelling-roots"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = parquet_stage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")),
                              stage_dir(spark, "spelling-roots"))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per frequent word of ``docs(text)``: word, form, root, n, n_near, form_n.

    ``n`` counts the word in all texts and ``n_near`` the words one edit apart. ``form`` is the
    most frequent of those if it is at least twice as frequent as the word, else null;
    ``root`` is where the forms lead in the end, the word itself if it has none. Null texts have
    no words, repeated rows count each time, and a table without frequent words gives no rows.
    """
    words = parquet_stage(count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)),
                          stage_dir(docs.sparkSession, "frequent-words"))
    near = near_words(words).join(words, "word", "right")
    common = F.col("form_n") >= 2 * F.col("n")
    table = parquet_stage(near.select("word", F.when(common, F.col("form")).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(common, F.col("form_n")).alias("form_n")),
                          stage_dir(docs.sparkSession, "spelling-forms"))
    roots = _roots(table.where(F.col("form").isNotNull()))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")


def variants_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants in the ``documents`` table."""
    return spelling_variants(spark.read.parquet(f"{base_dir}/documents.parquet"))
