"""Quality rules: hard limits on document statistics, then gradient-boosted trees.

The trees are fitted on labelled documents with monotonic constraints (more symbols or
repeats never raise a document's score) and flattened into arrays, so that a batch of
documents goes through all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
FEW_WORDS = 50
REPEAT_PERCENT = 50
# At most this many labelled documents are used for fitting, those with the smallest hashed ids.
LABELLED = 20_000
# Documents with a lower fitted probability of good quality are rejected.
LOWEST = 0.3

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Fitted features and how the score may depend on each: -1 only down, 0 either way.
FEATURES = {"words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1, "repeat_share": -1,
            "capital_share": 0, "marks_per_word": -1, "distinct_share": 0}


def statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """STATISTICS and FEATURES of one whole text; a null text has no words.

    Words are separated by ASCII white space. Repeated words lie in a window of three words
    that occurs at least twice.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    n = len(words)
    chars = len(text) - (len(data) - len(data.translate(None, SPACE)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    capitals = sum(map(str.isupper, text)) if n else 0
    marks = data.count(b"!") + data.count(b"?") + data.count(b"|")
    some = max(n, 1)
    return (n, chars, symbols, dup_lines, repeated), (
        n, chars / some, symbols / some, dup_lines / max(len(lines), 1), repeated / some,
        capitals / max(chars, 1), marks / some, len(set(words)) / some)


class Trees(NamedTuple):
    """All trees in arrays: row t holds the nodes of tree t in level order, a leaf pointing to itself."""
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of features."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, signs, trees: int = 60, depth: int = 3, rate: float = 0.2,
              bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Fit boosted trees for the log-odds of ``y`` = 1; ``signs`` constrains each feature.

    A split against its feature's sign is not allowed, and the middle of the two sides
    bounds all values below them, so the whole score is monotonic.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], 1)
    nodes, inner = 2 ** (depth + 1) - 1, 2 ** depth - 1
    feature, threshold = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
    value, total = np.zeros((trees, nodes)), np.zeros(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), np.int64), np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for at in range(nodes):
            own = node == at
            g, h = slope[own], weight[own]
            value[t, at] = np.clip(rate * g.sum() / (h.sum() + ridge), low[at], high[at])
            if at >= inner:
                continue
            best, split = 1e-6, None
            for f, sign in enumerate(signs):
                size = len(edges[f]) + 1
                left_g, left_h = (np.cumsum(np.bincount(binned[own, f], v, size))[:-1] for v in (g, h))
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                left, right = left_g / (left_h + ridge), right_g / (right_h + ridge)
                gain = left_g * left + right_g * right - g.sum() ** 2 / (h.sum() + ridge)
                gain[(np.minimum(left_h, right_h) * 4 < least) | (sign * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best:
                    best, cut = gain.max(), int(gain.argmax())
                    split = f, cut, rate * (left[cut] + right[cut]) / 2
            a, b = 2 * at + 1, 2 * at + 2
            low[[a, b]], high[[a, b]] = low[at], high[at]
            if split:
                f, cut, middle = split
                feature[t, at], threshold[t, at] = f, edges[f][cut]
                if signs[f]:
                    middle = np.clip(middle, low[at], high[at])
                    upper, lower = (b, a) if signs[f] > 0 else (a, b)
                    low[upper], high[lower] = middle, middle
                node[own] = np.where(binned[own, f] > cut, b, a)
            else:  # everything goes to the left, whose value is then the node's own
                node[own] = a
        total += value[t, node]
    return Trees(feature, threshold, value, depth)


def _with_statistics(docs: DataFrame, schema: str, columns) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t.as_py()) for t in batch.column(batch.schema.get_field_index("text"))]
            yield columns(batch, np.array([f[0] for f in found], np.int64).reshape(-1, len(STATISTICS)),
                          np.array([f[1] for f in found], float).reshape(-1, len(FEATURES)))

    return docs.mapInArrow(run, schema)


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` documents, for ``labels(doc_id, quality)``."""
    chosen = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("quality").cast("double").alias("_quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` ids go to the texts, so no text is shuffled.
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_quality")
    rows = _with_statistics(joined, "doc_id long, y double, x array<double>", lambda batch, _, x: pa.RecordBatch.from_arrays(
        [batch.column(0).cast(pa.int64()), batch.column(2), pa.array(list(x), pa.list_(pa.float64()))],
        names=["doc_id", "y", "x"])).orderBy("doc_id", "x", "y").limit(most).toPandas()
    return np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES)), rows["y"].to_numpy(float)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Trees:
    """Trees fitted on the labelled documents; if there are none, every document scores 0.5."""
    x, y = labelled_features(docs, labels, most)
    return fit_trees(x, y, list(FEATURES.values())) if len(y) else Trees(*(np.zeros((0, 1)) for _ in range(3)), 0)


def _verdict(stats: np.ndarray, x: np.ndarray, trees: Trees, lowest: float) -> tuple[np.ndarray, np.ndarray]:
    failed = (stats[:, 0] < FEW_WORDS) | (100 * stats[:, 4] > REPEAT_PERCENT * stats[:, 0])
    return failed, ~failed & (trees.score(x) >= lowest)


def judge_quality(docs: DataFrame, trees: Trees, lowest: float = LOWEST) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, STATISTICS, base_failed and kept.

    A null text has no words and fails. Repeated rows are judged alike; an empty table gives no rows.
    """
    names = ["doc_id", *STATISTICS, "base_failed", "kept"]

    def columns(batch, stats, x):
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, stats.T), *map(pa.array, _verdict(stats, x, trees, lowest))], names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{s} long" for s in STATISTICS)
    return _with_statistics(docs.select("doc_id", "text"), schema + ", base_failed boolean, kept boolean", columns)


def keep_good(docs: DataFrame, trees: Trees, lowest: float = LOWEST) -> DataFrame:
    """The rows of ``docs`` that pass, all columns unchanged."""
    return _with_statistics(docs, docs.schema, lambda batch, stats, x: batch.filter(
        pa.array(_verdict(stats, x, trees, lowest)[1])))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the ``documents`` table by rules and by trees fitted on ``labels``."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(docs, fit_quality(docs, labels))
