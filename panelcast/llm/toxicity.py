"""Score texts for toxicity with a small convolutional network.

Words become vectors by hashing the word, its beginning and its end into one table.
Filters over one, two and three neighbouring words look for toxic wording anywhere in the
text, and the strongest response of each filter decides. The network is trained on a
bounded number of labelled documents. Its decision threshold is calibrated for each
language, which is told from the function words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# At most this many labelled documents are used for training, those with the smallest hashed ids.
LABELLED = 8_000
# Every fifth of them calibrates the thresholds and is not fitted.
CALIBRATION = 5
# A language with fewer toxic and clean calibration documents than this uses the threshold of all.
ENOUGH = 10
# Documents that training passes through in total, repeats counted.
READ = 36_000
# Scores from here on mean toxic.
TOXIC = 0.7

VECTORS = 1 << 15
WIDTH = 16
FILTERS = 12
SPANS = (1, 2, 3)
SLICES = sum(SPANS)
# Words whose filter responses one worker remembers, and positions that it scores at a time.
REMEMBERED = 150_000
POSITIONS = 100_000

# Frequent function words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was are this from by",
    "de": "der die und das von den mit dem des ist nicht ein eine auf",
    "fr": "le les et des une dans que qui pour sur du au est avec",
    "es": "el los y las del se por con una para es lo como su",
}
LANGUAGES = (*FUNCTION_WORDS, "other")
_LANGUAGE_OF = {w.encode(): i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}

_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").lower().encode("utf-8", "replace").translate(_BREAKS).split()


def word_vectors(word: bytes) -> tuple[int, int, int]:
    """The table rows whose sum is the vector of a word."""
    return tuple(xxhash.xxh3_64_intdigest(part, seed) % VECTORS
                 for seed, part in enumerate((word, word[:5], word[-5:])))


class Network(NamedTuple):
    vectors: np.ndarray      # VECTORS x WIDTH
    filters: np.ndarray      # SLICES x WIDTH x FILTERS: the word slices of each span in turn
    bias: np.ndarray         # spans x FILTERS
    out: np.ndarray          # spans x FILTERS
    start: np.ndarray        # the output's own bias
    thresholds: np.ndarray   # of the output, for each of LANGUAGES


def _first_slice(span: int) -> int:
    return sum(s for s in SPANS if s < span)


def _strongest(x: np.ndarray, starts: np.ndarray, ends: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray]:
    """Each document's strongest response to every filter, and its position in ``x``, a row for each word."""
    best, place = (np.zeros((len(starts), len(SPANS), FILTERS), t) for t in (np.float32, np.int64))
    for s, span in enumerate(SPANS):
        at = _first_slice(span)
        z = sum(x[j:len(x) - max(SPANS) + 1 + j] @ net.filters[at + j] for j in range(span))
        for d, (a, b) in enumerate(zip(starts, ends)):
            place[d, s] = a + z[a:b].argmax(axis=0)
        best[:, s] = np.take_along_axis(z, place[:, s], 0)
    return best + net.bias, place


def train(documents: list[list[bytes]], toxic: np.ndarray, batch: int = 32, rate: float = 0.03, seed: int = 7) -> Network:
    """Fit the network to labelled documents by gradient steps of adaptive size (Adagrad).

    Toxic and clean documents weigh the same in total. Few documents are passed through more
    often than many. The thresholds are left at zero.
    """
    epochs = min(max(READ // len(documents), 4), 30)
    rng = np.random.default_rng(seed)
    known: dict[bytes, int] = {}
    ids = [np.array([known.setdefault(w, len(known) + 1) for w in words], np.int32) for words in documents]
    rows = np.array([(VECTORS,) * 3, *map(word_vectors, known)], np.int32)  # row 0 is the gap between documents
    # Small vectors: words that training has not seen answer no filter.
    net = Network(rng.normal(0, 0.01, (VECTORS + 1, WIDTH)).astype(np.float32),
                  rng.normal(0, 0.3, (SLICES, WIDTH, FILTERS)).astype(np.float32), np.zeros((len(SPANS), FILTERS), np.float32),
                  rng.normal(0, 0.3, (len(SPANS), FILTERS)).astype(np.float32), np.zeros(1, np.float32),
                  np.zeros(len(LANGUAGES), np.float32))
    net.vectors[VECTORS] = 0
    moved = [np.full(p.shape, 1e-3, np.float32) for p in net[:5]]
    weight = np.where(toxic > 0, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    gap = np.zeros(max(SPANS) - 1, np.int32)
    for _ in range(epochs):
        order = rng.permutation(len(ids))
        for chosen in np.split(order, range(batch, len(order), batch)):
            stream = np.concatenate([part for i in chosen for part in (ids[i] if len(ids[i]) else gap[:1], gap)])
            lengths = np.array([max(len(ids[i]), 1) + len(gap) for i in chosen])
            starts = np.cumsum(lengths) - lengths
            parts = rows[stream]
            x = net.vectors[parts].sum(axis=1)
            best, place = _strongest(x, starts, starts + lengths - len(gap), net)
            live = np.maximum(best, 0)
            p = 1 / (1 + np.exp(-np.clip((live * net.out).sum(axis=(1, 2)) + net.start, -30, 30)))
            error = ((p - toxic[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None, None] * net.out * (best > 0)
            steps = [None, np.zeros_like(net.filters), back.sum(axis=0), (error[:, None, None] * live).sum(axis=0),
                     error.sum(keepdims=True)]
            touched, pull = [], []
            for s, span in enumerate(SPANS):
                for j in range(span):
                    k = _first_slice(span) + j
                    steps[1][k] = np.einsum("df,dfw->wf", back[:, s], x[place[:, s] + j])
                    touched.append(parts[place[:, s] + j].reshape(-1, 3))
                    pull.append((back[:, s][:, :, None] * net.filters[k].T).reshape(-1, WIDTH))
            for value, step, seen in zip(net[1:5], steps[1:], moved[1:]):
                seen += step ** 2
                value -= rate * step / np.sqrt(seen)
            at, inverse = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
            step = np.zeros((len(at), WIDTH), np.float32)
            np.add.at(step, inverse, np.repeat(np.concatenate(pull), 3, axis=0))
            moved[0][at] += step ** 2
            net.vectors[at] -= rate * step / np.sqrt(moved[0][at])
            net.vectors[VECTORS] = 0
    return net


class Scorer:
    """Scores batches of documents; the filter responses of each distinct word are computed once."""

    def __init__(self, net: Network):
        self.net = net
        self.flat = net.filters.transpose(1, 0, 2).reshape(WIDTH, -1)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {b"": 0}
        self.response = np.zeros((1, SLICES * FILTERS), np.float32)
        self.language = np.full(1, -1, np.int8)

    def _learn(self, words: list[list[bytes]]) -> None:
        if len(self.known) > REMEMBERED:
            self._forget()
        new = list(set().union(*words).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            hashed = np.array([word_vectors(w) for w in new], np.int32)
            self.response = np.concatenate([self.response, self.net.vectors[hashed].sum(axis=1) @ self.flat])
            self.language = np.concatenate([self.language, np.array([_LANGUAGE_OF.get(w, -1) for w in new], np.int8)])

    def outputs(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """The network's output for each text, and the place of its language in LANGUAGES."""
        words = [words_of(t) for t in texts]
        self._learn(words)
        gap = max(SPANS) - 1
        lengths = np.array([max(len(w), 1) + gap for w in words], np.int64)
        starts = np.cumsum(lengths) - lengths
        stream = np.zeros(int(lengths.sum()), np.int32)
        for start, doc in zip(starts.tolist(), words):
            stream[start:start + len(doc)] = np.fromiter(map(self.known.__getitem__, doc), np.int32, len(doc))
        inside = np.ones(len(stream), bool)  # a filter that starts in a gap would see the next document
        inside[(starts + lengths)[:, None] - np.arange(1, gap + 1)] = False
        best = np.full((len(words), len(SPANS), FILTERS), -np.inf, np.float32)
        told = np.zeros((len(words), len(LANGUAGES)), np.int64)
        for a in range(0, len(stream) - gap, POSITIONS):  # a slice may cut a long document in two
            b = min(a + POSITIONS, len(stream) - gap)
            first, last = np.searchsorted(starts, [a, b - 1], "right") - 1
            cuts = np.maximum(starts[first:last + 1], a) - a
            for s, span in enumerate(SPANS):
                z = np.zeros((b - a, FILTERS), np.float32)
                for j in range(span):
                    k = (_first_slice(span) + j) * FILTERS
                    z += self.response[:, k:k + FILTERS][stream[a + j:b + j]]
                z[~inside[a:b]] = -np.inf
                best[first:last + 1, s] = np.maximum(best[first:last + 1, s], np.maximum.reduceat(z, cuts))
            speaks = self.language[stream[a:b]]
            for i in range(len(FUNCTION_WORDS)):
                told[first:last + 1, i] += np.add.reduceat((speaks == i).astype(np.int64), cuts)
        told[:, -1] = told.max(axis=1) == 0
        live = np.maximum(best + self.net.bias, 0)
        return (live * self.net.out).sum(axis=(1, 2)) + self.net.start, told.argmax(axis=1)

    def scores(self, texts) -> np.ndarray:
        """Scores from 0 to 1, where each language's threshold lies at TOXIC."""
        if not len(texts):
            return np.zeros(0)
        output, language = self.outputs(texts)
        distance = output - self.net.thresholds[language] + np.log(TOXIC / (1 - TOXIC))
        return 1 / (1 + np.exp(-np.clip(distance.astype(float), -500, 500)))


def best_threshold(output: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the highest F1, halfway between the outputs beside it."""
    order = np.argsort(-output, kind="stable")
    value, hit = output[order], np.cumsum(toxic[order] > 0)
    f1 = 2 * hit / (np.arange(1, len(hit) + 1) + max(hit[-1], 1))
    f1[:-1][value[:-1] == value[1:]] = -1  # equal outputs are on one side
    i = int(f1.argmax())
    return float(value[i] + value[i + 1]) / 2 if i + 1 < len(value) else float(value[i]) - 1


def calibrated(net: Network, texts: list[str | None], toxic: np.ndarray) -> Network:
    """The network with the best threshold for each language that has enough documents of both kinds."""
    output, language = Scorer(net).outputs(texts)
    thresholds = np.full(len(LANGUAGES), best_threshold(output, toxic), np.float32)
    for i in range(len(LANGUAGES)):
        own = language == i
        if min((toxic[own] > 0).sum(), (toxic[own] == 0).sum()) >= ENOUGH:
            thresholds[i] = best_threshold(output[own], toxic[own])
    return net._replace(thresholds=thresholds)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Network | None:
    """Train on at most ``most`` documents that ``labels(doc_id, toxic)`` covers; None unless both kinds occur.

    Whole texts are read. The choice of documents depends on their ids alone, so a repeated
    run trains the same network.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()) \
        .select("doc_id", F.col("toxic").cast("double").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text", "toxic").limit(most).select("text", "toxic").toPandas()
    texts, toxic = rows["text"].tolist(), rows["toxic"].to_numpy(float)
    if not 0 < (toxic > 0).sum() < len(toxic):
        return None
    held = np.arange(len(toxic)) % CALIBRATION == 0
    if min((toxic[held] > 0).sum(), (toxic[~held] > 0).sum(), (toxic[held] == 0).sum(), (toxic[~held] == 0).sum()) == 0:
        held[:] = True  # too few documents to keep some apart
        fitted = held
    else:
        fitted = ~held
    net = train([words_of(t) for t, f in zip(texts, fitted) if f], toxic[fitted])
    return calibrated(net, [t for t, h in zip(texts, held) if h], toxic[held])


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, score (0 to 1) and predicted (1 from TOXIC on).

    Only the text counts. A null or empty text is scored as one without words. Without a
    network every score is 0. Repeated rows are scored alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net) if net else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            score = scorer.scores(texts) if scorer else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()), pa.array((score >= TOXIC).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart for measuring: a fixed third by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the two thirds of ``labels`` that are not held out."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    net = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
