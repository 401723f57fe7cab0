"""Rank documents for text queries by the weights of the words they share.

Each document has a sketch: its words are hashed to coordinates, and a coordinate keeps the
largest count among its words. Looking up a query's words there gives an upper bound of the
document's score, for many documents and queries in one matrix product. Documents are then
scored exactly in descending order of their bounds: first the leaders, whose scores set a
threshold, then every document whose bound reaches it. No other can be among the best.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelcast.sources.staging import parquet_stage, stage_dir

BEST = 50
COORDINATES = 1 << 16
# A count in a sketch stops here, which stands for any larger one.
LARGEST = 2 ** 16 - 1
# Queries that are looked up at a time, and documents in one matrix product.
QUERIES = 200
DOCUMENTS = 512
# Words remembered by one worker.
REMEMBERED = 250_000
# Bounds are sums of up to COORDINATES single-precision numbers; this covers their rounding.
SLACK = 1.005

# Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


def impact(count, length):
    """What a word's occurrences add for each unit of its weight, for a relative document length in percent."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


class Index(NamedTuple):
    sketches: DataFrame   # doc_id, n (words), coordinates and counts
    holding: DataFrame    # word, df: documents that hold it
    documents: int        # with at least one word
    words: int            # of all documents, with repeats

    def lengths(self):
        """The function that turns a document's number of words into 50 percent and more; 100 is the average."""
        documents, words = self.documents, max(self.words, 1)
        return lambda n: 50 + 50 * n * documents // words


class _Coordinates(dict):
    def __missing__(self, word: bytes) -> int:
        at = self[word] = zlib.crc32(word) % COORDINATES
        return at


def _sketched(ids: pa.Array, counts: list[Counter], lengths: list[int], coordinate: _Coordinates) -> list[pa.Array]:
    """The sketches of a batch: each document's filled coordinates, in order, with their largest counts."""
    sizes = [len(c) for c in counts]
    place = np.fromiter((coordinate[w] for c in counts for w in c), np.int64, sum(sizes))
    place += np.repeat(np.arange(len(counts)), sizes) * COORDINATES
    count = np.fromiter((n for c in counts for n in c.values()), np.int64, len(place))
    order = np.argsort(place, kind="stable")
    place, count = place[order], np.minimum(count[order], LARGEST)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    largest = np.maximum.reduceat(count, first) if len(first) else count
    ends = np.searchsorted(place[first] // COORDINATES, np.arange(len(counts) + 1)) * 2
    cut = lambda x: [data[a:b] for data in [x.astype("<u2").tobytes()] for a, b in zip(ends, ends[1:])]
    return [ids, pa.array(lengths, pa.int64()), pa.array(cut(place[first] % COORDINATES), pa.binary()),
            pa.array(cut(largest), pa.binary())]


def index_documents(docs: DataFrame) -> Index:
    """Sketches and word statistics of ``docs(doc_id, text)`` from one pass over the whole texts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "coordinates", "counts", "word", "df"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinate, holding, id_type = _Coordinates(), Counter(), None

        def flush() -> pa.RecordBatch:
            size = len(holding)
            out = [pa.nulls(size, t) for t in (id_type, pa.int64(), pa.binary(), pa.binary())]
            out += [pa.array(list(holding), pa.binary()), pa.array(list(holding.values()), pa.int64())]
            holding.clear()
            return pa.RecordBatch.from_arrays(out, names=names)

        for batch in batches:
            id_type = batch.column(0).type
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                words = [words_of(t.as_py()) for t in part.column(1)]
                counts = [Counter(w) for w in words]
                for c in counts:
                    holding.update(c.keys())
                sketches = _sketched(part.column(0), counts, [len(w) for w in words], coordinate)
                empty = [pa.nulls(part.num_rows, t) for t in (pa.binary(), pa.int64())]
                yield pa.RecordBatch.from_arrays(sketches + empty, names=names)
                if len(holding) > REMEMBERED:
                    yield flush()
                    coordinate.clear()
        if holding:
            yield flush()

    spark = docs.sparkSession
    table = parquet_stage(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, coordinates binary, counts binary, word binary, df long"), stage_dir(spark, "word-index"))
    sketches = table.where("n > 0").select("doc_id", "n", "coordinates", "counts")
    holding = table.where("word IS NOT NULL").groupBy("word").agg(F.sum("df").alias("df"))
    total = sketches.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    return Index(sketches.where("doc_id IS NOT NULL"), holding, total["documents"], total["words"] or 0)


class Block(NamedTuple):
    """Some queries by number: which of them hold a word and its weight, and the sum of weights by coordinate."""
    words: dict[bytes, tuple[np.ndarray, int]]
    column: np.ndarray   # of each coordinate in the matrix; -1: no query asks for it
    weights: np.ndarray  # columns x queries

    @classmethod
    def of(cls, queries: list[list[tuple[bytes, int]]], documents: int) -> Block:
        """From each query's words with the number of documents that hold them."""
        asking: dict[bytes, list[int]] = {}
        weight: dict[bytes, int] = {}
        for q, words in enumerate(queries):
            for word, df in words:
                asking.setdefault(word, []).append(q)
                weight[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        place = {w: zlib.crc32(w) % COORDINATES for w in asking}
        column = np.full(COORDINATES, -1)
        used = sorted(set(place.values()))
        column[used] = np.arange(len(used))
        weights = np.zeros((len(used), len(queries)), np.float32)
        for word, own in asking.items():
            weights[column[place[word]], own] += weight[word]
        return cls({w: (np.array(own), weight[w]) for w, own in asking.items()}, column, weights)

    def bounds(self, batch: pa.RecordBatch, length) -> np.ndarray:
        """Upper bounds of the scores, documents x queries, for sketches (doc_id, n, coordinates, counts)."""
        places, counts = (batch.column(i).to_pylist() for i in (2, 3))
        column = self.column[np.frombuffer(b"".join(places), "<u2")]
        count = np.frombuffer(b"".join(counts), "<u2").astype(float)
        count[count == LARGEST] = 1e12
        owner = np.repeat(np.arange(batch.num_rows), [len(p) // 2 for p in places])
        asked = column >= 0
        column, count, owner = column[asked], count[asked], owner[asked]
        lengths = length(batch.column(1).to_numpy())
        found = np.zeros((batch.num_rows, len(self.weights)), np.float32)
        found[owner, column] = 1e9 * count / (1000 * count + 20 * lengths[owner])
        return (found @ self.weights) * SLACK

    def scores(self, text: str | None, length) -> np.ndarray:
        """The exact scores of one document for all queries."""
        words = words_of(text)
        out, relative = np.zeros(self.weights.shape[1], np.int64), length(len(words))
        for word, count in Counter(words).items():
            if word in self.words:
                own, weight = self.words[word]
                out[own] += weight * impact(count, relative)
        return out


def _leaders(index: Index, block: Block, best: int) -> DataFrame:
    """(doc_id, asking): the documents with the ``best`` highest bounds of each query."""
    size, id_type = block.weights.shape[1], index.sketches.schema["doc_id"].dataType
    length, arrow_type = index.lengths(), to_arrow_type(id_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, ids = np.zeros((0, size), np.float32), []
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                bound, ids = np.concatenate([top, block.bounds(part, length)]), ids + part.column(0).to_pylist()
                keep = np.zeros(bound.shape, bool)
                np.put_along_axis(keep, np.argpartition(-bound, min(best, len(bound)) - 1, axis=0)[:best], True, 0)
                top = np.where(keep, bound, 0)
                held = top.any(axis=1)
                top, ids = top[held], [i for i, h in zip(ids, held) if h]
        row, query = np.nonzero(top)
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in row], arrow_type), pa.array(query, pa.int32()),
                                          pa.array(top[row, query], pa.float32())], names=["doc_id", "query", "bound"])

    found = index.sketches.mapInArrow(run, f"doc_id {id_type.simpleString()}, query int, bound float")
    order = Window.partitionBy("query").orderBy(F.col("bound").desc(), "doc_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best) \
        .groupBy("doc_id").agg(F.collect_set("query").alias("asking"))


def _reaching(index: Index, block: Block, threshold: np.ndarray) -> DataFrame:
    """(doc_id, asking): each document with the queries whose threshold its bound reaches."""
    kind, length = index.sketches.schema["doc_id"].dataType.simpleString(), index.lengths()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                reach = block.bounds(part, length) >= threshold
                held = np.flatnonzero(reach.any(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(held)), pa.array([np.flatnonzero(reach[i]) for i in held], pa.list_(pa.int32()))],
                    names=["doc_id", "asking"])

    return index.sketches.mapInArrow(run, f"doc_id {kind}, asking array<int>")


def _scored(docs: DataFrame, chosen: DataFrame, block: Block, index: Index) -> DataFrame:
    """(query, doc_id, score) of the chosen documents, scored on their whole texts; only scores above 0."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    length = index.lengths()
    chosen = parquet_stage(chosen, stage_dir(spark, "search-candidates"))  # so that Spark knows its size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, queries, scores = [[]], [[]], [[]]
            for i, (text, asking) in enumerate(zip(batch.column(1), batch.column(2))):
                asking = np.unique(asking.values.to_numpy())
                score = block.scores(text.as_py(), length)[asking]
                rows.append(np.full((score > 0).sum(), i))
                queries.append(asking[score > 0])
                scores.append(score[score > 0])
            at = np.concatenate(rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(queries).astype(np.int32)), batch.column(0).take(pa.array(at)),
                 pa.array(np.concatenate(scores).astype(np.int64))], names=["query", "doc_id", "score"])

    merged = chosen.groupBy("doc_id").agg(F.flatten(F.collect_list("asking")).alias("asking"))
    return docs.select("doc_id", "text").join(merged, "doc_id") \
        .mapInArrow(run, f"query int, doc_id {kind}, score long")


def _ranked(scored: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _query_words(queries: DataFrame) -> DataFrame:
    """(item_id, text_key, word) for the distinct words of ``queries(item_id, text)``."""
    kind = queries.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(words_of(t.as_py()))) for t in batch.column(2)]
            at = pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array([w for own in words for w in own], pa.binary())],
                names=["item_id", "text_key", "word"])

    return queries.select("item_id", F.xxhash64("text").alias("text_key"), "text").distinct() \
        .mapInArrow(run, f"item_id {kind}, text_key long, word binary")


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``.

    A word weighs more the fewer documents hold it; repeats add less and less, and less in long
    documents. Equal scores rank by doc_id, and documents that share no weighted word have no
    row. Null and empty texts have no words. Repeated queries count once. Rows that repeat a
    doc_id are documents of their own; those without a doc_id count in the statistics only.
    """
    spark = docs.sparkSession
    index = index_documents(docs)
    words = _query_words(queries).join(index.holding, "word")
    asked = parquet_stage(words.groupBy("item_id", "text_key").agg(F.collect_list(F.struct("word", "df")).alias("words")),
                          stage_dir(spark, "search-queries"))
    blocks = max(math.ceil(asked.count() / QUERIES), 1)
    out = stage_dir(spark, "search-results")
    item, doc = (t.schema[c].dataType.simpleString() for t, c in ((queries, "item_id"), (docs, "doc_id")))
    schema = f"item_id {item}, rank int, doc_id {doc}, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    for number in range(blocks):
        # About QUERIES queries with their words: all that the driver holds at a time.
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text_key"), F.lit(blocks)) == number).orderBy("item_id", "text_key").collect()
        if not rows:
            continue
        block = Block.of([[(bytes(w["word"]), w["df"]) for w in row["words"]] for row in rows], index.documents)
        threshold = np.ones(len(rows))
        leading = _ranked(_scored(docs, _leaders(index, block, best), block, index), best)
        for query, score in leading.where(F.col("rank") == best).select("query", "score").collect():
            threshold[query] = score
        found = _ranked(_scored(docs, _reaching(index, block, threshold), block, index), best)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query int, item_id {item}")
        found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best documents of the ``documents`` table for each item of ``benchmark``."""
    return search_documents(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark")))
