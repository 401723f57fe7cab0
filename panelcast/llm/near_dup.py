"""Near-duplicate documents: groups linked by word shingles with a Jaccard similarity of 0.8 or more.

One hash per shingle fills all bins of a document's signature (one-permutation hashing);
an empty bin takes the value of the first filled bin in its own fixed random order, which
keeps the agreement of two signatures an unbiased estimate of their similarity. Bands of
bins are the buckets in which similar documents meet. Buckets yield star-shaped edges to
centres instead of all pairs: first one edge per document, then edges to the centres of
groups it is not yet linked with.

Links that the stars miss are found without pairing up the rest of a bucket. Each bucket
gets a hub, the best-linked document of its largest group, and each of its documents is
written as the shingles in which it differs from the hub. Two sets differ from each other
exactly where their differences from the hub differ, so two documents that are not both
linked with the hub can be linked only if they share a certain number of those shingles.
A prefix filter on them, rarest first, loses no such pair and lists few others.
Documents with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.sources.staging import parquet_stage, stage_dir

# Signature: 256 bins, cut into bands of 6. At a similarity of 0.8 two documents share no
# band with a probability of (1 - 0.8 ** 6) ** 42, about 3 in a million.
BINS = 256
BAND = 6
BANDS = BINS // BAND
# Masks that reorder ids, so that each bucket gets centres beyond its smallest and largest id.
REORDER = (0x2AAAAAAAAAAAAAAA, 0x1999999999999999)
REMEMBERED = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_WORDS = _WordHashes()


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text of
    fewer words has one shingle of them all; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(_WORDS) > REMEMBERED:
        _WORDS.clear()
    h = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out) + h[i:i + len(out)]
    return np.unique(_mix(out))


@lru_cache(maxsize=1)
def _donors() -> np.ndarray:
    """For each bin, the place of every bin in the order in which it looks for a filled one."""
    return np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1).astype(np.int16)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; empty bins borrow from the first filled bin in their order."""
    bins = (hashes >> np.uint64(56)).astype(np.int64)  # hashes are sorted, so bins are too
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    out = np.empty(BINS, np.uint64)
    out[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    if len(empty):
        out[empty] = hashes[first[_donors()[empty][:, filled].argmin(axis=1)]]
    return out


def _bands(hashes: np.ndarray) -> np.ndarray:
    parts = signature(hashes)[:BANDS * BAND].reshape(BANDS, BAND)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND):
        key = _mix(key) + parts[:, i]
    return _mix(key).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands): set_key is a 128-bit hash of the shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column(1):
                h = shingle_hashes(text.as_py(), width)
                sizes.append(len(h))
                keys.append(xxhash.xxh3_128_digest(h.tobytes()))
                bands.append(_bands(h) if len(h) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _with_sets(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add the full shingle sets ``sa`` and ``sb`` of the documents ``a`` and ``b``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t.as_py(), width).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.large_binary()).cast(pa.binary())],
                                             names=["id", "shingles"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    full = parquet_stage(texts.mapInArrow(sets, "id long, shingles binary"), stage_dir(docs.sparkSession, "shingle-sets"))
    return pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a") \
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")


def _set_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for x, y in zip(batch.column("sa"), batch.column("sb")):
        yield np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in _set_pairs(batch):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_sets(pairs, docs, width).select("a", "b", "sa", "sb").mapInArrow(similar, "a long, b long").distinct()


def _pair(x, y) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _component(table: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """Add the component of a node column; a node without links is its own."""
    return table.join(groups.select(F.col("node").alias(node), F.col("component").alias(name)), node, "left") \
        .withColumn(name, F.coalesce(name, node))


def _nearest_centres(buckets: DataFrame) -> DataFrame:
    """One edge for each document: to the smallest first centre among its buckets."""
    return buckets.withColumn("centre", F.col("centres")[0]).where(F.col("id") != F.col("centre")) \
        .groupBy("id").agg(F.min("centre").alias("centre")).select(*_pair("id", "centre"))


def _all_centres(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Edges from each document to those centres of its buckets that lie in other groups."""
    edges = buckets.select("id", F.explode(F.array_distinct("centres")).alias("centre")) \
        .where(F.col("id") != F.col("centre")).distinct()
    edges = _component(_component(edges, groups, "id", "own"), groups, "centre", "other")
    return edges.where(F.col("own") != F.col("other")).select(*_pair("id", "centre")).distinct()


def _around_hubs(buckets: DataFrame, groups: DataFrame, links: DataFrame) -> DataFrame:
    """(a, b, home, component): the hub of each bucket that holds several groups, with each document there.

    home is the hub's group and component the document's.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    hubs = ends.join(groups, "node").groupBy(F.col("component").alias("home")) \
        .agg(F.max_by("node", F.struct("degree", "node")).alias("hub"))
    grouped = parquet_stage(_component(buckets.select("band", "id"), groups, "id", "component"),
                            stage_dir(buckets.sparkSession, "grouped"))
    split = grouped.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band") \
        .agg(F.max_by("component", F.struct("size", "component")).alias("home"), F.count("*").alias("groups")) \
        .where("groups > 1").join(hubs, "home", "left").select("band", "home", F.coalesce("hub", "home").alias("a"))
    return grouped.join(split, "band").where(F.col("id") != F.col("a")) \
        .select("a", F.col("id").alias("b"), "home", "component").distinct()


def _differences(around: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's shingles that only it or only its hub has, and how many of them to look up.

    ``linked`` tells whether document and hub are linked. Of the differences in a fixed
    order, a partner not linked with the hub shares one of the first ``near``, and a partner
    linked with it one of the first ``far``; a linked document has only partners of the first kind.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hub, own in _set_pairs(batch):
                apart = np.setxor1d(hub, own, assume_unique=True)
                both = (len(hub) + len(own) - len(apart)) // 2
                linked = 100 * both >= percent * (both + len(apart))
                # Linked sets of x and y shingles differ in at most (x + y) * (100 - percent) / (100 + percent).
                whole, part = 100 + percent, 100 - percent
                shared = (whole * len(apart) + part * (len(hub) - len(own))) // (2 * whole) + 1
                least = -((part * (len(hub) + len(own)) - whole * len(apart)) // (2 * whole))
                near = len(apart) - shared + 1
                found.append((len(own), linked, near, near if linked else len(apart) - least + 1,
                              xxhash.xxh3_64_intdigest(apart.tobytes()) >> 1, apart.view(np.int64)))
            n, linked, near, far, version, apart = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "b", "home", "component")), pa.array(n, pa.int64()),
                 pa.array(linked, pa.bool_()), pa.array(near, pa.int64()), pa.array(far, pa.int64()),
                 pa.array(version, pa.int64()), pa.array(apart, pa.list_(pa.int64()))],
                names=["hub", "id", "home", "component", "n", "linked", "near", "far", "version", "apart"])

    return _with_sets(around, docs, width).select("a", "b", "home", "component", "sa", "sb").mapInArrow(
        run, "hub long, id long, home long, component long, n long, linked boolean, near long, far long, "
             "version long, apart array<long>")


def _sharing_differences(found: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share enough of their differences from a hub to be linked."""
    items = found.select("*", F.size("apart").alias("size"), F.explode("apart").alias("item")).drop("apart", "home")
    common = items.groupBy("hub", "item").agg(F.count("*").alias("uses")).where("uses > 1")
    one = Window.partitionBy("hub", "id", "version")
    # Differences that no other document has come first in the order and need no row.
    place = F.col("size") - F.count("*").over(one) + F.row_number().over(one.orderBy("uses", "item"))
    index = parquet_stage(items.join(common, ["hub", "item"]).withColumn("place", place).where("place <= far")
                          .drop("size", "uses", "version", "far"), stage_dir(found.sparkSession, "differences"))
    x, y = index.where(~F.col("linked")).alias("x"), index.where("place <= near").alias("y")
    return x.join(y, (F.col("x.hub") == F.col("y.hub")) & (F.col("x.item") == F.col("y.item"))
                  & (F.col("x.component") != F.col("y.component"))
                  & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                  & (F.col("y.linked") | ((F.col("x.place") <= F.col("x.near")) & (F.col("x.id") < F.col("y.id"))))) \
        .select(*_pair(F.col("x.id"), F.col("y.id"))).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their common shingles are at least ``percent`` of all
    theirs; component_id is the smallest doc_id that links reach, and kept marks that
    document. Documents without words are linked with nothing. Rows that repeat a doc_id are
    one document. A null doc_id cannot be named: such a row has a null component and is kept.
    """
    spark = docs.sparkSession
    sketches = parquet_stage(_sketches(docs, width), stage_dir(spark, "sketches"))
    nodes = parquet_stage(sketches.where(F.col("n_shingles") > 0).groupBy("set_key").agg(F.min("doc_id").alias("node"))
                          .where(F.col("node").isNotNull()), stage_dir(spark, "sets"))
    members = sketches.join(nodes.withColumnRenamed("node", "doc_id"), ["set_key", "doc_id"], "left_semi") \
        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(
        F.min("id").alias("c0"), F.max("id").alias("c1"),
        *[F.min(F.col("id").bitwiseXOR(F.lit(mask))).alias(f"c{i}") for i, mask in enumerate(REORDER, 2)]) \
        .where(F.col("c0") != F.col("c1")) \
        .select("band", F.array("c0", "c1", *[F.col(f"c{i}").bitwiseXOR(F.lit(m)) for i, m in enumerate(REORDER, 2)])
                .alias("centres"))
    buckets = parquet_stage(members.join(shared, "band"), stage_dir(spark, "buckets"))
    near = parquet_stage(_nearest_centres(buckets), stage_dir(spark, "pairs"))
    links = parquet_stage(_confirmed(near, docs, width, percent), stage_dir(spark, "links"))
    groups = parquet_stage(connected_components(links), stage_dir(spark, "groups"))

    others = parquet_stage(_all_centres(buckets, groups).join(near, ["a", "b"], "left_anti"), stage_dir(spark, "pairs"))
    links = links.unionByName(parquet_stage(_confirmed(others, docs, width, percent), stage_dir(spark, "links")))
    groups = parquet_stage(connected_components(links), stage_dir(spark, "groups"))

    found = parquet_stage(_differences(_around_hubs(buckets, groups, links), docs, width, percent),
                          stage_dir(spark, "hubs"))
    to_hubs = found.where(F.col("linked") & (F.col("home") != F.col("component"))).select(*_pair("hub", "id"))
    pairs = parquet_stage(_sharing_differences(found, percent).join(near.unionByName(others), ["a", "b"], "left_anti"),
                          stage_dir(spark, "pairs"))
    last = parquet_stage(_confirmed(pairs, docs, width, percent).unionByName(to_hubs), stage_dir(spark, "links"))
    if not last.isEmpty():
        groups = parquet_stage(connected_components(links.unionByName(last)), stage_dir(spark, "groups"))

    named = nodes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Rows that share a doc_id but not the text count as documents of their own; of those that
    share both one stays. Rows with a null doc_id all stay.
    """
    spark = docs.sparkSession
    repeated = parquet_stage(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count("*").alias("n"))
                             .where("n > 1").select("doc_id"), stage_dir(spark, "repeated-ids"))
    if repeated.isEmpty():
        dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id")
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    # Numbers in the order of doc_id stand in for it, so that the smallest doc_id of a group stays here too.
    rows = parquet_stage(docs.orderBy("doc_id", "text").select(
        F.struct("*").alias("row"), F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("number")),
        stage_dir(spark, "numbered-rows"))
    dropped = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), width, percent) \
        .where(~F.col("kept")).select(F.col("doc_id").alias("number"))
    kept = rows.join(dropped, "number", "left_anti").select("row.*")
    return kept.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id", "text"]) \
        .unionByName(kept.where(F.col("doc_id").isNull()))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)
