"""Mix sources to target weights by balanced sampling.

Each source has a target size in words. A document is taken as many whole times as its
source's target allows, and the fraction left is its inclusion probability for one more
copy. The cube method turns those probabilities into decisions: it moves them along
directions that keep both the expected number of documents and the expected number of
words, until each is 0 or 1 but for a few. Groups of bounded size do this in parallel,
their few undecided documents meet in further rounds, and the last ones land on the side
that brings the source nearest to its target.
"""

from __future__ import annotations

import struct
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.evaluate import ordered_positions
from panelcast.sources.staging import parquet_stage, stage_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
WORD = "[^ \\t-\\r]+"
# Documents that one task decides at a time, and undecided groups that meet in one of the next round.
GROUP = 10_000
FAN_IN = 1_000
# Documents that a flight leaves undecided, the smallest ones; landing tries all their outcomes.
LANDING = 10
DECIDED = 1e-9


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, docs, target) from ``sizes(source, size)``.

    Sources in code point order, null last, take the weights in turn and share the total
    size by them. A target stops at ``most`` times its source's size; the excess is shared by
    weight among the others until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    placed = ordered_positions(totals.withColumn("_null", F.col("source").isNull()), ["_null", "source"])
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_pos") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = parquet_stage(placed.select("source", "source_size", "docs", turn.alias("weight")),
                          stage_dir(sizes.sparkSession, "source-weights"))
    level, free = 0.0, -1
    while True:  # the share of one unit of weight only grows, and with it the set of full sources
        full = F.col("weight") * F.lit(level) > most * F.col("source_size")
        row = table.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most * F.col("source_size"))).alias("full"),
                        F.sum(F.when(~full, F.col("weight"))).alias("weight"), F.count(F.when(~full, 1)).alias("free")).first()
        if row["free"] == free or not row["weight"]:
            break
        free, level = row["free"], (row["all"] - (row["full"] or 0)) / row["weight"]
    target = F.least(F.col("weight") * F.lit(level), (most * F.col("source_size")).cast("double"))
    return table.select("source", "source_size", "docs", target.alias("target"))


def _draw(*keys: int) -> float:
    """A number from 0 to 1 that depends on the keys of some documents only."""
    return xxhash.xxh3_64_intdigest(struct.pack(f"<{len(keys)}q", *keys)) / 2 ** 64


def _flight(p: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Move probabilities, three documents at a time, until at most LANDING are undecided.

    Three documents leave one direction in which both sums, of probabilities and of sizes
    times probabilities, stay as they are. Moving along it decides at least one of them.
    """
    p = p.copy()
    waiting = np.flatnonzero((p > DECIDED) & (p < 1 - DECIDED)).tolist()[::-1]
    held: list[int] = []
    while len(waiting) + len(held) > LANDING:
        while len(held) < 3:
            held.append(waiting.pop())
        i, j, k = held
        way = (size[j] - size[k], size[k] - size[i], size[i] - size[j])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[x] if w > 0 else p[x]) / abs(w) for x, w in zip(held, way) if w)
        down = min((p[x] if w > 0 else 1 - p[x]) / abs(w) for x, w in zip(held, way) if w)
        # Expected moves cancel out: go up with probability down / (up + down).
        step = up if _draw(key[i], key[j], key[k]) * (up + down) < down else -down
        for x, w in zip(held, way):
            p[x] = min(1.0, max(0.0, p[x] + step * w))
        held = [x for x in held if DECIDED < p[x] < 1 - DECIDED]
    return p


def _land(p: np.ndarray, size: np.ndarray, whole: np.ndarray, most: int) -> np.ndarray:
    """Decide the last documents by the outcome whose size is nearest to what was expected.

    Where a few long documents leave a gap that the rest cannot close with one copy each,
    shorter ones are taken once more or once less often, within 0 to ``most`` times.
    """
    open_ = (p > DECIDED) & (p < 1 - DECIDED)
    outcomes = np.array(list(product((0.0, 1.0), repeat=int(open_.sum()))))
    out = np.round(p)
    out[open_] = outcomes[np.abs((outcomes - p[open_]) @ size[open_]).argmin()]
    gap = float((p - out) @ size)
    for _ in range(most):
        for i in range(len(out)):
            way = 1 if gap > 0 else -1
            if 0 < size[i] < 2 * abs(gap) and 0 <= whole[i] + out[i] + way <= most:
                out[i] += way
                gap -= way * size[i]
    return out


def _decide(units: DataFrame, group, last: bool, most: int) -> DataFrame:
    """One round over ``units(source, key, size, whole, groups, bucket, p)``, each group's largest documents first.

    ``p`` becomes the copies taken beyond ``whole``, or stays a fraction for the next round.
    Sources of a single group, and all in the last round, are decided in full.
    """
    def fly(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "key"], ascending=[False, True], ignore_index=True)
        size = pdf["size"].to_numpy(float)
        p = _flight(pdf["p"].to_numpy(float), size, pdf["key"].to_numpy())
        if last or pdf["groups"].iloc[0] == 1:
            p = _land(p, size, pdf["whole"].to_numpy(float), most)
        return pdf.assign(p=p)

    return units.withColumn("bucket", group).groupBy("source", "bucket").applyInPandas(fly, units.schema)


def mix_sources(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source)``: doc_id, source, size, source_size, target, repeats.

    ``size`` counts the words of the text (null: 0). ``repeats`` says how often the mix takes
    the document, 0 to ``most`` times. The choice depends on the rows alone, so reruns agree.
    Rows equal in doc_id, source and size share one decision. An empty table gives no rows.
    """
    spark = docs.sparkSession
    sized = parquet_stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                      .cast("long").alias("size")), stage_dir(spark, "document-sizes"))
    targets = parquet_stage(source_targets(sized, weights, most), stage_dir(spark, "source-targets"))
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    wide = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))) \
        .drop("_source").withColumn("ratio", F.least(ratio, F.lit(float(most)))) \
        .withColumn("key", F.xxhash64("doc_id", "source", "size"))
    groups = F.ceil(F.col("docs") / GROUP)
    units = wide.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.first(F.floor("ratio").cast("int")).alias("whole"), F.first(groups).alias("groups"),
        F.first(F.pmod("key", groups)).alias("bucket"), F.first(F.col("ratio") - F.floor("ratio")).alias("p"))
    # One round over groups of documents, one over groups of groups, one over what a source has left.
    undecided = (F.col("p") > DECIDED) & (F.col("p") < 1 - DECIDED)
    decided = []
    for i, group in enumerate((F.col("bucket"), F.floor(F.col("bucket") / FAN_IN), F.lit(0).cast("long"))):
        done = parquet_stage(_decide(units, group, i == 2, most), stage_dir(spark, f"mix-round-{i}"))
        decided.append(done.where(~undecided))
        units = done.where(undecided)
    extra = reduce(DataFrame.unionByName, decided).select("key", F.round("p").cast("int").alias("extra"))
    return wide.join(extra, "key").select(
        "doc_id", "source", "size", "source_size", "target", (F.floor("ratio").cast("int") + F.col("extra")).alias("repeats"))


def take_mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as decided, all columns unchanged."""
    mix = mix_sources(docs, weights, most).where(F.col("repeats") > 0) \
        .select(F.xxhash64("doc_id", "source", "size").alias("_key"), "repeats").distinct()
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "source", size).alias("_key")).join(mix, "_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the ``documents`` table so that its sources weigh 5, 2 and 1 in turn."""
    mix = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
