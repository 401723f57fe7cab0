"""Pack token sequences: fill every training sequence as exactly as possible.

Only the number of pieces of each length matters for a packing, so the plan is made on at
most ``capacity`` counts, whatever the corpus size. It takes the longest waiting length,
looks for one, two or three lengths that fill the gap exactly (each found as the
complement of the rest in the count table), uses that combination as often as the counts
allow, and falls back to the best fit where no exact fill is left. The plan gives every
(length, rank) a sequence and an offset; ranks come from a distributed prefix sum, so
texts never move and no task sees more than its own share.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tokens import encoder
from panelcast.sources.staging import parquet_stage, stage_dir

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.json"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that takes the remainder."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, length, capacity)]


def _exact_pair(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """The two available lengths that sum to the gap, the longest first; empty if none."""
    if gap < 2:
        return ()
    longer = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = (left[longer] > 0) & (left[gap - longer] > (longer == gap - longer))
    at = int(fits.argmax())
    return (int(longer[at]), gap - int(longer[at])) if fits[at] else ()


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to the gap; empty if none."""
    if left[gap]:
        return (gap,)
    if pair := _exact_pair(left, gap):
        return pair
    for longest in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = _exact_pair(left, gap - longest)
        left[longest] += 1
        if pair:
            return (longest, *pair)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, each with the number of sequences that use it.

    ``counts`` holds the number of pieces of each length from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for length in range(capacity, 0, -1):
        while left[length]:
            used, gap = [length], capacity - length
            left[length] -= 1
            while gap:
                fill = _exact_fill(left, gap)
                if not fill:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    fill = (int(fits[-1]),)
                for x in fill:
                    left[x] -= 1
                used += fill
                gap -= sum(fill)
            more = min(int(left[x]) // used.count(x) for x in set(used))
            for x in used:
                left[x] -= more
            plan.append((tuple(used), more + 1))
    return plan


def _placements(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, offset): pieces take ranks in this order."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, n in plan:
        offset = 0
        for x in lengths:
            rows.setdefault(x, []).append((taken.get(x, 0), sequence, offset))
            taken[x] = taken.get(x, 0) + n
            offset += x
        sequence += n
    return {x: np.array(r, np.int64) for x, r in rows.items()}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and cut each document into pieces of at most ``capacity`` tokens.

    Every document ends with one end-of-text token; a null or empty text is that token
    alone. Columns: doc_id, piece, start, length, ids_crc32 (checksum of the ids), part and
    rank (the piece's number among those of its length in its input partition) and, if
    asked for, the token ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer).encode, TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, which = [], []
            for at, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + END_OF_TEXT.to_bytes(4, "little")
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + length)]
                    which.append(at)
                    rows.append((piece, start, length, zlib.crc32(own), part, seen[length],
                                 np.frombuffer(own, "<i4") if with_ids else None))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(which, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns[:7 if with_ids else 6], types))],
                names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"] + ["ids"] * with_ids
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long, part int, rank long" + ", ids array<int>" * with_ids)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens, one row per piece.

    Columns: those of ``token_pieces`` without part and rank, then sequence_id and offset
    (the piece's first place in its sequence). Repeated rows are packed as often as they
    occur; an empty table gives no rows. Columns of ``docs`` other than doc_id and text are
    not read.
    """
    spark = docs.sparkSession
    pieces = parquet_stage(token_pieces(docs, tokenizer, capacity, with_ids), stage_dir(spark, "token-pieces"))
    groups = parquet_stage(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), stage_dir(spark, "piece-counts"))
    counts = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most capacity rows
    places = _placements(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for x in np.unique(length).tolist():
                own, table = length == x, places[x]
                slot = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                sequence[own], offset[own] = slot[:, 1] + rank[own] - slot[:, 0], slot[:, 2]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    kept = ranked.drop("part", "before")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "rank")
    return kept.mapInArrow(place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    out = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return out.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
