"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents: low quality goes, one document of
each group of near duplicates stays, personal data is redacted, sources are mixed by
weight, and the result is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import mixing, near_dup, packing, pii, quality
from panelcast.sources.staging import parquet_stage, stage_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_dup.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = parquet_stage(stage(spark, docs, base_dir), stage_dir(spark, name.replace(" ", "-")))
    return docs
