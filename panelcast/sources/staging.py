"""Staged tables, CSV reports and the shared work folder.

Jobs that persist results write them under a work folder on shared storage. The
folder comes from the session's ``spark.checkpoint.dir``. When a session sets none, it
is the checkpoint directory already registered, else, in local mode only, a folder under
the warehouse directory. Lineage cuts and staged tables then land on the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables; also registers it for checkpoints if none is registered."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        folder = f"{spark.conf.get('spark.sql.warehouse.dir', 'spark-warehouse').rstrip('/')}/panelcast-work"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def stage_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the staged outputs of one run of a job.

    Every run gets its own folder, so a second run never overwrites files behind a
    result of the first that has not been read yet.
    """
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def write_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a stage table as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a stage table and read it back, cutting the lineage at the written table."""
    write_stage(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def csv_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small result table as one headered CSV file and read it back with its schema."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.schema(df.schema).option("header", True).csv(path)
