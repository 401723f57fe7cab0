"""Declared schemas of the six raw retail tables and their readers.

Tables are read with an explicit schema, never inferred. ``load_raw_tables`` fails
when a table or a declared column is missing, so a broken upstream export stops
the job before any work is done.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("onpromotion", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "forecast_requests": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("onpromotion", T.LongType()),
    ]),
    "shops": T.StructType([
        T.StructField("store_nbr", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
    ]),
    "oil_prices": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("dcoilwtico", T.DoubleType()),
    ]),
    "holiday_calendar": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("type", T.StringType()),
        T.StructField("locale", T.StringType()),
        T.StructField("locale_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("transferred", T.BooleanType()),
    ]),
    "store_traffic": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("store_nbr", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)


class MissingInputError(RuntimeError):
    """A raw table or one of its declared columns is absent."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema (Parquet or headered CSV)."""
    schema = SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(path)


def check_table_present(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> None:
    """Raise ``MissingInputError`` unless the table exists and carries every declared column.

    Only the file footer (Parquet) or header line (CSV) is read.
    """
    path = table_path(base_dir, name, fmt)
    if "://" not in path and not os.path.exists(path):
        raise MissingInputError(f"table {name} not found at {path}")
    try:
        if fmt == "csv":
            found = spark.read.option("header", True).csv(path).columns
        else:
            found = spark.read.parquet(path).columns
    except Exception as exc:
        raise MissingInputError(f"table {name} unreadable at {path}: {exc}") from exc
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in found]
    if missing:
        raise MissingInputError(f"table {name} lacks columns {missing}")


def load_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                    names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read the raw tables with declared schemas after checking every one is present."""
    for name in names:
        check_table_present(spark, base_dir, name, fmt)
    return {name: read_table(spark, base_dir, name, fmt) for name in names}
