"""Ingestion: read the six raw tables with declared schemas, validate and stage them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.staging import stage_dir, write_stage
from panelcast.sources.tables import RAW_TABLES, load_raw_tables

# Plausible bounds of the oil price in dollars per barrel; bounds count as valid.
OIL_PRICE_RANGE = (10.0, 200.0)


def check_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) with the violating row count; validation reports, it does not drop rows."""
    out = None
    for name in RAW_TABLES:
        df = tables[name]
        checks = [("row_count", F.count(F.lit(1)))]
        if "date" in df.columns:
            checks.append(("null_date", F.count_if(F.col("date").isNull())))
        if name == "daily_sales":
            checks += [("negative_sales", F.count_if(F.col("sales") < 0)),
                       ("null_sales", F.count_if(F.col("sales").isNull()))]
        if name == "oil_prices":
            lo, hi = OIL_PRICE_RANGE
            p = F.col("dcoilwtico")
            checks += [("null_price", F.count_if(p.isNull())),
                       ("price_out_of_range", F.count_if(p.isNotNull() & ((p < lo) | (p > hi))))]
        agg = df.agg(*[c.alias(n) for n, c in checks])
        rows = agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("violations"))
                                               for n, _ in checks])).alias("c"))
        rows = rows.select(F.lit(name).alias("table_name"), "c.check", "c.violations")
        rows = rows.withColumn("passed", F.when(F.col("check") == "row_count", F.col("violations") > 0)
                               .otherwise(F.col("violations") == 0))
        out = rows if out is None else out.unionByName(rows)
    return out


def ingest_raw_tables_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Load with declared schemas (failing on a missing table or column), stage each table, report checks."""
    tables = load_raw_tables(spark, base_dir)
    for name, df in tables.items():
        write_stage(df, f"{out_dir}/{name}")
    staged = {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}") for name, df in tables.items()}
    return check_inputs(staged)


def ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_raw_tables_to(spark, base_dir, stage_dir(spark, "ingest_raw_tables"))


def _checks_sql(name: str, has_date: bool) -> str:
    parts = [f"SELECT '{name}' AS table_name, 'row_count' AS \"check\", count(*) AS violations, count(*) > 0 AS passed FROM {name}"]
    if has_date:
        parts.append(f"SELECT '{name}', 'null_date', count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE date IS NULL) = 0 FROM {name}")
    if name == "daily_sales":
        parts.append("SELECT 'daily_sales', 'negative_sales', count(*) FILTER (WHERE sales < 0), count(*) FILTER (WHERE sales < 0) = 0 FROM daily_sales")
        parts.append("SELECT 'daily_sales', 'null_sales', count(*) FILTER (WHERE sales IS NULL), count(*) FILTER (WHERE sales IS NULL) = 0 FROM daily_sales")
    if name == "oil_prices":
        parts.append("SELECT 'oil_prices', 'null_price', count(*) FILTER (WHERE dcoilwtico IS NULL), count(*) FILTER (WHERE dcoilwtico IS NULL) = 0 FROM oil_prices")
        parts.append("SELECT 'oil_prices', 'price_out_of_range', count(*) FILTER (WHERE dcoilwtico < 10 OR dcoilwtico > 200), "
                     "count(*) FILTER (WHERE dcoilwtico < 10 OR dcoilwtico > 200) = 0 FROM oil_prices")
    return "\nUNION ALL\n".join(parts)


INGEST_RAW_TABLES_SQL = "\nUNION ALL\n".join(_checks_sql(n, n != "shops") for n in RAW_TABLES)
