"""Forecasts of the weeks to come with given models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.plans import outlook
from panelcast.sources.tables import read_table


def test_models_up_to_the_first_that_forecasts_any_series():
    ranking = [(1, 2, "gbt"), (1, 1, "sarima"), (1, 3, "holt_winters"), (3, 1, "elastic_net"), (3, 2, "sequence")]
    assert outlook.needed_models(ranking) == {1: ["sarima", "gbt"], 3: ["elastic_net"]}


def test_every_active_series_gets_a_forecast(spark, small_dir, tmp_path):
    tables = outlook.complete_weeks(spark, small_dir, str(tmp_path / "tables"))
    sales = read_table(spark, tables, "daily_sales")
    last = sales.agg(F.max("date")).first()[0]
    newest = read_table(spark, small_dir, "daily_sales").agg(F.max("date")).first()[0]
    assert last.weekday() == 0 and dt.timedelta(0) <= newest - last < dt.timedelta(7)
    # A family sold for the first time in the last week, made up for the test.
    added = sales.where(F.col("date") == last).limit(1).withColumn("family", F.lit("NEW")).withColumn("id", F.lit(-1).cast("long"))
    grown = str(tmp_path / "grown")
    sales.unionByName(added).write.parquet(f"{grown}/daily_sales.parquet")
    for name in ("holiday_calendar", "shops"):
        read_table(spark, tables, name).write.parquet(f"{grown}/{name}.parquet")
    needed = {1: ["holt_winters", "elastic_net"], 3: ["sequence", "elastic_net"], 12: ["sarima", "elastic_net"]}
    got = outlook.forecast_next_weeks(spark, grown, str(tmp_path / "out"), needed).toPandas()
    assert (got.groupby(["store_nbr", "family"]).size() == 3).all()
    assert set(got[got.family == "NEW"].model) == {"elastic_net"}
    assert set(got[got.family != "NEW"].model) >= {"holt_winters", "sequence", "sarima"}
    assert (got.forecast >= 0).all()
    assert {(h, d) for h, d in zip(got.horizon, got.date)} == {(h, last + dt.timedelta(weeks=h)) for h in needed}
