"""Sequence-model datasets: windows, train/validation split, test windows, and batch scoring."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.config import CUTOFF
from panelcast.functions.metrics import from_log_scale_prediction
from panelcast.operators import enrich, sequences, windows
from panelcast.plans.common import WEEKLY_PANEL_CTE, cutoff_lit, staged_weekly_panel, table, weekly_panel_of
from panelcast.sources.staging import parquet_stage, stage_dir

C = CUTOFF
L = 8
OUT = ["store_nbr", "family", "date", "x", "y"]
_SW = "OVER (PARTITION BY store_nbr, family ORDER BY date)"


def _pairs(wp: DataFrame) -> DataFrame:
    return wp.select("store_nbr", "family", "date", F.log1p("sales_weekly").alias("f_sales"),
                     F.col("onpromotion_weekly").cast("double").alias("f_promo"),
                     F.log1p("sales_weekly").alias("label"))


def sequence_windows(spark: SparkSession, base_dir: str, seq_len: int = L) -> DataFrame:
    """Windows of the previous 8 weeks' (log sales, promotions) with the week's log sales as label."""
    wp = _pairs(weekly_panel_of(spark, base_dir))
    return sequences.sequence_windows(wp, ["f_sales", "f_promo"], "label", seq_len).select(*OUT)


_X_SQL = "[" + ", ".join(
    f"[coalesce(lag(ln(1 + sales_weekly), {k}) {_SW}, 0), coalesce(CAST(lag(onpromotion_weekly, {k}) {_SW} AS DOUBLE), 0)]"
    for k in range(L, 0, -1)) + "]"

SEQUENCE_WINDOWS_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
s AS (SELECT store_nbr, family, date, {_X_SQL} AS x, ln(1 + sales_weekly) AS y, row_number() {_SW} AS rn FROM weekly_panel)
SELECT store_nbr, family, date, x, y FROM s WHERE rn > {L}"""


def sequence_train_validation_split(spark: SparkSession, base_dir: str, seq_len: int = L, val: int = 4) -> DataFrame:
    """Training-week windows, the last four samples of each series flagged for validation."""
    return _training_windows(weekly_panel_of(spark, base_dir), seq_len, val)


def _training_windows(weekly: DataFrame, seq_len: int = L, val: int = 4) -> DataFrame:
    wp = _pairs(weekly).where(F.col("date") < cutoff_lit())
    s = sequences.sequence_windows(wp, ["f_sales", "f_promo"], "label", seq_len)
    return sequences.mark_last_samples(s, val).select(*OUT, "validation")


SEQUENCE_TRAIN_VALIDATION_SPLIT_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
tr AS (SELECT * FROM weekly_panel WHERE date < DATE '{C}'),
s AS (SELECT store_nbr, family, date, {_X_SQL.replace('weekly_panel', 'tr')} AS x, ln(1 + sales_weekly) AS y,
             row_number() {_SW} AS rn FROM tr),
k AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, family ORDER BY date DESC) AS back FROM s WHERE rn > {L})
SELECT store_nbr, family, date, x, y, back <= 4 AS validation FROM k"""


def sequence_test_windows(spark: SparkSession, base_dir: str, seq_len: int = L) -> DataFrame:
    """One window per test week, borrowing the last training weeks of the series as context."""
    return _test_windows(weekly_panel_of(spark, base_dir), seq_len)


def _test_windows(weekly: DataFrame, seq_len: int = L) -> DataFrame:
    wp = _pairs(weekly)
    s = sequences.sequence_windows(wp, ["f_sales", "f_promo"], "label", seq_len)
    return s.where(F.col("date") >= cutoff_lit()).select(*OUT)


SEQUENCE_TEST_WINDOWS_SQL = "WITH " + WEEKLY_PANEL_CTE + f""",
s AS (SELECT store_nbr, family, date, {_X_SQL} AS x, ln(1 + sales_weekly) AS y, row_number() {_SW} AS rn FROM weekly_panel)
SELECT store_nbr, family, date, x, y FROM s WHERE rn > {L} AND date >= DATE '{C}'"""


def sequence_dataset(spark: SparkSession, base_dir: str, seq_len: int = L, top: int = 10, val: int = 4) -> DataFrame:
    """Windows of the model feature table for the top families, tagged train, validation or test.

    Features are the global models' weekly features, fitted on all families (missing values 0); training
    windows use training weeks only, the last four per series go to validation, and
    each test week borrows the last training weeks as context.
    """
    from panelcast.plans.features import MODEL_FEATURES, build_model_features

    wp = staged_weekly_panel(spark, base_dir)
    train_wp = wp.select("family", F.when(F.col("date") < cutoff_lit(), F.col("sales_weekly")).alias("sales_weekly"))
    feats = build_model_features(wp, table(spark, base_dir, "holiday_calendar"), table(spark, base_dir, "shops"),
                                 one_hot=False).withColumn("label", F.log1p("sales_weekly"))
    cols = list(MODEL_FEATURES)
    feats = enrich.filter_top_groups(feats, train_wp, "family", "sales_weekly", top) \
        .select("store_nbr", "family", "date", "split", "label", *cols)
    feats = parquet_stage(feats, stage_dir(spark, "sequence-features"))
    train = sequences.sequence_windows(feats.where(F.col("split") == "train"), cols, "label", seq_len)
    train = sequences.mark_last_samples(train, val)
    train = train.select(*OUT, F.when(F.col("validation"), "validation").otherwise("train").alias("set"))
    test = sequences.sequence_windows(feats, cols, "label", seq_len).where(F.col("split") == "test") \
        .select(*OUT, F.lit("test").alias("set"))
    return train.unionByName(test)


def horizon_windows(weekly: DataFrame, horizon: int = 1, seq_len: int = L) -> DataFrame:
    """Windows as in ``sequence_windows``, labelled with the log sales ``horizon`` rows after their last week.

    ``date`` becomes the labelled week and ``origin_date`` the window's last one.
    """
    order = windows.series_window()
    ahead = _pairs(weekly).select("store_nbr", "family", "date", "f_sales", "f_promo", F.lead("label", horizon - 1).over(order).alias("label"),
                                  F.lead("date", horizon - 1).over(order).alias("target"), F.lag("date", 1).over(order).alias("origin_date"))
    found = sequences.sequence_windows(ahead, ["f_sales", "f_promo"], "label", seq_len)
    return found.where(F.col("target").isNotNull()).select("store_nbr", "family", F.col("target").alias("date"), "origin_date", "x", "y")


def next_windows(weekly: DataFrame, seq_len: int = L) -> DataFrame:
    """The window of the last weeks of each series that sold in the panel's last week; its label lies ahead and is null."""
    last = weekly.select(F.max("date")).scalar()
    rows = _pairs(weekly)
    ahead = rows.where(F.col("date") == last).select("store_nbr", "family", F.date_add("date", 7).alias("date"))
    both = rows.unionByName(ahead, allowMissingColumns=True)
    return sequences.sequence_windows(both, ["f_sales", "f_promo"], "label", seq_len).where(F.col("date") > last).select(*OUT)


def train_sequence_model(train: DataFrame, path: str) -> None:
    """Fit a linear autoregression on flattened windows ``train(x, y)`` and save it under ``path``."""
    rows = train.select(array_to_vector(F.flatten("x")).alias("features"), F.col("y").alias("label"))
    Pipeline(stages=[LinearRegression(regParam=0.01, elasticNetParam=0.0, maxIter=100)]).fit(rows).write().overwrite().save(path)


def score_windows(rows: DataFrame, path: str) -> DataFrame:
    """Score windows ``rows(x, y, ...)`` with the pipeline saved under ``path``, wherever it was trained.

    It takes the flattened window as ``features`` and gives log sales as ``prediction``. Actuals and
    predictions come back on the original scale, predictions floored at 0.
    """
    scored = PipelineModel.load(path).transform(rows.withColumn("features", array_to_vector(F.flatten("x"))))
    return scored.select(*[c for c in rows.columns if c not in ("x", "y")], F.expm1("y").alias("y_true"),
                         from_log_scale_prediction("prediction").alias("y_pred"))


def score_sequences(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Batch-score test windows with the sequence model saved under ``model_path``; without one, train it first."""
    if model_path is not None:
        return score_windows(sequence_test_windows(spark, base_dir), model_path)
    model_path, weekly = f"{stage_dir(spark, 'score_sequences')}/model", staged_weekly_panel(spark, base_dir)
    train_sequence_model(_training_windows(weekly).where(~F.col("validation")), model_path)
    return score_windows(_test_windows(weekly), model_path)
