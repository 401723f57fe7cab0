"""Per-series statistical jobs as grouped Spark operators.

Each series (one store and family) is one row or group holding its regular weekly
values — at most one per week of the span, so its size is
bounded by the time span, not the data volume. Parallelism comes from the number
of series; most models fit the series of a task together. Every series yields a row
with a ``status``; short or constant series do not fail the job.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.config import HORIZONS, KEYS, SEASON
from panelcast.operators import arma_likelihood as A, kernels as K, smoothing_forms as H
from panelcast.sources.staging import parquet_stage, stage_dir

KEY_SCHEMA = "store_nbr long, family string"
# Fits of one task.
FITS = 128
# Series that one task of a backtest fits at all their origins.
BACKTEST_SERIES = 8
# Series that one task smooths in all forms.
FORM_SERIES = 32


def _keys(pdf):
    return {k: pdf[k].iat[0] for k in KEYS}


def _sorted(pdf, value):
    pdf = pdf.sort_values("date")
    return pdf["date"].to_numpy(), pdf[value].to_numpy(dtype=float)


ADF_SCHEMA = KEY_SCHEMA + (", n long, status string, statistic double, pvalue double, used_lag int, nobs int, "
                           "crit_1 double, crit_5 double, crit_10 double, d int")


def adf_rows(pdf: pd.DataFrame, value: str, diff: bool = False) -> dict:
    _, y = _sorted(pdf, value)
    if diff:
        y = np.diff(y)
    r = K.adf(y)
    out = {**_keys(pdf), "n": len(y), "status": r["status"]}
    for c in ("statistic", "pvalue", "used_lag", "nobs", "crit_1", "crit_5", "crit_10", "d"):
        out[c] = r.get(c)
    return out


def adf_test(series: DataFrame, value: str = "sales_weekly", diff: bool = False) -> DataFrame:
    """ADF with constant and trend per series: statistic, p-value, critical values, d."""
    def f(pdf):
        return pd.DataFrame([adf_rows(pdf, value, diff)])
    return series.groupBy(*KEYS).applyInPandas(f, ADF_SCHEMA)


def stl_decompose(series: DataFrame, value: str = "sales_weekly", period: int = SEASON) -> DataFrame:
    """Robust STL per series with at least two full periods; long output per week."""
    parts = ["trend", "seasonal", "resid"]

    def f(batches):
        for pdf in _chunks(batches):
            for _, alike in pdf.groupby(pdf["observed"].map(len)):  # series of one length are decomposed together
                found = K.stl(np.stack(alike["observed"].tolist(), axis=1), period)
                yield alike.assign(**{c: list(found[c].T) for c in parts})

    whole = _whole_series(series, value).where(F.size("y") >= 2 * period).withColumnRenamed("y", "observed")
    arrays = ", ".join(f"{c} array<double>" for c in ["observed", *parts])
    found = _spread(whole).mapInPandas(f, f"{KEY_SCHEMA}, days array<int>, {arrays}")
    return found.select(*KEYS, F.inline(F.arrays_zip("days", "observed", *parts))) \
        .select(*KEYS, F.date_from_unix_date("days").alias("date"), "observed", *parts)


def variance_shares(components: DataFrame) -> DataFrame:
    """Population variance of each component as % of the observed series' variance."""
    v = components.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("observed").alias("_vo"), F.var_pop("trend").alias("_vt"),
        F.var_pop("seasonal").alias("_vs"), F.var_pop("resid").alias("_vr"))
    share = lambda c: F.try_divide(F.lit(100.0) * F.col(c), F.when(F.col("_vo") > 0, F.col("_vo")))
    return v.select(*KEYS, "n", share("_vt").alias("trend_pct"), share("_vs").alias("seasonal_pct"),
                    share("_vr").alias("resid_pct"))


HW_SCHEMA = KEY_SCHEMA + (", n long, status string, alpha double, beta double, gamma double, level double, "
                          "trend double, season array<double>, season_phase int, bias double, sse double, aic double")


def holt_winters_fit(series: DataFrame, value: str = "y", period: int = SEASON) -> DataFrame:
    return _fit_whole(series, value, lambda many: [K.holt_winters(y, period) for y in many], HW_SCHEMA)


def holt_winters_forecast(fits: DataFrame, steps: int = 12, period: int = SEASON) -> DataFrame:
    """Point forecasts 1…steps from each fitted state, natively: level + h·trend + season + bias."""
    ok = fits.where(F.col("status") == "ok")
    ex = ok.select(*KEYS, "level", "trend", "season", "season_phase", "bias",
                   F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    idx = (F.col("season_phase") + F.col("step") - 1) % period + 1
    return ex.select(*KEYS, "step", (F.col("level") + F.col("step") * F.col("trend") + F.element_at("season", idx)
                                     + F.col("bias")).alias("forecast_log"))


FORM_COLUMNS = ["trend", "seasonal", "damped", "box_cox"]
FORMS = list(product(("add", "mul"), ("add", "mul"), (False, True), (False, True)))
FORM_SCHEMA = KEY_SCHEMA + ", trend string, seasonal string, damped boolean, box_cox boolean"


def _smoothed(tried: list[tuple], period: int) -> list[tuple[dict, H.Form]]:
    """The fit of each (sales, trend, seasonal, damped, box_cox), and its form; those of one form and length are fitted together."""
    alike: dict[tuple, list[int]] = {}
    for i, (sales, trend, seasonal, damped, _) in enumerate(tried):
        alike.setdefault((H.Form(trend, seasonal, bool(damped)), len(sales)), []).append(i)
    powers = [H.box_cox_power(1 + sales) if box_cox else 0.0 for sales, *_, box_cox in tried]
    found: dict[int, tuple[dict, H.Form]] = {}
    for (form, _), places in alike.items():
        fits = H.fit_many(np.stack([H.box_cox(1 + tried[i][0], powers[i]) for i in places]), form, period)
        found |= {i: (fit | {"power": powers[i]}, form) for i, fit in zip(places, fits)}
    return [found[i] for i in range(len(tried))]


def smoothing_forms(series: DataFrame, held: int = 12, period: int = SEASON, value: str = "sales_weekly") -> DataFrame:
    """The sixteen forms of Holt-Winters smoothing of each regular series, ranked by their error on its last ``held`` weeks.

    Forms add or multiply trend and season, damp the trend or not, and smooth a Box-Cox transform
    of 1 + sales or its logarithm. Each fits the earlier weeks, of which two seasons are needed;
    shorter series are left out. Forms that multiply can't be used where such a week sold nothing.
    Filled weeks are not scored. A form without a score ranks last.
    """
    weeks = F.array_sort(F.collect_list(F.struct("date", F.greatest(F.col(value), F.lit(0.0)).alias("v"), "filled")))
    whole = series.groupBy(*KEYS).agg(weeks.alias("weeks")).where(F.size("weeks") >= 2 * period + held) \
        .select(*KEYS, F.transform("weeks", lambda w: w["v"]).alias("y"), F.transform("weeks", lambda w: w["filled"]).alias("filled"))

    def f(batches):
        for pdf in _chunks(batches, FORM_SERIES):
            rows, tried, places = [], [], []
            for store, family, y, filled in pdf.itertuples(index=False):
                known, scored = np.asarray(y[:-held], float), ~np.asarray(filled[-held:], bool)
                for form in FORMS:
                    usable = "mul" not in form[:2] or bool((known > 0).all())
                    if usable and scored.any():
                        tried.append((known, *form))
                        places.append((len(rows), np.log1p(np.asarray(y[-held:], float)), scored))
                    rows.append([store, family, *form, usable, None])
            for (row, actual, scored), (fit, kind) in zip(places, _smoothed(tried, period)):
                logs = np.log(np.maximum(H.box_cox_inverse(H.forecast(fit, kind, held), fit["power"]), 1.0))
                rows[row][-1] = float(np.sqrt(np.mean((logs - actual)[scored] ** 2)))
            yield pd.DataFrame(rows, columns=[*KEYS, *FORM_COLUMNS, "usable", "rmsle"])

    scores = _spread(whole, FITS // FORM_SERIES).mapInPandas(f, FORM_SCHEMA + ", usable boolean, rmsle double")
    place = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("rmsle").asc_nulls_last(), *FORM_COLUMNS))
    return scores.withColumn("rank", place).withColumn("chosen", F.col("rank") == 1)


def fit_smoothing(series: DataFrame, forms: DataFrame, period: int = SEASON, value: str = "sales_weekly") -> DataFrame:
    """Fit each series with its form in ``forms(store_nbr, family, trend, seasonal, damped, box_cox)`` on all its weeks.

    One row per series: the smoothing weights, the state after the last week, from which it can be
    forecast, and the power of the transform (0 for the logarithm). A week without sales near the
    end does not keep a form that multiplies from being fitted.
    """
    states = ["alpha", "beta", "gamma", "phi", "level", "slope", "season", "power", "sse", "n"]
    schema = FORM_SCHEMA + ", " + ", ".join(f"{c} {({'season': 'array<double>', 'n': 'long'}).get(c, 'double')}" for c in states)

    def f(batches):
        for pdf in _chunks(batches):
            rows = []
            tried = [(np.maximum(np.asarray(y, float), 0), *form) for _, _, y, *form in pdf.itertuples(index=False)]
            for (store, family, _, *form), (fit, _) in zip(pdf.itertuples(index=False), _smoothed(tried, period)):
                fit["slope"] = fit.pop("trend")
                rows.append([store, family, *form, *(fit[c] for c in states)])
            yield pd.DataFrame(rows, columns=[*KEYS, *FORM_COLUMNS, *states])

    chosen = _whole_series(series, value).drop("days").join(forms.select(*KEYS, *FORM_COLUMNS), list(KEYS))
    return _spread(chosen).mapInPandas(f, schema)


SARIMA_SCHEMA = KEY_SCHEMA + (", n long, status string, phi double, theta double, sigma2 double, aic double, "
                              "bic double, resid array<double>, w_last double, eps_tail array<double>, "
                              "y_tail array<double>")


def _spread(rows: DataFrame, fits: int = 1) -> DataFrame:
    """``rows`` in tasks of FITS models, ``fits`` for each row; fits take far longer than their small rows suggest.

    The rows are staged, so that they are worked out once and then counted.
    """
    staged = parquet_stage(rows, stage_dir(rows.sparkSession, "whole-series"))
    return staged.repartition(staged.count() * fits // FITS + 1)


def _whole_series(series: DataFrame, value: str) -> DataFrame:
    """One row per series with its values ``y`` in the order of their dates, and the ``days`` since 1970 of these."""
    weeks = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col(value).cast("double").alias("v"))))
    return series.groupBy(*KEYS).agg(weeks.alias("weeks")).select(
        *KEYS, F.transform("weeks", lambda w: w["day"]).alias("days"), F.transform("weeks", lambda w: w["v"]).alias("y"))


def _chunks(batches, size: int = FITS):
    for pdf in batches:
        for at in range(0, len(pdf), size):
            yield pdf.iloc[at:at + size]


def _fit_whole(series: DataFrame, value: str, fit, schema: str) -> DataFrame:
    """One row per series with its number of values ``n`` and what ``fit`` finds for it; ``fit`` gets the series of a task together."""
    columns = [c.split()[0] for c in schema.split(", ")]

    def f(batches):
        for pdf in _chunks(batches):
            rows = [{"store_nbr": s, "family": name, "n": len(y), **found}
                    for s, name, y, found in zip(pdf["store_nbr"], pdf["family"], pdf["y"], fit(pdf["y"].tolist()))]
            yield pd.DataFrame([[row.get(c) for c in columns] for row in rows], columns=columns)

    return _spread(_whole_series(series, value)).mapInPandas(f, schema)


def sarima_fit(series: DataFrame, value: str = "y", period: int = SEASON) -> DataFrame:
    """Seasonal ARIMA (1,1,0)(0,1,1) per series by exact maximum likelihood; the series of a task are fitted together."""
    return _fit_whole(series, value, lambda many: K.sarima(many, period), SARIMA_SCHEMA)


ORDER_SCHEMA = KEY_SCHEMA + (", p int, q int, sp int, sq int, ar double, ma double, sar double, sma double, sigma2 double, "
                             "loglik double, aic double, bic double, chosen boolean")


def sarima_orders(series: DataFrame, value: str = "y", period: int = SEASON) -> DataFrame:
    """All seasonal ARIMA models with orders 0 or 1 after one plain and one seasonal difference, and the one of least AIC.

    Series of less than two full seasons are left out. One whose differences are all 0 has no
    estimates, and the model without coefficients is chosen.
    """
    columns = [c.split()[0] for c in ORDER_SCHEMA.split(", ")]

    def f(batches):
        for pdf in _chunks(batches):
            changes = [np.diff(np.asarray(y)[period:] - np.asarray(y)[:-period]) for y in pdf["y"]]
            moving = [z for z in changes if np.abs(z).max() >= A.FLAT]
            fits = iter(A.fit_orders(moving, period))
            rows = []
            for store, family, z in zip(pdf["store_nbr"], pdf["family"], changes):
                found = next(fits) if np.abs(z).max() >= A.FLAT else [{"order": order} for order in A.ORDERS]
                best = min(found, key=lambda fit: (fit.get("aic", 0.0), fit["order"]))
                rows += [{"store_nbr": store, "family": family, **dict(zip(("p", "q", "sp", "sq"), fit["order"])), **fit, "chosen": fit is best}
                         for fit in found]
            yield pd.DataFrame(rows, columns=columns)

    whole = _whole_series(series, value).where(F.size("y") >= 2 * period)
    return _spread(whole).mapInPandas(f, ORDER_SCHEMA)


def sarima_forecast(fits: DataFrame, steps: int = 12, period: int = SEASON) -> DataFrame:
    """Point forecasts 1…steps from each fitted model (the recursion runs per fit row)."""
    def f(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                fc = K.sarima_forecast(rec, steps, period)
                rows += [{"store_nbr": rec["store_nbr"], "family": rec["family"], "step": i + 1,
                          "forecast_log": float(v)} for i, v in enumerate(fc)]
            yield pd.DataFrame(rows, columns=["store_nbr", "family", "step", "forecast_log"])
    ok = fits.where(F.col("status") == "ok").select(*KEYS, "phi", "theta", "w_last", "eps_tail", "y_tail")
    return ok.mapInPandas(f, KEY_SCHEMA + ", step int, forecast_log double")


def _fitted(name: str, series: list[np.ndarray], ends: list[list[int]], steps: int, period: int) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """Forecasts of ln(1 + sales) and the deviations of their errors, for each series and each of its ``ends``, numbers of known values.

    Two full seasons are needed; else None.
    """
    if name == "holt_winters":
        fits = [fit for y, own in zip(series, ends) for fit in K.holt_winters_at(y, own, period, 2 * period)]
        return [(K.holt_winters_forecast(fit, steps, period), K.holt_winters_spread(fit, steps, period)) if fit["status"] == "ok" else None
                for fit in fits]
    found = []
    known = [y[:end] for y, own in zip(series, ends) for end in own]
    for y, fit in zip(known, K.sarima(known, period, 2 * period)):
        if fit["status"] == "constant":  # the last season repeats
            fit = {"status": "ok", "phi": 0.0, "theta": 0.0, "sigma2": 0.0, "w_last": 0.0, "eps_tail": [], "y_tail": y[-period - 1:].tolist()}
        found.append(None if fit["status"] == "too_short" else
                     (K.sarima_forecast(fit, steps, period), K.sarima_spread(fit["phi"], fit["theta"], fit["sigma2"], steps, period)))
    return found


STATISTICAL_MODELS = ("holt_winters", "sarima")


def _original_scale(logs: np.ndarray) -> np.ndarray:
    return np.maximum(np.expm1(np.minimum(logs, 20.0)), 0.0)


INTERVAL_SCHEMA = KEY_SCHEMA + ", model string, step int, day int, forecast double, lower double, upper double"


def forecast_intervals(series: DataFrame, steps: int = 12, deviations: float = 1.96, period: int = SEASON,
                       value: str = "sales_weekly") -> DataFrame:
    """Forecasts 1…steps weeks past the end of each regular series, with intervals, from both models.

    ``deviations`` of the forecast error on the log scale lie on each side; 1.96 cover 95 %. All
    three values are null for series of less than two full seasons.
    """
    ahead = np.arange(1, steps + 1)

    def f(batches):
        for pdf in _chunks(batches):
            logs = [np.log1p(np.maximum(y, 0)) for y in pdf["y"]]
            for name in STATISTICAL_MODELS:
                for store, family, days, found in zip(pdf["store_nbr"], pdf["family"], pdf["days"],
                                                      _fitted(name, logs, [[len(y)] for y in logs], steps, period)):
                    centre, spread = found if found else (np.full(steps, np.nan), 0.0)
                    rows = pd.DataFrame({"store_nbr": store, "family": family, "model": name, "step": ahead, "day": days[-1] + 7 * ahead})
                    for column, side in (("forecast", 0), ("lower", -1), ("upper", 1)):
                        rows[column] = [None if np.isnan(v) else v for v in _original_scale(centre + side * deviations * spread)]
                    yield rows

    return _spread(_whole_series(series, value), len(STATISTICAL_MODELS)).mapInPandas(f, INTERVAL_SCHEMA) \
        .withColumn("day", F.date_from_unix_date("day")).withColumnRenamed("day", "date")


BACKTEST_COLS = ["store_nbr", "family", "model", "horizon", "origin_date", "target_date", "y_true", "y_pred"]
BACKTEST_SCHEMA = KEY_SCHEMA + (", model string, horizon int, origin_date date, target_date date, "
                                "y_true double, y_pred double")


def rolling_origin_backtest(series: DataFrame, cutoff: str, horizons=HORIZONS, value: str = "sales_weekly",
                            period: int = SEASON) -> DataFrame:
    """Expanding-window backtest of ``series(store_nbr, family, date, filled, <value>)``.

    At each origin, a test week's predecessor, both models are refitted on all weeks up to it and
    forecast every horizon. A series' origins share what they can. Models run on
    ln(1 + sales); scores use the original scale. Filled weeks serve as history but are no
    actuals. Series with less than two full seasons before an origin have no row for it.
    """
    steps = max(horizons)
    whole = series.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("date", F.col(value).alias("v"), "filled"))).alias("weeks"))
    first = F.size(F.filter("weeks", lambda w: w["date"] < F.lit(cutoff).cast("date")))
    known = F.when(first < F.size("weeks"), F.sequence(first, F.size("weeks") - 1))
    origins = whole.withColumn("known", F.filter(known, lambda n: n >= 2 * period)).where(F.size("known") > 0) \
        .select(*KEYS, "known", F.transform("weeks", lambda w: w["date"]).alias("dates"), F.transform("weeks", lambda w: w["v"]).alias("y"),
                F.transform("weeks", lambda w: w["filled"]).alias("filled"))

    def f(batches):
        for pdf in _chunks(batches, BACKTEST_SERIES):
            logs = [np.log1p(np.maximum(np.asarray(y, float), 0)) for y in pdf["y"]]
            ends = [known.tolist() for known in pdf["known"]]
            for name in STATISTICAL_MODELS:
                fits = iter(_fitted(name, logs, ends, steps, period))
                rows = []
                for store, family, known, dates, y, filled in pdf.itertuples(index=False):
                    for end, found in zip(known, fits):
                        predicted = _original_scale(found[0])
                        rows += [[store, family, name, h, dates[end - 1], dates[end + h - 1], float(y[end + h - 1]), predicted[h - 1]]
                                 for h in horizons if end + h <= len(y) and not filled[end + h - 1]]
                yield pd.DataFrame(rows, columns=BACKTEST_COLS)

    return _spread(origins, FITS // BACKTEST_SERIES).mapInPandas(f, BACKTEST_SCHEMA)
