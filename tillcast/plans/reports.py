"""Reports over the forecast and metric logs, and the sales report timeline.

The logs are append-only: reruns repeat rows, and repeated rows count unless a report says it
keeps only the newest one. Joins of forecasts to actuals use the daily feature rows, whose size
is bounded by series x calendar days; the adaptive planner broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.scoring import absolute_error, percentage_error
from tillcast.operators.timeseries import GLOBAL
from tillcast.plans.sales import global_features, region_features
from tillcast.sources.tables import read_raw, stored

MODELS = ("baseline_v1", "xgb_v1")
MONITOR_VERSION = "monitor_v1"
LATEST_ROWS = 50
TABLE_ROWS = 20
HISTORY_DAYS = 180
HORIZON_DAYS = 14


def accuracy(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """n_pairs, mae and mape (percent) of forecast/actual pairs per ``keys``."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(absolute_error("y", "yhat")).alias("mae"),
        (F.avg(percentage_error("y", "yhat")) * 100).alias("mape"))


def forecast_pairs(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Every logged forecast that meets an actual day of its series (repeats kept)."""
    return forecasts.join(actuals.select("series_id", "ds", "y"), ["series_id", "ds"], "inner")


def model_comparison(spark: SparkSession, tables_dir: str, series_id: str = GLOBAL) -> DataFrame:
    """Mean logged backtest MAE and MAPE per model for one series, monitoring rows excluded."""
    log = read_raw(spark, tables_dir, "metric_log")
    return (log.where((F.col("series_id") == series_id) & F.col("model_version").isin(*MODELS))
            .groupBy("model_version").agg(F.avg("mae").alias("mae"), F.avg("mape").alias("mape"))
            .orderBy("model_version"))


def _newest_first() -> list:
    # Newest first; the remaining columns only order rows that are otherwise tied.
    return [F.col("created_at").desc(), F.col("window_start").desc(), F.col("run_id").asc(),
            F.col("series_id").asc(), F.col("model_version").asc(), F.col("window_end").desc(),
            F.col("mae").asc(), F.col("mape").asc()]


def latest_metrics(spark: SparkSession, tables_dir: str, series_id: str = GLOBAL,
                   n: int = LATEST_ROWS) -> DataFrame:
    """The ``n`` newest metric rows of one series and the ``n`` newest monitoring rows."""
    log = read_raw(spark, tables_dir, "metric_log")
    cols = ["run_id", "series_id", "window_start", "window_end", "mae", "mape", "model_version",
            "created_at"]

    def newest(scope: str, cond) -> DataFrame:
        top = log.where(cond).orderBy(*_newest_first()).limit(n)
        # At most n rows: numbering them in one task is bounded.
        return top.select(F.lit(scope).alias("scope"),
                          F.row_number().over(Window.orderBy(*_newest_first()))
                          .cast("int").alias("position"), *cols)

    return newest("series", F.col("series_id") == series_id).unionByName(
        newest("monitor", F.col("model_version") == MONITOR_VERSION))


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold MAE and MAPE and window count of each logged run and model version."""
    log = read_raw(spark, tables_dir, "metric_log")
    return log.groupBy("run_id", "model_version").agg(
        F.avg("mae").alias("avg_mae"), F.avg("mape").alias("avg_mape"),
        F.count(F.lit(1)).alias("n_windows"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every logged forecast that meets an actual, per series and model."""
    forecasts = read_raw(spark, tables_dir, "forecast_log")
    pairs = forecast_pairs(forecasts, region_features(spark, tables_dir))
    return accuracy(pairs, ["series_id", "model_version"])


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Newest row per (series, day, model); among equal write times the largest yhat."""
    newest = forecasts.groupBy("series_id", "ds", "model_version").agg(
        F.max(F.struct("created_at", "yhat")).alias("_m"))
    return newest.select("series_id", "ds", "model_version", F.col("_m.yhat").alias("yhat"),
                         F.col("_m.created_at").alias("created_at"))


def latest_forecast_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_forecasts(read_raw(spark, tables_dir, "forecast_log"))


def _horizon_forecasts(spark: SparkSession, tables_dir: str, series_id: str,
                       horizon: int) -> tuple[DataFrame, DataFrame]:
    """Actual feature rows of the series and its logged forecasts side by side by model, for
    days ``last + 1`` to ``last + horizon`` (``last`` = the latest actual day)."""
    actuals = stored(global_features(spark, tables_dir) if series_id == GLOBAL else
                     region_features(spark, tables_dir).where(F.col("series_id") == series_id))
    actuals = actuals.withColumn("_last", F.max("ds").over(Window.partitionBy("series_id")))
    last = actuals.groupBy("series_id").agg(F.max("ds").alias("_last"))
    log = read_raw(spark, tables_dir, "forecast_log").where(F.col("series_id") == series_id)
    window = (log.join(last, "series_id", "inner")
              .where(F.col("ds").between(F.date_add("_last", 1), F.date_add("_last", horizon))))
    per_model = [window.where(F.col("model_version") == m)
                 .select("ds", F.col("yhat").alias(f"yhat_{m}")) for m in MODELS]
    wide = per_model[0].join(per_model[1], "ds", "full")
    return actuals, wide


def latest_forecast_table(spark: SparkSession, tables_dir: str, series_id: str = GLOBAL,
                          horizon: int = HORIZON_DAYS, n: int = TABLE_ROWS) -> DataFrame:
    """The last ``n`` rows by date of both models' forecasts side by side."""
    _, wide = _horizon_forecasts(spark, tables_dir, series_id, horizon)
    cols = ["ds"] + [f"yhat_{m}" for m in MODELS]
    last_rows = wide.orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(n)
    return last_rows.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def sales_report(spark: SparkSession, tables_dir: str, series_id: str = GLOBAL,
                 history_days: int = HISTORY_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Recent actuals joined with both models' logged forecasts after the last actual."""
    actuals, wide = _horizon_forecasts(spark, tables_dir, series_id, horizon)
    recent = actuals.where(F.col("ds") >= F.date_sub("_last", history_days)).select(
        "ds", F.col("y").alias("actual"))
    timeline = recent.join(wide, "ds", "full")
    return timeline.select("ds", "actual", *[f"yhat_{m}" for m in MODELS]).orderBy("ds")


def latest_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per series and model counting only the newest logged forecast of each day, so
    reruns and retried appends of the same forecast do not weigh twice."""
    newest = latest_forecasts(read_raw(spark, tables_dir, "forecast_log"))
    pairs = forecast_pairs(newest, region_features(spark, tables_dir))
    return accuracy(pairs, ["series_id", "model_version"])
