"""Sales preparation jobs: ingest, line accounting, daily series, features, folds and the
last-7-mean baseline, for the GLOBAL series, every region, or fine state/sub-category series.

All of them start from the same plan: strict parsing of the raw order lines, one partial
aggregation to (series, day), and per-series windows over daily rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import next_days
from tillcast.operators import timeseries as ts
from tillcast.session import run_folder, work_folder
from tillcast.sources.tables import (
    append_rows, export_csv, read_raw, stored, with_write_time, write_table,
)
from tillcast.sources.upsert import merge_on_keys

BASELINE_VERSION = "baseline_v1"
HORIZON_DAYS = 14
SAMPLE_DAYS = 200


# ---------------------------------------------------------------- building blocks

def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "store_orders")


def region_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals for GLOBAL and every non-NULL region."""
    lines = ts.counted_lines(sales_lines(spark, tables_dir).select("order_date", "sales", "region"))
    return ts.daily_totals(lines, "region", include_global=True)


def global_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = ts.counted_lines(sales_lines(spark, tables_dir).select("order_date", "sales"))
    return ts.daily_totals(lines, None, include_global=True)


def region_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.lag_features(region_daily(spark, tables_dir))


def global_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.lag_features(global_daily(spark, tables_dir))


def baseline_forecast_frame(features: DataFrame, horizon: int = HORIZON_DAYS,
                            window: int = ts.WARMUP_ROWS) -> DataFrame:
    """Mean of the last ``window`` history values, repeated over the next ``horizon`` days."""
    back = Window.partitionBy("series_id").orderBy(F.col("ds").desc())
    per_series = (features.withColumn("_back", F.row_number().over(back))
                  .groupBy("series_id")
                  .agg(F.max("ds").alias("_last"),
                       F.avg(F.when(F.col("_back") <= window, F.col("y"))).alias("yhat")))
    return per_series.select(
        "series_id",
        F.explode(next_days("_last", horizon)).alias("ds"),
        "yhat", F.lit(BASELINE_VERSION).alias("model_version"))


# ---------------------------------------------------------------- jobs

def sales_clean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sales lines were read, kept, or dropped for an unreadable date or amount."""
    checked = ts.sales_line_checks(sales_lines(spark, tables_dir).select("order_date", "sales"))
    date_ok, amount_ok = F.col("ds").isNotNull(), F.col("amount").isNotNull()
    return checked.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(date_ok & amount_ok).alias("lines_kept"),
        F.count_if(~date_ok & amount_ok).alias("bad_date_only"),
        F.count_if(date_ok & ~amount_ok).alias("bad_amount_only"),
        F.count_if(~date_ok & ~amount_ok).alias("bad_both"))


def sales_daily_ingest(spark: SparkSession, tables_dir: str, sample_path: str | None = None,
                       sample_days: int = SAMPLE_DAYS) -> DataFrame:
    """GLOBAL daily sales; also exports the earliest ``sample_days`` days as a CSV sample."""
    daily = stored(global_daily(spark, tables_dir).select("series_id", "ds", "y"))
    sample_path = sample_path or run_folder(spark, "daily_sales_sample")
    export_csv(daily.orderBy("ds").limit(sample_days), sample_path)
    return daily


def daily_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals and line counts for GLOBAL and each region, gaps not filled."""
    return region_daily(spark, tables_dir)


def region_sales_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag, trailing-mean and calendar features for GLOBAL and every region."""
    return region_features(spark, tables_dir)


def backtest_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold of each feature row of every series (rows before the first fold and in an
    incomplete last fold have none)."""
    folds = ts.backtest_folds(region_features(spark, tables_dir))
    return folds.select("series_id", "ds", "row_index", "fold")


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 80% of each series' feature rows 'train', the rest 'valid'."""
    return ts.time_split(region_features(spark, tables_dir)).select("series_id", "ds", "split")


def region_baseline_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline fold errors for GLOBAL and every region at once."""
    return ts.baseline_fold_errors(region_features(spark, tables_dir)).select(
        "series_id", "fold", "window_start", "window_end", "mae", "mape")


def summarize_folds(fold_errors: DataFrame, model_version: str = BASELINE_VERSION) -> DataFrame:
    return (fold_errors.groupBy("series_id")
            .agg(F.avg("mae").alias("avg_mae"), F.avg("mape").alias("avg_mape"),
                 F.count(F.lit(1)).alias("n_windows"))
            .withColumn("model_version", F.lit(model_version)))


def region_backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold MAE and MAPE and the fold count of every series' baseline backtest."""
    return summarize_folds(ts.baseline_fold_errors(region_features(spark, tables_dir)))


def state_category_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline backtest for one series per (state, sub-category) pair."""
    raw = sales_lines(spark, tables_dir).select("order_date", "sales", "state", "sub_category")
    lines = ts.counted_lines(raw)
    pair = F.when(F.col("state").isNotNull() & F.col("sub_category").isNotNull(),
                  F.concat_ws("|", "state", "sub_category"))
    daily = ts.daily_totals(lines, pair, include_global=False)
    return ts.baseline_fold_errors(ts.lag_features(daily)).select(
        "series_id", "fold", "window_start", "window_end", "mae", "mape")


def baseline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day last-7-mean forecast of every series."""
    return baseline_forecast_frame(region_features(spark, tables_dir))


# ---------------------------------------------------------------- feature table upserts

def refresh_features(features: DataFrame, table_path: str | None, snapshot_path: str,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Stamp ``features`` with the run time and merge them into the feature table at
    ``table_path`` (None: an empty table) on (series_id, ds), writing a new snapshot."""
    spark = features.sparkSession
    stamped = with_write_time(features, "updated_at", run_time)
    target = spark.read.parquet(table_path) if table_path else None
    merged = merge_on_keys(target, stamped, ["series_id", "ds"])
    return write_table(merged, snapshot_path)


def sales_feature_refresh(spark: SparkSession, tables_dir: str,
                          table_path: str | None = None,
                          snapshot_path: str | None = None) -> DataFrame:
    """Rebuild GLOBAL features from the sales file and upsert them into the feature table."""
    snapshot_path = snapshot_path or run_folder(spark, "features")
    return refresh_features(global_features(spark, tables_dir), table_path, snapshot_path)


FEATURE_COLUMNS = ["series_id", "ds", "y", "lag_1", "lag_7", "roll7_mean", "roll28_mean",
                   "dow", "is_weekend"]


def _differs(a: str, b: str) -> F.Column:
    x, y = F.col(a), F.col(b)
    both = x.isNotNull() & y.isNotNull()
    rel = F.abs(x - y) > F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y))
    return (x.isNull() != y.isNull()) | (both & rel)


def feature_upsert_late_lines(spark: SparkSession, tables_dir: str,
                              cutoff: str = "2022-07-01 00:00:00") -> DataFrame:
    """Features built from lines landed before ``cutoff``, then a rebuild over all lines merged
    into them; each key is marked 'inserted', 'updated' or 'same'."""
    raw = sales_lines(spark, tables_dir).select("order_date", "sales", "region", "ingested_at")
    early = raw.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))

    def build(lines: DataFrame) -> DataFrame:
        return ts.lag_features(ts.daily_totals(ts.counted_lines(lines), "region")).select(
            *FEATURE_COLUMNS)

    folder = run_folder(spark, "feature_upsert")
    first = write_table(build(early), f"{folder}/run1")
    second = build(raw)
    merged = write_table(merge_on_keys(first, second, ["series_id", "ds"]), f"{folder}/run2")
    before = first.select("series_id", "ds", *[F.col(c).alias(f"_old_{c}")
                                               for c in FEATURE_COLUMNS[2:]])
    joined = merged.join(before, ["series_id", "ds"], "left")
    changed = F.lit(False)
    for c in ["y", "lag_1", "lag_7", "roll7_mean", "roll28_mean", "dow"]:
        changed = changed | _differs(c, f"_old_{c}")
    changed = changed | (F.col("is_weekend") != F.col("_old_is_weekend"))
    change = (F.when(F.col("_old_dow").isNull(), "inserted")
              .when(changed, "updated").otherwise("same"))
    return joined.select(*FEATURE_COLUMNS, change.alias("change"))


# ---------------------------------------------------------------- baseline backtest run

def _log_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Runs on different extracts keep separate logs, so that none is monitored by another's forecasts."""
    return work_folder(spark, "logs", hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16], name)


def metric_log_path(spark: SparkSession, tables_dir: str) -> str:
    return _log_path(spark, tables_dir, "metric_log")


def forecast_log_path(spark: SparkSession, tables_dir: str) -> str:
    return _log_path(spark, tables_dir, "forecast_log")


def baseline_backtest_run(spark: SparkSession, tables_dir: str,
                          metric_log: str | None = None, run_id: str | None = None,
                          run_time: dt.datetime | None = None,
                          features: DataFrame | None = None) -> DataFrame:
    """Backtest the GLOBAL baseline, append its fold rows to the metric log, and save the run
    summary and the baseline description beside the run."""
    run_id = run_id or str(uuid.uuid4())
    folds = ts.baseline_fold_errors(features or global_features(spark, tables_dir))
    rows = with_write_time(folds.select(
        F.lit(run_id).alias("run_id"), "series_id", "window_start", "window_end", "mae", "mape",
        F.lit(BASELINE_VERSION).alias("model_version")), "created_at", run_time)
    folder = run_folder(spark, "baseline_backtest")
    rows = write_table(rows, f"{folder}/folds")
    append_rows(rows, metric_log or metric_log_path(spark, tables_dir))
    summary = rows.groupBy("run_id", "model_version").agg(
        F.avg("mae").alias("avg_mae"), F.avg("mape").alias("avg_mape"),
        F.count(F.lit(1)).alias("n_windows"))
    summary.write.mode("errorifexists").json(f"{folder}/summary")
    description = {"model_version": BASELINE_VERSION, "method": "mean of last observed values",
                   "window": ts.WARMUP_ROWS, "horizon_days": HORIZON_DAYS}
    spark.createDataFrame([(json.dumps(description),)], "value string").write.text(
        f"{folder}/{BASELINE_VERSION}")
    return rows
