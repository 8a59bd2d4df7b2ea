"""The forecasting store: a database of features, forecasts and monitoring metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.sales import region_features
from tillcast.session import run_folder
from tillcast.sources.schemas import FORECAST_LOG, METRIC_LOG, SALES_FEATURES
from tillcast.sources.tables import read_raw, series_rows, write_table

STORE_TABLES = {"features": SALES_FEATURES, "forecasts": FORECAST_LOG, "metrics_monitoring": METRIC_LOG}


def create_store(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database and its tables under ``folder`` where they are absent. Tables that exist keep
    their rows, also those that an earlier session wrote to ``folder``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for name, schema in STORE_TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}) "
                  f"USING parquet LOCATION '{folder}/{name}'")


def add_rows(rows: DataFrame, table: str, write_time: str = "created_at") -> None:
    """Append ``rows`` to a table of the store; those without a write time get the current time."""
    now = F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    written = F.coalesce(write_time, now) if write_time in rows.columns else now
    columns = rows.sparkSession.table(table).columns
    rows.withColumn(write_time, written).select(*columns).write.insertInto(table)


def store_contents(spark: SparkSession, database: str) -> DataFrame:
    """Rows, models and days of every series in each table of the store."""
    days = {"features": ("ds", "ds"), "forecasts": ("ds", "ds"), "metrics_monitoring": ("window_start", "window_end")}
    parts = []
    for name, (first, last) in days.items():
        models = F.lit(None).cast("bigint") if name == "features" else F.count_distinct("model_version")
        parts.append(spark.table(f"`{database}`.{name}").groupBy("series_id").agg(
            F.count("*").alias("n_rows"), models.alias("n_models"),
            F.min(first).alias("first_day"), F.max(last).alias("last_day"))
            .select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def forecast_store_load(spark: SparkSession, tables_dir: str, database: str | None = None,
                        folder: str | None = None, series_id: str = "GLOBAL",
                        model_version: str = "xgb_v1") -> DataFrame:
    """Set up the store (a new one unless named), load the sales features and both logs, write the forecasts
    of one series and model in date order beside it, and list what the store holds."""
    run = run_folder(spark, "forecast_store")
    database = database or run.rsplit("/", 1)[1].replace("-", "_")
    create_store(spark, database, folder or f"{run}/store")
    add_rows(region_features(spark, tables_dir), f"`{database}`.features", "updated_at")
    add_rows(read_raw(spark, tables_dir, "forecast_log"), f"`{database}`.forecasts")
    add_rows(read_raw(spark, tables_dir, "metric_log"), f"`{database}`.metrics_monitoring")
    write_table(series_rows(spark.table(f"`{database}`.forecasts"), series_id, model_version), f"{run}/series")
    return store_contents(spark, database)
