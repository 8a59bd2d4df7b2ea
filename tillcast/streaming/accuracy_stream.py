"""Streaming forecast accuracy: appended forecast rows are paired with the (static) daily
actuals and accumulated per (series, model) as counts and error sums; MAE and MAPE are read
off the current sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.scoring import absolute_error, percentage_error
from tillcast.sources.schemas import FORECAST_LOG
from tillcast.streaming.changelog import current_rows, write_batch

KEYS = ["series_id", "model_version"]


def forecast_stream(spark: SparkSession, source_dir: str,
                    files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(FORECAST_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_accuracy(forecasts: DataFrame, actuals: DataFrame, table_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """``actuals`` is a batch DataFrame of (series_id, ds, y); it is joined to every batch."""
    pairs = forecasts.join(actuals.select("series_id", "ds", "y"), ["series_id", "ds"], "inner")
    sums = pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sum(absolute_error("y", "yhat")).alias("sum_abs_error"),
        F.sum(percentage_error("y", "yhat")).alias("sum_pct_error"))

    def publish(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, table_root, batch_id)

    writer = (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def accuracy_table(spark: SparkSession, table_root: str) -> DataFrame:
    sums = current_rows(spark, table_root, KEYS)
    return sums.select(*KEYS, "n_pairs",
                       (F.col("sum_abs_error") / F.col("n_pairs")).alias("mae"),
                       (F.col("sum_pct_error") / F.col("n_pairs") * 100).alias("mape"))
