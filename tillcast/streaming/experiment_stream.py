"""Streaming experiment cleaning: rows are coerced as they arrive and appended to the cleaned
table. The file sink commits each batch once, so a restart neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.plans.customers import clean_experiment_frame
from tillcast.sources.schemas import UPLIFT_TRIALS


def trial_stream(spark: SparkSession, source_dir: str,
                 files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(UPLIFT_TRIALS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_experiment_ingest(trials: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    writer = (clean_experiment_frame(trials).writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
