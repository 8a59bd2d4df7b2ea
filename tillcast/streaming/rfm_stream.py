"""Streaming RFM: per-customer recency, frequency and monetary value from invoice lines that
arrive in any time order.

State is kept per (customer, invoice): latest line time, value and line count. Distinct
invoices per customer are then the customer's keys in that state, so no per-customer set has to
be held in one place (a wholesale customer with a tenth of all lines is spread over the state
partitions by invoice). The RFM table is an aggregate over the current state rows, with the
reference time taken from their overall latest purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.plans.customers import counted_retail_lines, rfm_frame
from tillcast.sources.schemas import RETAIL_LINES
from tillcast.streaming.changelog import current_rows, write_batch

KEYS = ["customer_id", "invoice"]


def retail_line_stream(spark: SparkSession, source_dir: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(RETAIL_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_rfm(lines: DataFrame, state_root: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    counted = counted_retail_lines(lines.select("invoice", "quantity", "invoice_date", "price",
                                                "customer_id"))
    per_invoice = counted.groupBy(*KEYS).agg(
        F.max("invoice_date").alias("last"), F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("n_lines"))

    def publish(changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, state_root, batch_id)

    writer = (per_invoice.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rfm_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The RFM table of everything streamed so far."""
    per_invoice = current_rows(spark, state_root, KEYS)
    as_lines = per_invoice.select("customer_id", "invoice", F.col("last").alias("invoice_date"),
                                  "value")
    return rfm_frame(as_lines)
