"""Customer retention by first-purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.plans.customers import counted_retail_lines
from tillcast.sources.tables import read_raw, stored


def cohort_frame(lines: DataFrame) -> DataFrame:
    """How many customers of each cohort buy in every month from their first to the last of all
    ``lines``, and what they spend; months without purchases are rows of zeros.

    Lines are reduced to one row per customer and month first, so a customer with most of the lines
    is a few rows before any window sees them."""
    month = F.trunc("invoice_date", "month").alias("month")
    monthly = lines.groupBy("customer_id", month).agg(F.sum("value").alias("value"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = stored(monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active"), F.sum("value").alias("value")))
    last = cells.select(F.max("month")).scalar()
    sizes = cells.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    grid = sizes.select("*", F.posexplode(F.sequence("cohort_month", last, F.expr("interval 1 month")))
                        .alias("months_since", "month"))
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_since", "cohort_size",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
        F.coalesce("value", F.lit(0.0)).alias("revenue"))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention and revenue of every cohort of retail customers."""
    raw = read_raw(spark, tables_dir, "retail_lines").select(
        "invoice", "quantity", "invoice_date", "price", "customer_id")
    return cohort_frame(counted_retail_lines(raw))
