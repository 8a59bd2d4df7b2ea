"""What customers will spend next, learnt from what they spent after an earlier point in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.clv import RFM_FEATURES, fit_value_forest
from tillcast.plans.customers import counted_retail_lines
from tillcast.session import run_folder
from tillcast.sources.artifacts import model_folder, save_model
from tillcast.sources.tables import read_raw, stored, write_table


def customers_at(lines: DataFrame, at: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a line before ``at``, from such
    lines only."""
    moment = F.lit(at).cast("timestamp_ntz")
    return lines.where(F.col("invoice_date") < moment).groupBy("customer_id").agg(
        F.timestamp_diff("DAY", F.max("invoice_date"), moment).alias("recency"),
        F.count_distinct("invoice").alias("frequency"), F.sum("value").alias("monetary"))


def training_rows(lines: DataFrame, cut: dt.datetime) -> DataFrame:
    """Customers as they were at ``cut``, labelled with the logarithm of what they spent from then on."""
    later = lines.where(F.col("invoice_date") >= F.lit(cut).cast("timestamp_ntz")).groupBy("customer_id").agg(
        F.sum("value").alias("_later"))
    return customers_at(lines, cut).join(later, "customer_id", "left").withColumn(
        "label", F.log1p(F.greatest(F.coalesce("_later", F.lit(0.0)), F.lit(0.0)))).drop("_later")


def future_value_forecast(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """The spend of every customer in the next ``days``, by a forest trained on the latest ``days``. The
    model is saved with its error on held-out customers, and the forecasts are stored as a table."""
    raw = read_raw(spark, tables_dir, "retail_lines").select(
        "invoice", "quantity", "invoice_date", "price", "customer_id")
    lines = counted_retail_lines(raw)
    last = lines.agg(F.max("invoice_date")).first()[0]
    now = (last or dt.datetime(1970, 1, 1)) + dt.timedelta(days=1)
    train = stored(training_rows(lines, now - dt.timedelta(days=days)))
    customers = customers_at(lines, now)
    if train.limit(1).count():
        model, report = fit_value_forest(train)
        save_model(spark, model, model_folder(spark, tables_dir, "future_value"), report)
        customers = model.transform(customers).withColumn("future_spend", F.expm1("prediction"))
    else:
        customers = customers.withColumn("future_spend", F.lit(None).cast("double"))
    return write_table(customers.select("customer_id", *RFM_FEATURES, "future_spend"),
                       f"{run_folder(spark, 'future_value')}/forecasts")
