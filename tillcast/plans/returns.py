"""Customer value net of returned goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.parsing import stripped
from tillcast.sources.tables import read_raw

ITEM = ["customer_id", "product"]


def stock_changes(lines: DataFrame) -> DataFrame:
    """Units bought (``returned`` false) or returned per customer, product, time and price.

    Summing them first keeps a customer with a third of all lines small: what is left grows with the
    different times and prices of an item, not with its lines. Returns have no price of their own."""
    bought = (F.col("quantity") > 0) & F.coalesce(~F.col("invoice").startswith("C"), F.lit(True))
    returned = (F.col("quantity") < 0) & F.lower("invoice").startswith("c")
    counted = lines.where(F.col("customer_id").isNotNull() & (bought | returned))
    return counted.groupBy(
        "customer_id", F.lower(stripped("stock_code")).alias("product"),
        F.trunc("invoice_date", "month").alias("month"), "invoice_date",
        (F.col("quantity") < 0).alias("returned"),
        F.when(F.col("quantity") > 0, F.col("price")).alias("price")).agg(
        F.abs(F.sum("quantity")).alias("units"))


def units_taken_back(changes: DataFrame) -> DataFrame:
    """``changes`` with ``taken``, how many units of each purchase later returns take back.

    Returns take the latest purchase first, so an item's units form a stack: purchases add to its height
    and returns lower it, though not below zero. A purchase keeps the units that lie below the least
    height reached after it. Heights are running sums and minima, computed within each month and carried
    over between months, so no task needs the whole history of an item."""
    in_month = Window.partitionBy(*ITEM, "month")
    order = ["invoice_date", "returned", "price"]
    so_far = in_month.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = in_month.orderBy(*[F.desc(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    steps = (changes
             .withColumn("net", F.sum(F.when(F.col("returned"), -F.col("units")).otherwise(F.col("units"))).over(so_far))
             .withColumn("low", F.min("net").over(so_far)))

    earlier = Window.partitionBy(*ITEM).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*ITEM).orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (steps.groupBy(*ITEM, "month")
              .agg(F.max_by("net", F.struct("invoice_date", "returned", "price")).alias("total"),
                   F.min("low").alias("month_low"))
              .withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .withColumn("month_low", F.col("start") + F.col("month_low"))
              # The running sum counts returns without a purchase too; its lowest point so far says how many.
              .withColumn("missing", F.least(F.lit(0), F.min("month_low").over(earlier)))
              .withColumn("least_height", F.greatest(F.lit(0), F.col("month_low") - F.col("missing")))
              .withColumn("least_later", F.min("least_height").over(later)))

    height = F.col("start") + F.col("net") - F.least("missing", F.col("start") + F.col("low"))
    heights = (steps.join(months.select(*ITEM, "month", "start", "missing", "least_later"), [*ITEM, "month"])
               .withColumn("height", height)
               .withColumn("least_after", F.least(F.min("height").over(from_here), "least_later")))
    kept = F.greatest(F.lit(0), F.col("least_after") - F.col("height") + F.col("units"))
    return heights.select(*changes.columns, F.when(~F.col("returned"), F.col("units") - kept)
                          .otherwise(0).alias("taken"))


def net_customer_value(lines: DataFrame) -> DataFrame:
    """What each customer bought, what of it went back at its purchase price, and the difference."""
    units, price = F.col("units"), F.coalesce("price", F.lit(0.0))
    totals = units_taken_back(stock_changes(lines)).groupBy("customer_id").agg(
        F.sum(F.when(F.col("returned"), 0.0).otherwise(units * price)).alias("gross_value"),
        F.sum("taken").alias("returned_units"),
        F.sum(F.col("taken") * price).alias("returned_value"),
        F.sum(F.when(F.col("returned"), units).otherwise(0)).alias("on_returns"))
    return totals.select("customer_id", "gross_value", "returned_units", "returned_value",
                         (F.col("on_returns") - F.col("returned_units")).alias("unmatched_units"),
                         (F.col("gross_value") - F.col("returned_value")).alias("net_value"))


def retail_returns_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every retail customer after matching returns to the purchases they take back."""
    return net_customer_value(read_raw(spark, tables_dir, "retail_lines").select(
        "invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id"))
