"""Expected revenue of active subscribers, from how long others with their contract stayed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.tables import read_raw

MONTHS_AHEAD = 12


def chances_to_stay(subscribers: DataFrame, months: int = MONTHS_AHEAD) -> DataFrame:
    """Per contract and tenure of active subscribers: ``p_stay``, the chance to stay ``months`` more, and
    ``paid_months``, how many of them are likely paid.

    A month's loss is the share of those who reached it that left in it. Months longer than anyone has
    stayed take the contract's mean monthly loss. Subscribers are first counted per contract and tenure,
    so everything after that is a small table."""
    ages = subscribers.groupBy("contract", "tenure").agg(
        F.count("*").alias("n"), F.count_if(F.col("churn") == "Yes").alias("n_left"))
    contract = Window.partitionBy("contract")
    losses = ages.select(
        "contract", "tenure", (F.col("n") > F.col("n_left")).alias("has_active"),
        (F.col("n_left") / F.sum("n").over(contract.orderBy(F.desc("tenure")))).alias("loss"),
        F.max("tenure").over(contract).alias("longest"),
        (F.sum("n_left").over(contract) / F.sum(F.col("n") * (F.col("tenure") + 1)).over(contract)).alias("mean_loss"))
    ahead = losses.where("has_active").select(
        "contract", "tenure", "longest", "mean_loss",
        F.explode(F.sequence(F.col("tenure") + 1, F.col("tenure") + months)).alias("month"))
    known = losses.select("contract", F.col("tenure").alias("month"), "loss")
    loss = F.when(F.col("month") > F.col("longest"), F.col("mean_loss")).otherwise(F.coalesce("loss", F.lit(0.0)))
    stay = F.product(1 - loss).over(Window.partitionBy("contract", "tenure").orderBy("month"))
    return (ahead.join(known, ["contract", "month"], "left").withColumn("stay", stay)
            .groupBy("contract", "tenure").agg(F.min("stay").alias("p_stay"), F.sum("stay").alias("paid_months")))


def subscriber_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each active subscriber will likely pay in the next 12 months."""
    subscribers = read_raw(spark, tables_dir, "subscribers").select(
        "customer_code", "contract", "tenure", "monthly_charges", "churn").where(F.col("churn").isin("Yes", "No"))
    return subscribers.where("churn = 'No'").join(chances_to_stay(subscribers), ["contract", "tenure"]).select(
        "customer_code", "contract", "tenure", "monthly_charges", "p_stay",
        (F.col("monthly_charges") * F.col("paid_months")).alias("expected_revenue"))
