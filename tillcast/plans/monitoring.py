"""How far forecasts can be trusted: error ranges of the newest forecasts, and drift of the features
that the sales model reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.operators import timeseries as ts
from tillcast.operators.ordering import running_totals
from tillcast.plans.sales import region_features
from tillcast.sources.tables import read_raw, stored

RANGE = (0.1, 0.9)
SERIES = ["series_id", "model_version"]


def error_ranges(errors: DataFrame, keys: list[str], error: str, low: float, high: float) -> DataFrame:
    """``n_errors`` and two linearly interpolated quantiles, ``low`` and ``high``, per ``keys``. Places
    come from the distributed order, so the errors of a large group are never in one task."""
    placed = running_totals(errors, [error], partition_by=keys, position="_place", group_rows="_n")

    def quantile(share: float) -> Column:
        at = (F.col("_n") - 1) * share
        value = lambda place: F.max(F.when(F.col("_place") - 1 == place, F.col(error)))
        below = value(F.floor(at))
        return below + F.coalesce((value(F.floor(at) + 1) - below) * F.max(at - F.floor(at)), F.lit(0.0))

    return placed.groupBy(*keys).agg(F.count("*").alias("n_errors"), quantile(low).alias("_low"),
                                     quantile(high).alias("_high"))


def interval_frame(log: DataFrame, actuals: DataFrame) -> DataFrame:
    """The newest forecasts of each series and model in ``log``, each with the range that earlier ones of
    the same lead suggest. ``actuals`` holds ``series_id, ds, y``."""
    # A retried write logs the same forecast again; it counts once.
    once = stored(log.groupBy(*SERIES, "ds", "created_at").agg(F.max("yhat").alias("yhat"))
                  .withColumn("lead", F.date_diff("ds", F.to_date("created_at"))))
    last = once.groupBy(*SERIES).agg(F.max("created_at").alias("_last"))
    marked = once.join(last, SERIES)
    newest = marked.where("created_at = _last").select(*SERIES, "ds", "lead", "yhat")
    errors = (marked.where("created_at < _last").join(actuals, ["series_id", "ds"])
              .select(*SERIES, "lead", (F.col("y") - F.col("yhat")).alias("error")))
    return newest.join(error_ranges(errors, [*SERIES, "lead"], "error", *RANGE), [*SERIES, "lead"], "left").select(
        *SERIES, "ds", "lead", "yhat", F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
        (F.col("yhat") + F.col("_low")).alias("low"), (F.col("yhat") + F.col("_high")).alias("high"))


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An 80% range for the newest logged forecasts of every series and model."""
    return interval_frame(read_raw(spark, tables_dir, "forecast_log"),
                          region_features(spark, tables_dir).select("series_id", "ds", "y"))


def distribution_shift(values: DataFrame, keys: list[str]) -> DataFrame:
    """How far the recent rows of ``values`` (``value, recent`` and ``keys``) lie from the others: counts,
    means, and the greatest distance between both cumulative distributions.

    Running counts go over distinct values. Groups without earlier or without recent rows have none."""
    counts = values.groupBy(*keys, "value").agg(
        F.count_if(~F.col("recent")).alias("_train"), F.count_if("recent").alias("_recent"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.sum(c).over(upto) / F.nullif(F.sum(c).over(group), F.lit(0))
    mean = lambda c: F.sum(F.col("value") * F.col(c)) / F.nullif(F.sum(c), F.lit(0))
    apart = counts.withColumn("_apart", F.abs(share("_train") - share("_recent")))
    return apart.groupBy(*keys).agg(
        F.sum("_train").alias("n_train"), F.sum("_recent").alias("n_recent"),
        mean("_train").alias("mean_train"), mean("_recent").alias("mean_recent"),
        F.max("_apart").alias("distance")).where("n_train > 0 and n_recent > 0")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every model feature of every series, from the days it trained on to the days since."""
    split = ts.time_split(region_features(spark, tables_dir))
    values = split.select("series_id", (F.col("split") == "valid").alias("recent"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in ts.FEATURES]))
        .alias("f")).select("series_id", "recent", "f.*")
    return distribution_shift(values, ["series_id", "feature"])
