"""Retraining the daily sales model when more sales lines have landed, and comparing its versions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.scoring import absolute_error
from tillcast.operators import timeseries as ts
from tillcast.plans.forecasting import (
    FORECAST_MODEL_PARAMS, MODEL_VERSION, TRAIN_FRACTION, fit_regressor, model_metadata, model_predictor,
)
from tillcast.plans.sales import sales_lines
from tillcast.sources.artifacts import model_folder, model_of_version, save_model
from tillcast.sources.tables import stored

REPORT = ("version int, trained_through date, train_rows bigint, valid_rows bigint, is_current boolean, "
          "n_compared bigint, mae double")


def retrain(spark: SparkSession, features: list[DataFrame], folder: str) -> DataFrame:
    """Fit one model on the first 80% of each of ``features``, the oldest first, and save them in this
    order, so that the last is the one that forecasting loads. All are then measured on the newest
    features' days that none of them trained on.

    Boosting is many small steps, so the models are fitted side by side."""
    splits = [stored(ts.time_split(f, TRAIN_FRACTION)) for f in features]
    counts = [s.agg(F.max(F.when(F.col("split") == "train", F.col("ds"))).alias("trained_through"),
                    F.count_if(F.col("split") == "train").alias("train_rows"),
                    F.count_if(F.col("split") == "valid").alias("valid_rows")) for s in splits]
    known = [(k, split, count, count.first()) for k, (split, count) in enumerate(zip(splits, counts), start=1)]
    known = [x for x in known if x[3].train_rows]
    if not known:
        return spark.createDataFrame([], REPORT)
    fit = inheritable_thread_target(spark)(lambda s: fit_regressor(s.where(F.col("split") == "train").drop("split")))
    with ThreadPoolExecutor(len(known)) as side_by_side:
        models = list(side_by_side.map(fit, [x[1] for x in known]))
    saved = [save_model(spark, model, folder, model_metadata(count, MODEL_VERSION, FORECAST_MODEL_PARAMS))
             for model, (_, _, count, _) in zip(models, known)]
    unseen = splits[-1].drop("split").where(F.col("ds") > max(x[3].trained_through for x in known))
    rows = []
    for version, (k, _, _, c) in zip(saved, known):
        error = model_predictor(model_of_version(version))(unseen).agg(
            F.count("*"), F.avg(absolute_error("y", "prediction"))).first()
        rows.append((k, c.trained_through, c.train_rows, c.valid_rows, version == saved[-1], *error))
    return spark.createDataFrame(rows, REPORT)


def forecast_model_retrain(spark: SparkSession, tables_dir: str,
                           landed_before: str = "2022-07-01 00:00:00") -> DataFrame:
    """The sales model as of ``landed_before``, then retrained on all lines; one row per version."""
    raw = sales_lines(spark, tables_dir).select("order_date", "sales", "ingested_at")
    early = raw.where(F.col("ingested_at") < F.lit(landed_before).cast("timestamp_ntz"))
    features = [ts.lag_features(ts.daily_totals(ts.counted_lines(lines), None)) for lines in (early, raw)]
    return retrain(spark, features, model_folder(spark, tables_dir, MODEL_VERSION))
