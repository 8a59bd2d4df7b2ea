"""Declared schemas of the raw inputs and the tables the jobs write.

The declared types keep a job from depending on type inference, and make a retyped column fail when
the input is read rather than deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
TS, DT, B = TimestampNTZType(), DateType(), BooleanType()

STORE_ORDERS = _schema(
    ("row_id", L), ("order_id", S), ("order_date", S), ("ship_date", S), ("ship_mode", S),
    ("customer_code", S), ("segment", S), ("country", S), ("city", S), ("state", S),
    ("postal_code", S), ("region", S), ("product_code", S), ("category", S),
    ("sub_category", S), ("product_name", S), ("sales", S), ("quantity", L),
    ("discount", D), ("profit", D), ("ingested_at", TS))

RETAIL_LINES = _schema(
    ("invoice", S), ("stock_code", S), ("description", S), ("quantity", L),
    ("invoice_date", TS), ("price", D), ("customer_id", L), ("country", S))

SUBSCRIBERS = _schema(
    ("customer_code", S), ("gender", S), ("senior_citizen", I), ("partner", S),
    ("dependents", S), ("tenure", L), ("phone_service", S), ("multiple_lines", S),
    ("internet_service", S), ("online_security", S), ("online_backup", S),
    ("device_protection", S), ("tech_support", S), ("streaming_tv", S),
    ("streaming_movies", S), ("contract", S), ("paperless_billing", S),
    ("payment_method", S), ("monthly_charges", D), ("total_charges", S), ("churn", S))

UPLIFT_TRIALS = _schema(
    ("trial_id", L), *[(f"f{i}", D) for i in range(10)], ("f10", S), ("f11", S),
    ("treatment", I), ("conversion", I), ("visit", I), ("exposure", I))

FORECAST_LOG = _schema(
    ("series_id", S), ("ds", DT), ("yhat", D), ("model_version", S), ("created_at", TS))

METRIC_LOG = _schema(
    ("run_id", S), ("series_id", S), ("window_start", DT), ("window_end", DT), ("mae", D),
    ("mape", D), ("model_version", S), ("created_at", TS))

SCORE_SHEET = _schema(("user_id", L), ("p_churn", D), ("clv", D), ("uplift", D))

# Raw inputs by table name.
RAW_TABLES: dict[str, StructType] = {
    "store_orders": STORE_ORDERS,
    "retail_lines": RETAIL_LINES,
    "subscribers": SUBSCRIBERS,
    "uplift_trials": UPLIFT_TRIALS,
    "forecast_log": FORECAST_LOG,
    "metric_log": METRIC_LOG,
    "score_sheet": SCORE_SHEET,
}

DAILY_SALES = _schema(("series_id", S), ("ds", DT), ("y", D))

SALES_FEATURES = _schema(
    ("series_id", S), ("ds", DT), ("y", D), ("lag_1", D), ("lag_7", D), ("roll7_mean", D),
    ("roll28_mean", D), ("dow", I), ("is_weekend", B), ("updated_at", TS))

MODEL_METADATA = _schema(
    ("model_version", S), ("features", ArrayType(S)), ("params", MapType(S, S)),
    ("train_rows", L), ("valid_rows", L))
