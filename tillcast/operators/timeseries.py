"""Daily sales series, lag features, expanding-origin folds and time splits.

Series are long tables keyed by ``(series_id, ds)``; every operator works on all series at once.
Raw lines are first reduced to one row per (series key, day) with map-side partial aggregation,
so a hot series (GLOBAL holds every line) never reaches one task as raw lines, and GLOBAL and the
per-key series share one scan through grouping sets. The windowed
steps then run on daily rows, whose count per series is bounded by the calendar span, not by the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import day_of_week
from tillcast.functions.parsing import (
    DAY_FIRST_FORMAT, DAY_FIRST_PATTERN, decimal_number, strict_date, stripped,
)
from tillcast.functions.scoring import absolute_error, percentage_error

GLOBAL = "GLOBAL"
WARMUP_ROWS = 7
FOLD_ROWS = 14
FEATURES = ["lag_1", "lag_7", "roll7_mean", "roll28_mean", "dow", "is_weekend"]


def sales_line_checks(raw: DataFrame, date_col: str = "order_date", amount_col: str = "sales",
                      date_format: str = DAY_FIRST_FORMAT,
                      date_pattern: str = DAY_FIRST_PATTERN) -> DataFrame:
    """Add ``ds`` (the parsed order day or NULL) and ``amount`` (the parsed sales or NULL).
    Each text is stripped once and the stripped value feeds both its check and its parse."""
    texts = raw.withColumn("_date_text", stripped(date_col)).withColumn(
        "_amount_text", stripped(amount_col))
    return (texts.withColumn("ds", strict_date("_date_text", date_format, date_pattern, True))
            .withColumn("amount", decimal_number("_amount_text", True))
            .drop("_date_text", "_amount_text"))


def counted_lines(raw: DataFrame, **kwargs) -> DataFrame:
    """Lines with a readable order day and amount; repeated lines all count."""
    checked = sales_line_checks(raw, **kwargs)
    return checked.where(F.col("ds").isNotNull() & F.col("amount").isNotNull())


def daily_totals(lines: DataFrame, series: str | Column | None = "region",
                 include_global: bool = True) -> DataFrame:
    """``series_id, ds, y, n_lines`` per series and day with at least one line.

    ``series`` gives each line's own series (NULL: the line belongs to no such series); None asks for
    the GLOBAL series alone. With
    ``include_global`` every line also counts in the GLOBAL series. Both groupings come from one
    scan and one shuffle (grouping sets), each with map-side partial aggregation.
    """
    if series is None:
        whole = lines.groupBy("ds").agg(F.sum("amount").alias("y"), F.count(F.lit(1)).alias("n_lines"))
        return whole.select(F.lit(GLOBAL).alias("series_id"), "ds", "y", "n_lines")
    keyed = lines.select((F.col(series) if isinstance(series, str) else series).alias("_series"), "ds", "amount")
    if not include_global:
        per_key = keyed.where(F.col("_series").isNotNull()).groupBy("_series", "ds").agg(
            F.sum("amount").alias("y"), F.count(F.lit(1)).alias("n_lines"))
        return per_key.select(F.col("_series").alias("series_id"), "ds", "y", "n_lines")
    both = keyed.groupingSets([["_series", "ds"], ["ds"]], "_series", "ds").agg(
        F.sum("amount").alias("y"), F.count(F.lit(1)).alias("n_lines"),
        F.grouping("_series").alias("_all"))
    series_id = F.when(F.col("_all") == 1, F.lit(GLOBAL)).otherwise(F.col("_series"))
    return (both.where((F.col("_all") == 1) | F.col("_series").isNotNull())
            .select(series_id.alias("series_id"), "ds", "y", "n_lines"))


def series_window() -> Window:
    return Window.partitionBy("series_id").orderBy("ds")


def lag_features(daily: DataFrame, warmup: int = WARMUP_ROWS) -> DataFrame:
    """Lags and trailing means over earlier rows (rows, not calendar days), calendar fields, and
    the first ``warmup`` rows of each series dropped. One window pass per series."""
    w = series_window()
    return (daily.select(
        "series_id", "ds", "y",
        F.lag("y", 1).over(w).alias("lag_1"),
        F.lag("y", 7).over(w).alias("lag_7"),
        F.avg("y").over(w.rowsBetween(-7, -1)).alias("roll7_mean"),
        F.avg("y").over(w.rowsBetween(-28, -1)).alias("roll28_mean"),
        day_of_week("ds").alias("dow"),
        F.row_number().over(w).alias("_row"))
        .withColumn("is_weekend", F.col("dow").isin(1, 7))
        .where(F.col("_row") > warmup).drop("_row"))


def indexed(features: DataFrame) -> DataFrame:
    """Add ``row_index`` (0-based in date order) and ``n_rows`` per series."""
    w = series_window()
    return (features.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))
            .withColumn("n_rows", F.count(F.lit(1)).over(Window.partitionBy("series_id"))))


def fold_start(n_rows: Column) -> Column:
    """First backtest row: 60 for series longer than 120 rows, else 30."""
    return F.when(n_rows > 120, F.lit(60)).otherwise(F.lit(30))


def backtest_folds(features: DataFrame, horizon: int = FOLD_ROWS) -> DataFrame:
    """Expanding-origin folds of ``horizon`` rows; an incomplete last fold is dropped.

    Keeps the feature columns and adds ``row_index``, ``n_rows`` and ``fold``. The trailing mean
    of the ``WARMUP_ROWS`` rows before each row, ``trail_mean``, is kept for baseline scoring.
    """
    w = series_window()
    idx = indexed(features).withColumn(
        "trail_mean", F.avg("y").over(w.rowsBetween(-WARMUP_ROWS, -1)))
    start = fold_start(F.col("n_rows"))
    fold = F.floor((F.col("row_index") - start) / horizon)
    n_folds = F.floor((F.col("n_rows") - start) / horizon)
    return (idx.withColumn("fold", fold.cast("int"))
            .where((F.col("row_index") >= start) & (F.col("fold") < n_folds)))


def time_split(features: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """First ``floor(train_fraction * n)`` rows of each series 'train', the rest 'valid'."""
    idx = indexed(features)
    n_train = F.floor(F.col("n_rows") * F.lit(train_fraction))
    return (idx.withColumn("split", F.when(F.col("row_index") < n_train, "train")
                           .otherwise("valid"))
            .drop("row_index", "n_rows"))


def baseline_fold_errors(features: DataFrame, horizon: int = FOLD_ROWS) -> DataFrame:
    """Score the last-7-mean baseline frozen at each fold's first row.

    One row per series and fold: ``series_id, fold, window_start, window_end, mae, mape``.
    The fold prediction is the trailing mean at the fold's first row; both the window that
    carries it across the fold and the aggregate reuse the series partitioning (no new shuffle).
    """
    folds = backtest_folds(features, horizon)
    in_fold = Window.partitionBy("series_id", "fold").orderBy("row_index")
    scored = folds.withColumn("p", F.first("trail_mean").over(in_fold))
    return fold_errors(scored, "p")


def fold_errors(scored: DataFrame, prediction: str, *more: Column) -> DataFrame:
    """Bounds and errors of each series' folds, and whatever ``more`` aggregates of their rows."""
    return (scored.groupBy("series_id", "fold").agg(
        F.min("ds").alias("window_start"),
        F.max("ds").alias("window_end"),
        F.avg(absolute_error("y", prediction)).alias("mae"),
        (F.avg(percentage_error("y", prediction)) * 100).alias("mape"), *more))
