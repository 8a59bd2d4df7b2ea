"""Column profiles: describe with exact or approximate quartiles, missing counts, value counts.

Exact quartiles need ordered values. Rather than collecting a column into one task, rows are
counted per distinct value, so that a very common value is one row, and the counts are summed in
order by the distributed ranking operator. Only the at most two values around each quartile
position are kept for interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillcast.operators.ordering import running_totals

QUARTILES = (0.25, 0.5, 0.75)


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-NULL value of ``columns``."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("_cv"))
    return stacked.select("_cv.column_name", "_cv.value").where(F.col("value").isNotNull())


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std (NULL below two values), min, p25, p50, p75 (linear
    interpolation at position (count - 1) q), max, one row per column."""
    values = _long(df, columns)
    basics = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    distinct = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_totals(distinct, [F.col("value").asc()], partition_by=["column_name"],
                            sums=[("_rows", "_upto")])

    def holds(place):
        return (place >= F.col("_upto") - F.col("_rows")) & (place < F.col("_upto"))

    wanted, quarts = F.lit(False), []
    for q in QUARTILES:
        at = (F.col("count") - 1) * F.lit(q)
        lo, hi = F.floor(at), F.ceil(at)
        wanted = wanted | holds(lo) | holds(hi)
        lo_v = F.max(F.when(holds(lo), F.col("value")))
        hi_v = F.max(F.when(holds(hi), F.col("value")))
        frac = F.first(at - lo)
        quarts.append((lo_v + (hi_v - lo_v) * frac).alias(f"p{int(q * 100)}"))
    # One row per profiled column.
    near = ranked.join(F.broadcast(basics), "column_name").where(wanted)
    return near.groupBy("column_name").agg(
        *[F.first(c).alias(c) for c in ("count", "mean", "std", "min", "max")], *quarts).select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """count, mean, min and max exactly; quartiles from the mergeable quantile sketch, with rank
    error at most count / accuracy. One pass, bounded memory per task."""
    values = _long(df, columns)
    return values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q")).select(
        "column_name", "count", "mean", "min", "max",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values per column in table order: NULL, or NaN in a floating-point column."""
    aggs = []
    for field in df.schema.fields:
        missing = F.col(field.name).isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(field.name))
        aggs.append(F.count_if(missing).alias(field.name))
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                               F.col(f.name).alias("n_missing"))
                      for i, f in enumerate(df.schema.fields)])
    return counts.select(F.col("_rows").alias("n_rows"), F.explode(pairs).alias("_p")).select(
        "_p.column_name", "_p.ordinal", "n_rows", "_p.n_missing")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-NULL value of each column: column_name, value, n_rows."""
    parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(c).alias("column_name"), F.lit(i).alias("_ord"), "value", "n_rows")
             for i, c in enumerate(columns)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_ord", F.col("n_rows").desc(), "value").drop("_ord")
