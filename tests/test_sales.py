"""Sales preparation jobs against reference SQL, on the small and the odd tables."""

import pytest

from tests.conftest import assert_matches_sql
from tillcast.plans import sales, sales_sql

CASES = [
    (sales.sales_clean_counts, sales_sql.SALES_CLEAN_COUNTS_SQL),
    (sales.daily_sales_by_region, sales_sql.DAILY_SALES_BY_REGION_SQL),
    (sales.region_sales_features, sales_sql.REGION_SALES_FEATURES_SQL),
    (sales.backtest_folds, sales_sql.BACKTEST_FOLDS_SQL),
    (sales.time_split, sales_sql.TIME_SPLIT_SQL),
    (sales.region_baseline_backtest, sales_sql.REGION_BASELINE_BACKTEST_SQL),
    (sales.region_backtest_summary, sales_sql.REGION_BACKTEST_SUMMARY_SQL),
    (sales.state_category_backtest, sales_sql.STATE_CATEGORY_BACKTEST_SQL),
    (sales.baseline_forecast, sales_sql.BASELINE_FORECAST_SQL),
    (sales.feature_upsert_late_lines, sales_sql.FEATURE_UPSERT_LATE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sales_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_daily_ingest_writes_sample(spark, small_dir, tmp_path):
    out = str(tmp_path / "sample")
    daily = sales.sales_daily_ingest(spark, small_dir, sample_path=out)
    assert_matches_sql(daily, sales_sql.GLOBAL_DAILY_SALES_SQL, small_dir)
    sample = spark.read.option("header", True).csv(out)
    assert sample.columns == ["series_id", "ds", "y"]
    first = [r.ds for r in sample.collect()]
    expected = [str(r.ds) for r in daily.orderBy("ds").limit(200).collect()]
    assert first == expected


FEATURES = ["series_id", "ds", "y", "lag_1", "lag_7", "roll7_mean", "roll28_mean", "dow",
            "is_weekend"]


def test_late_line_merge_equals_full_rebuild(spark, odd_dir):
    merged = sales.feature_upsert_late_lines(spark, odd_dir)
    assert_matches_sql(merged.select(*FEATURES), sales_sql.REGION_SALES_FEATURES_SQL, odd_dir)
    changes = {r.change: r["count"] for r in merged.groupBy("change").count().collect()}
    assert set(changes) <= {"inserted", "updated", "same"} and changes.get("inserted", 0) > 0


def test_feature_refresh_upsert_is_idempotent(spark, small_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillcast.sources.upsert import DuplicateKeyError, merge_on_keys
    first = sales.sales_feature_refresh(spark, small_dir, snapshot_path=str(tmp_path / "v1"))
    assert_matches_sql(first.select(*FEATURES), sales_sql.REGION_SALES_FEATURES_SQL.replace(
        "SELECT * FROM features", "SELECT * FROM features WHERE series_id = 'GLOBAL'"),
        small_dir)
    again = sales.refresh_features(sales.global_features(spark, small_dir), str(tmp_path / "v1"),
                                   str(tmp_path / "v2"), run_time=dt.datetime(2030, 1, 1))
    a = sorted(tuple(r) for r in first.select(*FEATURES).collect())
    b = sorted(tuple(r) for r in again.select(*FEATURES).collect())
    assert a == b
    assert again.where(F.col("updated_at") != F.lit(dt.datetime(2030, 1, 1))).count() == 0
    # Made-up target and source tables with one shared key.
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    got = {r.k: r.v for r in merge_on_keys(target, source, ["k"]).collect()}
    assert got == {"a": 1, "b": 3, "c": 4}
    with pytest.raises(DuplicateKeyError):
        merge_on_keys(target, source.unionByName(source), ["k"])
