"""Log reports against reference SQL on the small and the odd tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, duck
from tillcast.plans import reports, reports_sql, sales

CASES = [
    (reports.model_comparison, reports_sql.MODEL_COMPARISON_SQL, True),
    (reports.latest_metrics, reports_sql.LATEST_METRICS_SQL, False),
    (reports.backtest_summary, reports_sql.BACKTEST_SUMMARY_SQL, False),
    (reports.forecast_accuracy, reports_sql.FORECAST_ACCURACY_SQL, False),
    (reports.latest_forecast_dedup, reports_sql.LATEST_FORECAST_DEDUP_SQL, False),
    (reports.latest_forecast_table, reports_sql.LATEST_FORECAST_TABLE_SQL, True),
    (reports.sales_report, reports_sql.SALES_REPORT_SQL, False),
    (reports.latest_forecast_accuracy, reports_sql.LATEST_FORECAST_ACCURACY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ordered=ordered)


def test_sales_report_sorted_by_day(spark, odd_dir):
    days = [r.ds for r in reports.sales_report(spark, odd_dir).collect()]
    assert days == sorted(days)


def test_series_rows_in_date_order(spark, odd_dir):
    from tillcast.sources.tables import read_raw, series_rows
    log = read_raw(spark, odd_dir, "forecast_log")
    rows = series_rows(log, "GLOBAL", "xgb_v1").collect()
    assert rows and all(r.series_id == "GLOBAL" and r.model_version == "xgb_v1" for r in rows)
    assert [r.ds for r in rows] == sorted(r.ds for r in rows)


@pytest.fixture(scope="module")
def later_forecasts(spark, small_dir, tmp_path_factory) -> str:
    """The small tables with the logged forecasts moved so that they end ten days after the last sale."""
    folder = tmp_path_factory.mktemp("later")
    for name in ("store_orders", "metric_log"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    last_sale = sales.global_daily(spark, small_dir).agg(F.max("ds")).first()[0]
    duck(small_dir).execute(f"""
        COPY (SELECT * REPLACE (ds + CAST(DATE '{last_sale}' - max(ds) OVER () + 10 AS INTEGER) AS ds) FROM forecast_log)
        TO '{folder}/forecast_log.parquet'""")
    return str(folder)


@pytest.mark.parametrize("job, want", [
    (reports.sales_report, reports_sql.SALES_REPORT_SQL),
    (reports.latest_forecast_table, reports_sql.LATEST_FORECAST_TABLE_SQL)])
def test_reports_show_forecasts_after_the_last_sale(spark, later_forecasts, job, want):
    got = job(spark, later_forecasts)
    assert_matches_sql(got, want, later_forecasts)
    last_sale = sales.global_daily(spark, later_forecasts).agg(F.max("ds")).first()[0]
    assert got.where(F.col("ds") > F.lit(last_sale)).count() > 0
