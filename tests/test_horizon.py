"""Forecast errors by days ahead, against a plain loop over every origin, and the forecasting store."""

import datetime as dt

import pytest

from tests.conftest import assert_matches_sql
from tillcast.plans import forecast_store, sales_sql


def plain_errors(series):
    """Absolute errors of the last-7 mean and of ``linear_predictor`` by series and lead."""
    errors = {}
    for name, rows in series.items():
        actual = dict(rows)
        for origin in range(int(0.8 * len(rows)) - 1, len(rows) - 1, 14):
            if origin < 0:
                continue
            past = [y for _, y in rows[:origin + 1]]
            mean_7 = sum(past[-7:]) / len(past[-7:])
            history = past[-28:]
            for lead in range(1, 15):
                mean = lambda k: sum(history[-k:]) / len(history[-k:])
                lag_7 = history[-7] if len(history) >= 7 else mean(28)
                guess = 0.4 * history[-1] + 0.3 * lag_7 + 0.2 * mean(7) + 0.1 * mean(28)
                history = (history + [guess])[-28:]
                day = rows[origin][0] + dt.timedelta(days=lead)
                if day in actual:
                    errors.setdefault((name, lead), []).append((abs(actual[day] - mean_7), abs(actual[day] - guess)))
    return errors


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_store_contents_match_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = forecast_store.forecast_store_load(spark, tables_dir)
    assert_matches_sql(got, sales_sql.FORECAST_STORE_CONTENTS_SQL, tables_dir)


def test_existing_store_keeps_its_rows(spark, tmp_path):
    folder = f"file:{tmp_path}/store"
    forecast_store.create_store(spark, "kept_store", folder)
    assert forecast_store.store_contents(spark, "kept_store").count() == 0
    # A made-up forecast without a write time.
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 2), 1.0, "m")],
                                 "series_id string, ds date, yhat double, model_version string")
    forecast_store.add_rows(rows, "kept_store.forecasts")
    forecast_store.create_store(spark, "kept_store", folder)
    forecast_store.create_store(spark, "reopened_store", folder)
    for database in ("kept_store", "reopened_store"):
        assert [r.created_at is None for r in spark.table(f"{database}.forecasts").collect()] == [False]
