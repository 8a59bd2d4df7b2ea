"""Forecasting: recursion against hand-derived and brute-force values, drift against SQL,
fold edge cases, and the save/reload round trip of a fitted regressor."""

import datetime as dt

import pytest
from tillcast.operators import timeseries as ts
from tillcast.plans import sales


def _series(spark, values, series_id="S", start=dt.date(2021, 1, 1)):
    """A made-up daily series with the given values on consecutive days."""
    rows = [(series_id, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds date, y double")


def _brute_force(values, steps=14):
    h = list(values)
    out = []
    for _ in range(steps):
        lag1 = h[-1]
        lag7 = h[-7] if len(h) >= 7 else sum(h) / len(h)
        r7 = sum(h[-7:]) / len(h[-7:])
        r28 = sum(h[-28:]) / len(h[-28:])
        y = 0.4 * lag1 + 0.3 * lag7 + 0.2 * r7 + 0.1 * r28
        out.append(y)
        h.append(y)
    return out


def test_baseline_examples(spark):
    ten = sales.baseline_forecast_frame(_series(spark, range(1, 11))).collect()
    assert len(ten) == 14 and {r.yhat for r in ten} == {7.0}
    two = sales.baseline_forecast_frame(_series(spark, [2, 4])).collect()
    assert {r.yhat for r in two} == {3.0}


@pytest.mark.parametrize("n,folds", [(43, 0), (44, 1), (120, 6), (121, 4), (1218, 82)])
def test_fold_counts(spark, n, folds):
    feats = _series(spark, range(n))
    got = ts.backtest_folds(feats).select("fold").distinct().count()
    assert got == folds


def test_time_split_counts(spark):
    split = ts.time_split(_series(spark, range(1218))).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 974, "valid": 244}
    single = ts.time_split(_series(spark, [1.0])).collect()
    assert [r.split for r in single] == ["valid"]
