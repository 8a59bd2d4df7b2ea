"""Forecast ranges, feature drift, cohorts and the experiment's readout, against reference SQL and
cases worked out by hand (their rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tillcast.plans import cohorts, customers, experiment, monitoring
from tillcast.plans import monitoring_sql as sql


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("job, want", [
    (monitoring.forecast_intervals, sql.FORECAST_INTERVALS_SQL),
    (monitoring.feature_drift, sql.FEATURE_DRIFT_SQL),
    (cohorts.customer_cohorts, sql.CUSTOMER_COHORTS_SQL),
    (experiment.experiment_readout, sql.EXPERIMENT_READOUT_SQL)])
def test_job_matches_reference_sql(spark, request, folder, job, want):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables_dir), want, tables_dir)


def test_shift_of_equal_apart_and_tied_values(spark):
    rows = [("same", v, r) for v in (1.0, 1.0, 2.0) for r in (True, False)]
    rows += [("apart", 1.0, False), ("apart", 2.0, False), ("apart", 3.0, True)]
    rows += [("tied", 5.0, False), ("tied", 5.0, True), ("tied", 6.0, True), ("alone", 1.0, True)]
    got = {r.k: r.distance for r in monitoring.distribution_shift(
        spark.createDataFrame(rows, "k string, value double, recent boolean"), ["k"]).collect()}
    assert got == {"same": 0.0, "apart": 1.0, "tied": 0.5}


def test_ranges_of_leads_with_few_errors(spark):
    day = lambda k: dt.date(2024, 1, k)
    at = lambda k: dt.datetime(2024, 1, k, 6)
    log = spark.createDataFrame(
        [("a", "m", day(3), 10.0, at(2)), ("a", "m", day(3), 12.0, at(2)), ("a", "m", day(4), 10.0, at(3)),
         ("a", "m", day(9), 20.0, at(8)), ("a", "m", day(10), 20.0, at(8))],
        "series_id string, model_version string, ds date, yhat double, created_at timestamp_ntz")
    actuals = spark.createDataFrame([("a", day(3), 13.0), ("a", day(4), 21.0)], "series_id string, ds date, y double")
    got = {r.lead: (r.n_errors, r.low, r.high) for r in monitoring.interval_frame(log, actuals).collect()}
    assert got[1] == (2, pytest.approx(22.0), pytest.approx(30.0)) and got[2] == (0, None, None)


def test_effects_of_an_empty_arm_and_a_constant(spark):
    trials = spark.createDataFrame([(1, 0.1, 1.0), (1, 0.1, 3.0), (0, 0.1, 1.0), (0, 0.1, 1.0), (7, 9.0, 9.0)],
                                   "treatment int, same double, x double")
    roles = {"same": "feature", "x": "outcome"}
    same, x = experiment.arm_differences(trials, roles).orderBy("measure").collect()
    assert (same.difference, same.std_error, same.std_difference) == (0.0, 0.0, None)
    assert (x.difference, x.std_error, x.std_difference) == (1.0, 1.0, 1.0)
    one = experiment.arm_differences(trials.where("treatment = 1"), roles).where("measure = 'x'").first()
    assert (one.n_control, one.mean_treated, one.mean_control, one.difference, one.std_error) == (0, 2.0, None, None, None)


def test_cohorts_add_up_to_all_customers(spark, mid_dir):
    got = cohorts.customer_cohorts(spark, mid_dir)
    rfm = customers.retail_rfm(spark, mid_dir).agg(F.count("*"), F.sum("monetary")).first()
    first = got.where("months_since = 0")
    assert first.agg(F.sum("cohort_size")).first()[0] == rfm[0]
    assert got.agg(F.sum("revenue")).first()[0] == pytest.approx(rfm[1])
    assert first.where("retention <> 1").count() == 0
