"""Customer preparation jobs: reference SQL where the result is fixed, invariants elsewhere."""

import pytest

from tests.conftest import assert_matches_sql, duck
from tillcast.plans import customers, customers_sql

CASES = [
    (customers.subscriber_clean, customers_sql.SUBSCRIBER_CLEAN_SQL),
    (customers.churn_label_encoding, customers_sql.CHURN_LABEL_ENCODING_SQL),
    (customers.churn_class_weights, customers_sql.CHURN_CLASS_WEIGHTS_SQL),
    (customers.subscriber_standardize, customers_sql.SUBSCRIBER_STANDARDIZE_SQL),
    (customers.subscriber_one_hot, customers_sql.SUBSCRIBER_ONE_HOT_SQL),
    (customers.churn_score_evaluation, customers_sql.CHURN_SCORE_EVALUATION_SQL),
    (customers.retail_rfm_build, customers_sql.RETAIL_RFM_SQL),
    (customers.describe_columns, customers_sql.DESCRIBE_COLUMNS_SQL),
    (customers.null_counts, customers_sql.NULL_COUNTS_SQL),
    (customers.table_shape, customers_sql.TABLE_SHAPE_SQL),
    (customers.trial_value_counts, customers_sql.TRIAL_VALUE_COUNTS_SQL),
    (customers.experiment_ingest, customers_sql.EXPERIMENT_INGEST_SQL),
    (customers.subscriber_column_roles, customers_sql.SUBSCRIBER_COLUMN_ROLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_customer_job_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_column_roles(spark, small_dir):
    roles = customers.subscriber_column_roles(spark, small_dir).collect()
    numeric = [r.column_name for r in roles if r.role == "numeric"]
    assert numeric == ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
    assert len(roles) == 19 and [r.ordinal for r in roles] == list(range(1, 20))


def test_stratified_split_sizes(spark, odd_dir):
    split = customers.stratified_holdout_split(spark, odd_dir)
    rows = split.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == -(-n // 5)
    for label in (0, 1):
        n_l = sum(1 for r in rows if r.label == label)
        t_l = sum(1 for r in test if r.label == label)
        assert abs(t_l - 0.2 * n_l) < 1
    again = {r.customer_code: r.split for r in
             customers.stratified_holdout_split(spark, odd_dir).repartition(3).collect()}
    assert again == {r.customer_code: r.split for r in rows}


def test_random_split_and_sample(spark, odd_dir):
    split = customers.random_holdout_split(spark, odd_dir).collect()
    assert sum(r.split == "test" for r in split) == -(-len(split) // 5)
    sample = customers.sample_rows_exact(spark, odd_dir, n=100)
    ids = [r.trial_id for r in sample.collect()]
    assert len(ids) == len(set(ids)) == 100
    assert ids and set(ids) == {r.trial_id for r in
                                customers.sample_rows_exact(spark, odd_dir, n=100).collect()}


def test_approximate_profiles_within_bounds(spark, odd_dir):
    exact = {r.customer_id: r.frequency for r in
             customers.retail_rfm(spark, odd_dir).collect()}
    approx = {r.customer_id: r.frequency_approx for r in
              customers.rfm_approx(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[c] - f) <= 0.05 * f for c, f in exact.items())
    assert close >= 0.99 * len(exact) and all(approx[c] >= 1 for c in exact)
    prof = {r.column_name: r for r in customers.describe_approx(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for col in ("quantity", "price"):
        n = con.execute(f"select count({col}) from retail_lines").fetchone()[0]
        for q, v in ((0.25, prof[col].p25), (0.5, prof[col].p50), (0.75, prof[col].p75)):
            lo, hi = con.execute(
                f"select count(*) filter (where {col} < ?), count(*) filter (where {col} <= ?)"
                f" from retail_lines", [v, v]).fetchone()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
