"""Reference SQL (DuckDB dialect) for forecast ranges, feature drift, cohorts and the experiment's
readout, used by the test suite to check them."""

from tillcast.plans.customers_sql import _f_number
from tillcast.plans.sales_sql import SALES_SERIES_CTES

FORECAST_INTERVALS_SQL = "WITH " + SALES_SERIES_CTES + """,
once AS (
    SELECT series_id, model_version, ds, created_at, max(yhat) AS yhat,
           CAST(date_diff('day', CAST(created_at AS DATE), ds) AS INTEGER) AS lead,
           max(created_at) OVER (PARTITION BY series_id, model_version) AS last
    FROM forecast_log GROUP BY series_id, model_version, ds, created_at),
errors AS (
    SELECT o.series_id, model_version, lead, y - yhat AS e
    FROM once o JOIN features f ON o.series_id = f.series_id AND o.ds = f.ds WHERE created_at < last),
ranges AS (
    SELECT series_id, model_version, lead, count(*) AS n, quantile_cont(e, 0.1) AS lo, quantile_cont(e, 0.9) AS hi
    FROM errors GROUP BY ALL)
SELECT series_id, model_version, ds, lead, yhat, coalesce(n, 0) AS n_errors, yhat + lo AS low, yhat + hi AS high
FROM once LEFT JOIN ranges USING (series_id, model_version, lead) WHERE created_at = last
"""

FEATURE_DRIFT_SQL = "WITH " + SALES_SERIES_CTES + """,
typed AS (
    SELECT series_id, i < floor(0.8 * n) AS train, lag_1, lag_7, roll7_mean, roll28_mean,
           CAST(dow AS DOUBLE) AS dow, CAST(is_weekend AS DOUBLE) AS is_weekend FROM indexed),
long AS (
    SELECT * FROM typed UNPIVOT (x FOR feature IN (lag_1, lag_7, roll7_mean, roll28_mean, dow, is_weekend))),
shares AS (
    SELECT *, count(*) FILTER (WHERE train) OVER upto / count(*) FILTER (WHERE train) OVER g AS a,
           count(*) FILTER (WHERE NOT train) OVER upto / count(*) FILTER (WHERE NOT train) OVER g AS b
    FROM long WINDOW g AS (PARTITION BY series_id, feature),
                     upto AS (PARTITION BY series_id, feature ORDER BY x RANGE UNBOUNDED PRECEDING))
SELECT series_id, feature, count(*) FILTER (WHERE train) AS n_train, count(*) FILTER (WHERE NOT train) AS n_recent,
       avg(x) FILTER (WHERE train) AS mean_train, avg(x) FILTER (WHERE NOT train) AS mean_recent,
       max(abs(a - b)) AS distance
FROM shares GROUP BY series_id, feature HAVING count(*) FILTER (WHERE train) > 0
"""

CUSTOMER_COHORTS_SQL = """
WITH counted AS (
    SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, quantity * price AS value
    FROM retail_lines
    WHERE NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 AND customer_id IS NOT NULL),
joined AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM counted),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM joined GROUP BY cohort),
grid AS (
    SELECT cohort, size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM counted), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes)
SELECT g.cohort AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_since,
       any_value(size) AS cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(size) AS retention, coalesce(sum(value), 0.0) AS revenue
FROM grid g LEFT JOIN joined j ON g.cohort = j.cohort AND g.month = j.month GROUP BY g.cohort, g.month
"""

_MEASURES = {"conversion": "outcome", "visit": "outcome", "exposure": "delivery",
             **{f"f{k}": "feature" for k in range(12)}}

EXPERIMENT_READOUT_SQL = "WITH t AS (SELECT treatment = 1 AS treated, conversion, visit, exposure, " + ", ".join(
    _f_number(f"f{k}", k > 9) for k in range(12)) + """
    FROM uplift_trials WHERE treatment IN (0, 1)), arms AS (""" + " UNION ALL ".join(f"""
    SELECT '{c}' AS measure, '{role}' AS role, count(*) FILTER (WHERE treated) AS n1,
           count(*) FILTER (WHERE NOT treated) AS n0, avg({c}) FILTER (WHERE treated) AS m1,
           avg({c}) FILTER (WHERE NOT treated) AS m0, var_samp({c}) FILTER (WHERE treated) AS v1,
           var_samp({c}) FILTER (WHERE NOT treated) AS v0 FROM t""" for c, role in _MEASURES.items()) + """),
effects AS (SELECT *, m1 - m0 AS d, sqrt(v1 / n1 + v0 / n0) AS se FROM arms)
SELECT measure, role, n1 AS n_treated, n0 AS n_control, m1 AS mean_treated, m0 AS mean_control,
       d AS difference, se AS std_error, d - 1.96 * se AS ci_low, d + 1.96 * se AS ci_high,
       d / nullif(sqrt((v1 + v0) / 2), 0) AS std_difference FROM effects
"""
