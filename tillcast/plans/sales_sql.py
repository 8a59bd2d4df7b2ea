"""Reference SQL (DuckDB dialect) for the sales jobs, used by the test suite to check them.

Every statement reads the raw tables registered as views under their own names.
"""


def series_ctes(source: str = "store_orders", prefix: str = "") -> str:
    """CTEs for counted sales lines, daily totals per series (GLOBAL plus each region), lag
    features and baseline folds, over the relation ``source``; every CTE name gets ``prefix``."""
    return r"""
{p}lines AS (
    SELECT regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d,
           regexp_replace(sales, '^\s+|\s+$', '', 'g') AS s,
           region, state, sub_category
    FROM {source}),
{p}checked AS (
    SELECT CASE WHEN regexp_full_match(d, '\d{{2}}-\d{{2}}-\d{{4}}')
                THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END AS ds,
           CASE WHEN regexp_full_match(s, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(s AS DOUBLE))
                THEN TRY_CAST(s AS DOUBLE) END AS amount,
           region, state, sub_category
    FROM {p}lines),
{p}counted AS (SELECT * FROM {p}checked WHERE ds IS NOT NULL AND amount IS NOT NULL),
{p}daily AS (
    SELECT 'GLOBAL' AS series_id, ds, sum(amount) AS y, count(*) AS n_lines
    FROM {p}counted GROUP BY ds
    UNION ALL
    SELECT region AS series_id, ds, sum(amount) AS y, count(*) AS n_lines
    FROM {p}counted WHERE region IS NOT NULL GROUP BY region, ds),
{p}featured AS (
    SELECT series_id, ds, y,
           lag(y, 1) OVER w AS lag_1,
           lag(y, 7) OVER w AS lag_7,
           avg(y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll7_mean,
           avg(y) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll28_mean,
           CAST(dayofweek(ds) + 1 AS INTEGER) AS dow,
           dayofweek(ds) IN (0, 6) AS is_weekend,
           row_number() OVER w AS rn
    FROM {p}daily WINDOW w AS (PARTITION BY series_id ORDER BY ds)),
{p}features AS (SELECT * EXCLUDE (rn) FROM {p}featured WHERE rn > 7),
{p}indexed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS BIGINT) AS i,
           count(*) OVER (PARTITION BY series_id) AS n,
           avg(y) OVER (PARTITION BY series_id ORDER BY ds
                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS trail
    FROM {p}features),
{p}folded AS (
    SELECT *, CASE WHEN n > 120 THEN 60 ELSE 30 END AS start,
           CAST(floor((i - CASE WHEN n > 120 THEN 60 ELSE 30 END) / 14) AS INTEGER) AS fold
    FROM {p}indexed),
{p}fold_rows AS (
    SELECT * FROM {p}folded WHERE i >= start AND fold < floor((n - start) / 14)),
{p}fold_scored AS (
    SELECT *, first_value(trail) OVER (PARTITION BY series_id, fold ORDER BY i) AS p
    FROM {p}fold_rows),
{p}fold_errors AS (
    SELECT series_id, fold, min(ds) AS window_start, max(ds) AS window_end,
           avg(abs(y - p)) AS mae,
           100 * avg(abs(y - p) / abs(CASE WHEN y = 0 THEN 1 ELSE y END)) AS mape
    FROM {p}fold_scored GROUP BY series_id, fold)
""".format(source=source, p=prefix)


SALES_SERIES_CTES = series_ctes()

SALES_CLEAN_COUNTS_SQL = "WITH " + SALES_SERIES_CTES + r"""
SELECT count(*) AS lines_read,
       count(*) FILTER (WHERE ds IS NOT NULL AND amount IS NOT NULL) AS lines_kept,
       count(*) FILTER (WHERE ds IS NULL AND amount IS NOT NULL) AS bad_date_only,
       count(*) FILTER (WHERE ds IS NOT NULL AND amount IS NULL) AS bad_amount_only,
       count(*) FILTER (WHERE ds IS NULL AND amount IS NULL) AS bad_both
FROM checked
"""

GLOBAL_DAILY_SALES_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, ds, y FROM daily WHERE series_id = 'GLOBAL'
"""

DAILY_SALES_BY_REGION_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, ds, y, n_lines FROM daily
"""

REGION_SALES_FEATURES_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT * FROM features
"""

BACKTEST_FOLDS_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, ds, i AS row_index, fold FROM fold_rows
"""

TIME_SPLIT_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, ds, CASE WHEN i < floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split
FROM indexed
"""

REGION_BASELINE_BACKTEST_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, fold, window_start, window_end, mae, mape FROM fold_errors
"""

REGION_BACKTEST_SUMMARY_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, avg(mae) AS avg_mae, avg(mape) AS avg_mape, count(*) AS n_windows,
       'baseline_v1' AS model_version
FROM fold_errors GROUP BY series_id
"""

BASELINE_FORECAST_SQL = "WITH " + SALES_SERIES_CTES + """,
recent AS (
    SELECT series_id, ds, y, row_number() OVER (PARTITION BY series_id ORDER BY ds DESC) AS back
    FROM features),
per_series AS (
    SELECT series_id, max(ds) AS last, avg(y) FILTER (WHERE back <= 7) AS yhat
    FROM recent GROUP BY series_id)
SELECT series_id, CAST(last + CAST(step AS INTEGER) AS DATE) AS ds, yhat, 'baseline_v1' AS model_version
FROM per_series, range(1, 15) t(step)
"""

# Fine series: one per state and sub-category pair, without a GLOBAL series.
STATE_CATEGORY_BACKTEST_SQL = "WITH " + SALES_SERIES_CTES.replace(
    """daily AS (
    SELECT 'GLOBAL' AS series_id, ds, sum(amount) AS y, count(*) AS n_lines
    FROM counted GROUP BY ds
    UNION ALL
    SELECT region AS series_id, ds, sum(amount) AS y, count(*) AS n_lines
    FROM counted WHERE region IS NOT NULL GROUP BY region, ds),""",
    """daily AS (
    SELECT state || '|' || sub_category AS series_id, ds, sum(amount) AS y, count(*) AS n_lines
    FROM counted WHERE state IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY state, sub_category, ds),""") + """
SELECT series_id, fold, window_start, window_end, mae, mape FROM fold_errors
"""

# Features rebuilt after late lines: run 1 over lines landed before 2022-07-01, run 2 over all
# lines, run 2 merged into run 1 on (series_id, ds), each key classified.
_EARLY_CTES = series_ctes(
    "store_orders WHERE ingested_at < TIMESTAMP '2022-07-01 00:00:00'", prefix="e_")


def _differs(a: str, b: str) -> str:
    return (f"(({a} IS NULL) <> ({b} IS NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND "
            f"abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b}))))")


FEATURE_UPSERT_LATE_LINES_SQL = "WITH " + SALES_SERIES_CTES + "," + _EARLY_CTES + """,
merged AS (
    SELECT * FROM features
    UNION ALL
    SELECT e.* FROM e_features e ANTI JOIN features f USING (series_id, ds))
SELECT m.series_id, m.ds, m.y, m.lag_1, m.lag_7, m.roll7_mean, m.roll28_mean, m.dow,
       m.is_weekend,
       CASE WHEN e.ds IS NULL THEN 'inserted'
            WHEN """ + " OR ".join(_differs(f"m.{c}", f"e.{c}") for c in (
                "y", "lag_1", "lag_7", "roll7_mean", "roll28_mean", "dow")) + """
                 OR m.is_weekend <> e.is_weekend THEN 'updated'
            ELSE 'same' END AS change
FROM merged m LEFT JOIN e_features e USING (series_id, ds)
"""

# Recursive 14-day forecast with the fixed predictor 0.4 lag_1 + 0.3 lag_7 + 0.2 roll7_mean
# + 0.1 roll28_mean, each prediction appended to the history (last 28 values kept).
RECURSIVE_FORECAST_FIXED_SQL = "WITH RECURSIVE " + SALES_SERIES_CTES + """,
hist AS (
    SELECT series_id, max(ds) AS last, list(y ORDER BY ds) AS h FROM features GROUP BY series_id),
rec(series_id, last, step, h, yhat) AS (
    SELECT series_id, last, 0, h[greatest(len(h) - 27, 1):], CAST(NULL AS DOUBLE) FROM hist
    UNION ALL
    SELECT series_id, last, step + 1,
           list_append(h, p)[greatest(len(h) + 1 - 27, 1):], p
    FROM (SELECT series_id, last, step, h,
                 0.4 * h[len(h)]
                 + 0.3 * (CASE WHEN len(h) >= 7 THEN h[len(h) - 6] ELSE list_avg(h) END)
                 + 0.2 * list_avg(h[greatest(len(h) - 6, 1):])
                 + 0.1 * list_avg(h[greatest(len(h) - 27, 1):]) AS p
          FROM rec WHERE step < 14))
SELECT series_id, CAST(last + CAST(step AS INTEGER) AS DATE) AS ds, CAST(step AS INTEGER) AS step,
       yhat
FROM rec WHERE step >= 1
"""

SALES_LINES_REPAIR_SQL = r"""
WITH once AS (
    SELECT row_id, count(*) AS n_copies, regexp_replace(any_value(order_date), '^\s+|\s+$', '', 'g') AS d,
           regexp_replace(any_value(sales), '^\s+|\s+$', '', 'g') AS s
    FROM store_orders GROUP BY row_id),
typed AS (
    SELECT *, CAST(CASE
               WHEN regexp_full_match(d, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(d, '%d-%m-%Y')
               WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%d/%m/%Y')
               WHEN regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(d, '%Y-%m-%d') END AS DATE) AS ds,
           CASE WHEN regexp_full_match(
               s, '(\$?[+-]?|[+-]\$)((\d{1,3}(,\d{3})+|\d+)(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
               THEN TRY_CAST(replace(replace(s, '$', ''), ',', '') AS DOUBLE) END AS x
    FROM once),
finite AS (SELECT *, CASE WHEN isfinite(x) THEN x END AS amount FROM typed)
SELECT row_id, n_copies, ds, amount, CASE
    WHEN ds IS NULL OR amount IS NULL THEN 'rejected'
    WHEN regexp_full_match(d, '\d{2}-\d{2}-\d{4}') AND NOT regexp_matches(s, '[$,]') THEN 'clean'
    ELSE 'repaired' END AS status
FROM finite
"""

FORECAST_STORE_CONTENTS_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT 'features' AS table_name, series_id, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_models,
       min(ds) AS first_day, max(ds) AS last_day FROM features GROUP BY series_id
UNION ALL
SELECT 'forecasts', series_id, count(*), count(DISTINCT model_version), min(ds), max(ds)
FROM forecast_log GROUP BY series_id
UNION ALL
SELECT 'metrics_monitoring', series_id, count(*), count(DISTINCT model_version), min(window_start), max(window_end)
FROM metric_log GROUP BY series_id
"""
