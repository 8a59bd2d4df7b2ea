"""Reference SQL (DuckDB dialect) for the log reports, used by the test suite."""

from tillcast.plans.sales_sql import SALES_SERIES_CTES

MODEL_COMPARISON_SQL = """
SELECT model_version, avg(mae) AS mae, avg(mape) AS mape FROM metric_log
WHERE series_id = 'GLOBAL' AND model_version IN ('baseline_v1', 'xgb_v1')
GROUP BY model_version ORDER BY model_version
"""

LATEST_METRICS_SQL = """
WITH ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY scope ORDER BY created_at DESC, window_start DESC,
                           run_id, series_id, model_version, window_end DESC, mae, mape) AS rn
    FROM (SELECT 'series' AS scope, * FROM metric_log WHERE series_id = 'GLOBAL'
          UNION ALL
          SELECT 'monitor' AS scope, * FROM metric_log WHERE model_version = 'monitor_v1'))
SELECT scope, CAST(rn AS INTEGER) AS position, run_id, series_id, window_start, window_end,
       mae, mape, model_version, created_at
FROM ordered WHERE rn <= 50
"""

BACKTEST_SUMMARY_SQL = """
SELECT run_id, model_version, avg(mae) AS avg_mae, avg(mape) AS avg_mape, count(*) AS n_windows
FROM metric_log GROUP BY run_id, model_version
"""

FORECAST_ACCURACY_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT f.series_id, f.model_version, count(*) AS n_pairs, avg(abs(a.y - f.yhat)) AS mae,
       100 * avg(abs(a.y - f.yhat) / abs(CASE WHEN a.y = 0 THEN 1 ELSE a.y END)) AS mape
FROM forecast_log f JOIN features a ON f.series_id = a.series_id AND f.ds = a.ds
GROUP BY f.series_id, f.model_version
"""

LATEST_FORECAST_DEDUP_SQL = """
SELECT series_id, ds, model_version, arg_max(yhat, (created_at, yhat)) AS yhat,
       max(created_at) AS created_at
FROM forecast_log GROUP BY series_id, ds, model_version
"""

_HORIZON_CTES = SALES_SERIES_CTES + """,
g AS (SELECT ds, y FROM features WHERE series_id = 'GLOBAL'),
lastday AS (SELECT max(ds) AS last FROM g),
win AS (
    SELECT f.ds, f.yhat, f.model_version FROM forecast_log f, lastday
    WHERE f.series_id = 'GLOBAL' AND f.ds BETWEEN last + 1 AND last + 14),
wide AS (
    SELECT coalesce(b.ds, x.ds) AS ds, b.yhat AS yhat_baseline_v1, x.yhat AS yhat_xgb_v1
    FROM (SELECT * FROM win WHERE model_version = 'baseline_v1') b
    FULL OUTER JOIN (SELECT * FROM win WHERE model_version = 'xgb_v1') x ON b.ds = x.ds)
"""

LATEST_FORECAST_TABLE_SQL = "WITH " + _HORIZON_CTES + """
SELECT * FROM (
    SELECT * FROM wide
    ORDER BY ds DESC NULLS LAST, yhat_baseline_v1 DESC NULLS LAST, yhat_xgb_v1 DESC NULLS LAST
    LIMIT 20)
ORDER BY ds NULLS FIRST, yhat_baseline_v1 NULLS FIRST, yhat_xgb_v1 NULLS FIRST
"""

SALES_REPORT_SQL = "WITH " + _HORIZON_CTES + """,
recent AS (SELECT ds, y AS actual FROM g, lastday WHERE ds >= last - 180)
SELECT coalesce(r.ds, w.ds) AS ds, r.actual, w.yhat_baseline_v1, w.yhat_xgb_v1
FROM recent r FULL OUTER JOIN wide w ON r.ds = w.ds
ORDER BY 1
"""

REGION_DRIFT_MONITOR_SQL = "WITH " + SALES_SERIES_CTES + """,
pairs AS (
    SELECT f.series_id, f.model_version AS monitored_model, f.ds, f.created_at, f.yhat, a.y
    FROM forecast_log f JOIN features a ON f.series_id = a.series_id AND f.ds = a.ds),
o AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, monitored_model
                                 ORDER BY ds DESC, created_at DESC, yhat DESC) AS r,
           count(*) OVER (PARTITION BY series_id, monitored_model) AS n,
           abs(y - yhat) AS ae,
           abs(y - yhat) / abs(CASE WHEN y = 0 THEN 1 ELSE y END) AS pe
    FROM pairs),
g AS (
    SELECT series_id, monitored_model,
           CASE WHEN max(n) >= 28 THEN min(ds) FILTER (WHERE r <= 14) ELSE min(ds) END
               AS window_start,
           max(ds) AS window_end,
           CASE WHEN max(n) >= 28 THEN avg(ae) FILTER (WHERE r <= 14) ELSE avg(ae) END
               AS recent_mae,
           100 * CASE WHEN max(n) >= 28 THEN avg(pe) FILTER (WHERE r <= 14) ELSE avg(pe) END
               AS recent_mape,
           CASE WHEN max(n) >= 28 THEN avg(ae) FILTER (WHERE r > 14) ELSE avg(ae) END
               AS older_mae,
           100 * CASE WHEN max(n) >= 28 THEN avg(pe) FILTER (WHERE r > 14) ELSE avg(pe) END
               AS older_mape
    FROM o GROUP BY series_id, monitored_model)
SELECT *, recent_mae / (older_mae + 1e-9) AS mae_drift_ratio,
       recent_mape / (older_mape + 1e-9) AS mape_drift_ratio
FROM g
"""

LATEST_FORECAST_ACCURACY_SQL = "WITH " + SALES_SERIES_CTES + """,
newest AS (
    SELECT series_id, ds, model_version, arg_max(yhat, (created_at, yhat)) AS yhat
    FROM forecast_log GROUP BY series_id, ds, model_version)
SELECT f.series_id, f.model_version, count(*) AS n_pairs, avg(abs(a.y - f.yhat)) AS mae,
       100 * avg(abs(a.y - f.yhat) / abs(CASE WHEN a.y = 0 THEN 1 ELSE a.y END)) AS mape
FROM newest f JOIN features a ON f.series_id = a.series_id AND f.ds = a.ds
GROUP BY f.series_id, f.model_version
"""

REGION_FORECAST_MODEL_TRAIN_SQL = "WITH " + SALES_SERIES_CTES + """
SELECT series_id, CAST(floor(0.8 * count(*)) AS BIGINT) AS train_rows,
       CAST(count(*) - floor(0.8 * count(*)) AS BIGINT) AS valid_rows,
       'xgb_v1' AS model_version
FROM features GROUP BY series_id
"""
