"""Reference SQL (DuckDB dialect) for the targeting jobs, used by the test suite."""

# Score sheet completed with segment and score, and ranked by target score.
SCORED_USERS_CTES = r"""
u AS (
    SELECT user_id, p_churn, clv, uplift,
           CASE WHEN isnan(uplift) THEN NULL ELSE uplift END AS uc
    FROM score_sheet),
scored AS (
    SELECT user_id, p_churn, clv, uplift,
           CASE WHEN uc < 0 THEN 0.0 ELSE uc END AS uplift_positive,
           CASE WHEN uc > 0.05 THEN 'Persuadable' WHEN uc > 0 THEN 'Sure Thing'
                WHEN uc < -0.05 THEN 'Do-Not-Disturb' ELSE 'Lost Cause' END AS uplift_segment,
           p_churn * clv * (CASE WHEN uc < 0 THEN 0.0 ELSE uc END) AS target_score
    FROM u),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY target_score DESC NULLS LAST, user_id) AS target_rank,
           count(*) OVER () AS n
    FROM scored),
defaults AS (
    SELECT * FROM ranked WHERE target_rank <= greatest(1, ceil(n * 20 / 100.0)))
"""

SCORED_USERS_NORMALIZED_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT user_id, p_churn, clv, uplift, uplift_positive, uplift_segment, target_score FROM scored
"""

USER_TARGET_RANKING_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT user_id, target_score, target_rank FROM ranked
"""

CAMPAIGN_VALUE_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT count(*) AS n_users,
       count(*) FILTER (WHERE target_rank <= ceil(n * 0.2)) AS n_targeted,
       coalesce(sum(clv * uplift_positive) FILTER (WHERE target_rank <= ceil(n * 0.2)), 0)
           AS expected_extra_revenue,
       count(*) FILTER (WHERE target_rank <= ceil(n * 0.2)
                        AND uplift_segment = 'Persuadable') AS persuadables,
       count(*) FILTER (WHERE target_rank <= ceil(n * 0.2)
                        AND uplift_segment = 'Do-Not-Disturb') AS do_not_disturb
FROM ranked
"""

CAMPAIGN_SUMMARY_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT count(*) AS n_total, (SELECT count(*) FROM defaults) AS n_targeted,
       coalesce((SELECT sum(clv * uplift_positive) FROM defaults), 0) AS expected_extra_revenue,
       (SELECT avg(clv) FROM defaults) AS avg_clv,
       (SELECT avg(p_churn) FROM defaults) AS avg_p_churn,
       100.0 * (SELECT count(*) FROM defaults) / count(*) AS targeted_pct
FROM ranked
"""

CAMPAIGN_TARGETS_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT user_id, p_churn, clv, uplift, uplift_segment, target_score, target_rank FROM defaults
"""

PORTFOLIO_OVERVIEW_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT count(*) AS n_users, avg(clv) AS avg_clv, avg(p_churn) AS avg_p_churn,
       count(*) FILTER (WHERE uplift_segment = 'Persuadable') AS persuadables,
       count(*) FILTER (WHERE uplift_segment = 'Do-Not-Disturb') AS do_not_disturb,
       count(DISTINCT uplift_segment) AS n_segments
FROM scored
"""

SEGMENT_COUNTS_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT 'all' AS scope, uplift_segment, count(*) AS n_users FROM scored GROUP BY uplift_segment
UNION ALL
SELECT 'targeted', uplift_segment, count(*) FROM defaults GROUP BY uplift_segment
"""

DISTINCT_SEGMENTS_SQL = "WITH " + SCORED_USERS_CTES + """
SELECT uplift_segment, CAST(row_number() OVER (ORDER BY uplift_segment) AS INTEGER) AS position
FROM (SELECT DISTINCT uplift_segment FROM scored)
"""

CAMPAIGN_PCT_SWEEP_SQL = "WITH " + SCORED_USERS_CTES + """,
shares AS (SELECT CAST(p AS INTEGER) AS top_pct FROM range(1, 51) t(p))
SELECT top_pct, max(n) AS n_total,
       count(*) AS n_targeted,
       coalesce(sum(clv * uplift_positive), 0) AS expected_extra_revenue,
       avg(clv) AS avg_clv, avg(p_churn) AS avg_p_churn,
       100.0 * count(*) / max(n) AS targeted_pct
FROM shares JOIN ranked ON target_rank <= greatest(1, ceil(n * top_pct / 100.0))
GROUP BY top_pct
"""
