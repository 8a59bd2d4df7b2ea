"""Reference SQL (DuckDB dialect) for the customer preparation jobs, used by the test suite."""

NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

CLEAN_SUBSCRIBERS_CTES = r"""
stripped AS (SELECT *, regexp_replace(total_charges, '^\s+|\s+$', '', 'g') AS tc FROM subscribers),
clean AS (
    SELECT customer_code, gender, senior_citizen, partner, dependents, tenure, phone_service,
           multiple_lines, internet_service, online_security, online_backup, device_protection,
           tech_support, streaming_tv, streaming_movies, contract, paperless_billing,
           payment_method, monthly_charges, TRY_CAST(tc AS DOUBLE) AS total_charges, churn
    FROM stripped
    WHERE regexp_full_match(tc, """ + NUMBER_PATTERN + r""")
      AND isfinite(TRY_CAST(tc AS DOUBLE))),
labelled AS (
    SELECT *, CAST(CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label
    FROM clean WHERE churn IN ('Yes', 'No'))
"""

SUBSCRIBER_CLEAN_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + "SELECT * FROM clean"

CHURN_LABEL_ENCODING_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + \
    "SELECT customer_code, label FROM labelled"

CHURN_CLASS_WEIGHTS_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + """,
counts AS (SELECT label, count(*) AS n_rows FROM labelled GROUP BY label)
SELECT label, n_rows,
       (SELECT sum(n_rows) FROM counts) / (2.0 * n_rows) AS logistic_weight,
       CASE WHEN label = 0 THEN 1.0
            ELSE (SELECT n_rows FROM counts WHERE label = 0) / n_rows END AS boosted_weight
FROM counts
"""

SUBSCRIBER_STANDARDIZE_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + """,
s AS (
    SELECT avg(senior_citizen) AS m1, stddev_pop(senior_citizen) AS s1,
           avg(tenure) AS m2, stddev_pop(tenure) AS s2,
           avg(monthly_charges) AS m3, stddev_pop(monthly_charges) AS s3,
           avg(total_charges) AS m4, stddev_pop(total_charges) AS s4
    FROM clean)
SELECT customer_code,
       (senior_citizen - m1) / CASE WHEN coalesce(s1, 0) = 0 THEN 1 ELSE s1 END AS senior_citizen_z,
       (tenure - m2) / CASE WHEN coalesce(s2, 0) = 0 THEN 1 ELSE s2 END AS tenure_z,
       (monthly_charges - m3) / CASE WHEN coalesce(s3, 0) = 0 THEN 1 ELSE s3 END
           AS monthly_charges_z,
       (total_charges - m4) / CASE WHEN coalesce(s4, 0) = 0 THEN 1 ELSE s4 END AS total_charges_z
FROM clean, s
"""

_TEXT_COLUMNS = ["gender", "partner", "dependents", "phone_service", "multiple_lines",
                 "internet_service", "online_security", "online_backup", "device_protection",
                 "tech_support", "streaming_tv", "streaming_movies", "contract",
                 "paperless_billing", "payment_method"]

SUBSCRIBER_ONE_HOT_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + """,
cols AS (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', {i})" for i, c in enumerate(_TEXT_COLUMNS)) + """) t(column_name, col_ord)),
txt AS (SELECT customer_code, """ + ", ".join(_TEXT_COLUMNS) + """ FROM clean),
cells AS (
    SELECT * FROM txt UNPIVOT INCLUDE NULLS (category FOR column_name IN (""" + ", ".join(
    _TEXT_COLUMNS) + """))),
levels AS (
    SELECT column_name, category,
           CAST(row_number() OVER (ORDER BY col_ord, category NULLS LAST) AS INTEGER) AS position
    FROM (SELECT DISTINCT column_name, category FROM cells) JOIN cols USING (column_name))
SELECT c.customer_code, l.column_name, l.category, l.position,
       CASE WHEN c.category IS NOT DISTINCT FROM l.category THEN 1.0 ELSE 0.0 END AS value
FROM cells c JOIN levels l ON c.column_name = l.column_name
"""

CHURN_SCORE_EVALUATION_SQL = "WITH " + CLEAN_SUBSCRIBERS_CTES + """,
rows AS (
    SELECT contract, customer_code, label, monthly_charges AS score FROM labelled
    UNION ALL
    SELECT 'ALL', customer_code, label, monthly_charges FROM labelled),
totals AS (
    SELECT contract, count(*) AS n_rows, sum(label) AS n_positive FROM rows GROUP BY contract),
levels AS (
    SELECT contract, score, sum(label) AS pos, count(*) - sum(label) AS neg
    FROM rows GROUP BY contract, score),
cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
    FROM levels WINDOW w AS (PARTITION BY contract ORDER BY score DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
curve AS (
    SELECT c.contract,
           sum(pos * (t.n_rows - t.n_positive - fp + neg / 2.0))
               / (max(t.n_positive) * (max(t.n_rows) - max(t.n_positive))) AS roc_auc,
           sum(pos / t.n_positive * tp / (tp + fp)) AS average_precision
    FROM cum c JOIN totals t USING (contract) GROUP BY c.contract),
ranked AS (
    SELECT contract, label, row_number() OVER (PARTITION BY contract
                                               ORDER BY score DESC, customer_code) AS r,
           count(*) OVER (PARTITION BY contract) AS m
    FROM rows),
top AS (SELECT contract, avg(label) AS precision_at_20 FROM ranked
        WHERE r <= ceil(0.2 * m) GROUP BY contract)
SELECT t.contract, t.n_rows, CAST(t.n_positive AS BIGINT) AS n_positive,
       CASE WHEN t.n_positive > 0 AND t.n_rows > t.n_positive THEN roc_auc END AS roc_auc,
       CASE WHEN t.n_positive > 0 AND t.n_rows > t.n_positive THEN average_precision END
           AS average_precision,
       precision_at_20
FROM totals t JOIN curve USING (contract) JOIN top USING (contract)
"""

RFM_CTES = r"""
counted AS (
    SELECT *, quantity * price AS value FROM retail_lines
    WHERE (invoice IS NULL OR NOT starts_with(invoice, 'C')) AND quantity > 0
      AND customer_id IS NOT NULL),
per_customer AS (
    SELECT customer_id, max(invoice_date) AS last, count(DISTINCT invoice) AS frequency,
           sum(value) AS monetary
    FROM counted GROUP BY customer_id),
rfm AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT max(last) FROM per_customer) + INTERVAL 1 DAY)
                       - epoch_us(last)) / 86400000000) AS BIGINT) AS recency,
           frequency, monetary
    FROM per_customer)
"""

RETAIL_RFM_SQL = "WITH " + RFM_CTES + "SELECT * FROM rfm"

DESCRIBE_COLUMNS_SQL = "WITH " + RFM_CTES + """,
w AS (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
              monetary FROM rfm),
v AS (SELECT * FROM w UNPIVOT (value FOR column_name IN (recency, frequency, monetary)))
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY column_name
"""

_RETAIL_COLUMNS = [("invoice", False), ("stock_code", False), ("description", False),
                   ("quantity", False), ("invoice_date", False), ("price", True),
                   ("customer_id", False), ("country", False)]

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if is_float else "") +
    ") AS n_missing FROM retail_lines"
    for i, (c, is_float) in enumerate(_RETAIL_COLUMNS))

_TABLE_COLUMNS = {"store_orders": 21, "retail_lines": 8, "subscribers": 21, "uplift_trials": 17,
                  "forecast_log": 5, "metric_log": 8, "score_sheet": 4}

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {n} AS n_columns FROM {t}"
    for t, n in _TABLE_COLUMNS.items())

TRIAL_VALUE_COUNTS_SQL = """
SELECT * FROM (
    SELECT 'treatment' AS column_name, treatment AS value, count(*) AS n_rows, 0 AS o
    FROM uplift_trials WHERE treatment IS NOT NULL GROUP BY treatment
    UNION ALL
    SELECT 'conversion', conversion, count(*), 1
    FROM uplift_trials WHERE conversion IS NOT NULL GROUP BY conversion)
ORDER BY o, n_rows DESC, value
"""


def _f_number(c: str, text: bool) -> str:
    if not text:
        return f"coalesce(CASE WHEN isfinite({c}) THEN {c} END, 0.0) AS {c}"
    s = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, {NUMBER_PATTERN}) "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) "
            f"ELSE 0.0 END AS {c}")


EXPERIMENT_INGEST_SQL = "SELECT trial_id, " + ", ".join(
    [_f_number(f"f{i}", False) for i in range(10)] + [_f_number("f10", True),
                                                      _f_number("f11", True)]) + \
    ", treatment, conversion FROM uplift_trials"

# Column roles of the clean subscriber table (total_charges becomes a double when cleaned),
# with DuckDB type names mapped to Spark's.
SUBSCRIBER_COLUMN_ROLES_SQL = """
SELECT column_name,
       CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS ordinal,
       CASE WHEN column_name = 'total_charges' THEN 'double'
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'DOUBLE' THEN 'double'
            WHEN data_type = 'BOOLEAN' THEN 'boolean' END AS data_type,
       CASE WHEN column_name = 'total_charges'
              OR data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            ELSE 'categorical' END AS role
FROM information_schema.columns
WHERE table_name = 'subscribers' AND column_name NOT IN ('customer_code', 'churn')
"""

RETAIL_RETURNS_SQL = r"""
WITH changes AS (
    SELECT customer_id, lower(regexp_replace(stock_code, '^\s+|\s+$', '', 'g')) AS product, invoice_date,
           quantity < 0 AS returned, CASE WHEN quantity > 0 THEN price END AS price, sum(quantity) AS q
    FROM retail_lines
    WHERE customer_id IS NOT NULL AND (quantity > 0 AND NOT coalesce(starts_with(invoice, 'C'), false)
                                       OR quantity < 0 AND starts_with(lower(invoice), 'c'))
    GROUP BY ALL),
sums AS (
    SELECT *, sum(q) OVER (PARTITION BY customer_id, product ORDER BY invoice_date, returned, price
                           ROWS UNBOUNDED PRECEDING) AS s FROM changes),
heights AS (
    SELECT *, s - least(0, min(s) OVER (PARTITION BY customer_id, product ORDER BY invoice_date, returned, price
                                        ROWS UNBOUNDED PRECEDING)) AS h FROM sums),
matched AS (
    SELECT *, CASE WHEN returned THEN 0 ELSE q - greatest(0, q - h + min(h) OVER (
        PARTITION BY customer_id, product ORDER BY invoice_date, returned, price
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS taken FROM heights)
SELECT customer_id, coalesce(sum(q * price), 0.0) AS gross_value, CAST(sum(taken) AS BIGINT) AS returned_units,
       coalesce(sum(taken * price), 0.0) AS returned_value,
       CAST(coalesce(sum(-q) FILTER (WHERE returned), 0) - sum(taken) AS BIGINT) AS unmatched_units,
       coalesce(sum(q * price), 0.0) - coalesce(sum(taken * price), 0.0) AS net_value
FROM matched GROUP BY customer_id
"""

SUBSCRIBER_VALUE_SQL = """
WITH counted AS (SELECT * FROM subscribers WHERE churn IN ('Yes', 'No')),
months AS (
    SELECT contract, max(tenure) AS longest, unnest(generate_series(0, max(tenure) + 12)) AS k
    FROM counted GROUP BY contract),
losses AS (
    SELECT contract, k, CASE
        WHEN k > any_value(longest) THEN count(*) FILTER (WHERE churn = 'Yes') / sum(tenure + 1)
        ELSE count(*) FILTER (WHERE churn = 'Yes' AND tenure = k) / count(*) FILTER (WHERE tenure >= k) END AS loss
    FROM months JOIN counted USING (contract) GROUP BY contract, k),
stays AS (
    SELECT a.contract, a.tenure, product(1 - loss) OVER (PARTITION BY a.contract, a.tenure ORDER BY k) AS stay
    FROM (SELECT DISTINCT contract, tenure FROM counted WHERE churn = 'No') a
    JOIN losses l ON a.contract = l.contract AND k BETWEEN a.tenure + 1 AND a.tenure + 12)
SELECT customer_code, c.contract, c.tenure, monthly_charges, min(stay) AS p_stay,
       monthly_charges * sum(stay) AS expected_revenue
FROM counted c JOIN stays s ON c.contract = s.contract AND c.tenure = s.tenure
WHERE churn = 'No' GROUP BY customer_code, c.contract, c.tenure, monthly_charges
"""
