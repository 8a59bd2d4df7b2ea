"""Customer-side preparation: clean subscribers, label and encode them, build retail RFM
(recency, frequency, monetary), clean the experiment table, and profile the raw inputs.

Cleaning rules never fail a job on a bad value: unreadable text becomes NULL (and the row is
dropped where the rule says so) or 0 (experiment features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tillcast.functions.parsing import decimal_number, number_or_zero
from tillcast.operators import profiling
from tillcast.operators.evaluation import ranking_quality
from tillcast.operators.ordering import running_totals
from tillcast.operators.sampling import random_split, sample_exact, stratified_split
from tillcast.session import ensure_checkpoint_dir, run_folder
from tillcast.sources.schemas import RAW_TABLES
from tillcast.sources.tables import read_raw, replace_table

KEY = "customer_code"
LABEL_SOURCE = "churn"
EXPERIMENT_CAP = 8_000_000
SEED = 42
HOLDOUT = 0.2


# ---------------------------------------------------------------- subscribers

def clean_subscriber_frame(raw: DataFrame) -> DataFrame:
    """Total charges as a double, rows whose charges do not parse dropped. Applies only to the
    columns present; the subscriber key is kept as the row key, outside the features."""
    out = raw
    if "total_charges" in out.columns:
        out = (out.withColumn("total_charges", decimal_number("total_charges"))
               .where(F.col("total_charges").isNotNull()))
    return out


def clean_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_subscriber_frame(read_raw(spark, tables_dir, "subscribers"))


def encode_label(df: DataFrame, source: str = LABEL_SOURCE, label: str = "label") -> DataFrame:
    """1 for exactly 'Yes', 0 for exactly 'No'; any other value drops the row."""
    value = F.when(F.col(source) == "Yes", 1).when(F.col(source) == "No", 0)
    return df.withColumn(label, value.cast("int")).where(F.col(label).isNotNull())


def labelled_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_label(clean_subscribers(spark, tables_dir))


def feature_columns(df: DataFrame, exclude=(KEY, LABEL_SOURCE, "label")) -> list[tuple[str, str]]:
    """(name, role) of each feature column in table order: numbers are 'numeric', text and
    booleans 'categorical'; other types are not features."""
    roles = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NumericType):
            roles.append((f.name, "numeric"))
        elif isinstance(f.dataType, (StringType, BooleanType)):
            roles.append((f.name, "categorical"))
    return roles


def subscriber_clean(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the subscriber file and write the clean table (replacing an earlier one)."""
    out_path = out_path or f"{run_folder(spark, 'subscribers')}/clean"
    return replace_table(clean_subscribers(spark, tables_dir), out_path)


def churn_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_subscribers(spark, tables_dir).select(KEY, "label")


def subscriber_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of every feature column of the clean subscriber table, from its schema."""
    clean = clean_subscribers(spark, tables_dir)
    types = {f.name: f.dataType.simpleString() for f in clean.schema.fields}
    rows = [(name, i + 1, types[name], role)
            for i, (name, role) in enumerate(feature_columns(clean))]
    return spark.createDataFrame(
        rows, "column_name string, ordinal int, data_type string, role string")


def class_weights(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Balanced logistic weights n / (2 n_c), and boosting weights 1 and n_0 / n_1."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per class: the whole-table window runs on at most two rows.
    every = Window.partitionBy()
    n = F.sum("n_rows").over(every)
    n0 = F.sum(F.when(F.col(label) == 0, F.col("n_rows"))).over(every)
    n1 = F.sum(F.when(F.col(label) == 1, F.col("n_rows"))).over(every)
    return counts.select(
        label, "n_rows",
        (n / (2.0 * F.col("n_rows"))).alias("logistic_weight"),
        F.when(F.col(label) == 0, F.lit(1.0)).otherwise(n0 / n1).alias("boosted_weight"))


def churn_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_weights(labelled_subscribers(spark, tables_dir))


def standardize_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (deviation 0 or undefined becomes 1).
    One aggregate row reaches the driver: the fitted parameters."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    stats = {}
    for c in columns:
        mean, dev = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (mean if mean is not None else 0.0, dev if dev else 1.0)
    return stats


def subscriber_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_subscribers(spark, tables_dir)
    numeric = [c for c, role in feature_columns(clean) if role == "numeric"]
    stats = standardize_stats(clean, numeric)
    return clean.select(KEY, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_z")
                               for c, (m, s) in stats.items()])


def category_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str | None]]:
    """Distinct values per column in code-point order, NULL last: the encoder's vocabulary.
    The vocabulary (not the rows) is brought to the driver, as an indexer fit does."""
    parts = [df.select(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")).distinct()
             for c in columns]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    found: dict[str, list[str | None]] = {c: [] for c in columns}
    for r in levels.collect():
        found[r.c].append(r.v)
    return {c: sorted([v for v in vals if v is not None]) + ([None] if None in vals else [])
            for c, vals in found.items()}


def subscriber_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator per category seen, in long form: a row per subscriber and indicator."""
    clean = clean_subscribers(spark, tables_dir)
    text = [c for c, role in feature_columns(clean) if role == "categorical"]
    levels = category_levels(clean, text)
    cells, position = [], 0
    for c in text:
        for v in levels[c]:
            position += 1
            hit = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
            cells.append(F.struct(
                F.lit(c).alias("column_name"), F.lit(v).cast("string").alias("category"),
                F.lit(position).alias("position"),
                F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value")))
    return clean.select(KEY, F.explode(F.array(*cells)).alias("_i")).select(
        KEY, "_i.column_name", "_i.category", "_i.position", "_i.value")


def churn_score_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area, average precision and top-20% precision of monthly charges as a churn score,
    per contract and over all rows ('ALL')."""
    rows = labelled_subscribers(spark, tables_dir).select(
        KEY, "label", F.col("monthly_charges").alias("score"), "contract")
    both = rows.unionByName(rows.withColumn("contract", F.lit("ALL")))
    q = ranking_quality(both, "label", "score", KEY, "contract", HOLDOUT)
    return q.select("contract", "n_rows", "n_positive", "roc_auc", "average_precision",
                    F.col("precision_at_top").alias("precision_at_20"))


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = labelled_subscribers(spark, tables_dir).select(KEY, "label")
    return stratified_split(labelled, [KEY], "label", HOLDOUT, SEED).select(KEY, "label", "split")


# ---------------------------------------------------------------- retail RFM

def counted_retail_lines(raw: DataFrame) -> DataFrame:
    """Lines of real sales: invoice not starting with upper-case 'C' (NULL invoices count),
    positive quantity, known customer. Adds ``value = quantity * price``."""
    not_cancelled = F.coalesce(~F.col("invoice").startswith("C"), F.lit(True))
    return (raw.where(not_cancelled & (F.col("quantity") > 0) & F.col("customer_id").isNotNull())
            .withColumn("value", F.col("quantity") * F.col("price")))


def rfm_frame(lines: DataFrame, approximate: bool = False) -> DataFrame:
    """Recency (whole days from the customer's last purchase to the latest purchase overall plus
    one day), distinct invoices, and total value per customer.

    The reference time is a scalar subquery over the stored per-customer maxima: no cross join
    and no driver round trip. ``approximate`` counts invoices with a HyperLogLog sketch (below 1%
    relative standard error) for tables where exact distinct counts per customer are too costly.
    The sketch starts small, so customers with few invoices cost little."""
    invoices = (F.hll_sketch_estimate(F.hll_sketch_agg("invoice", 14)).alias("frequency") if approximate
                else F.count_distinct("invoice").alias("frequency"))
    per_customer = lines.groupBy("customer_id").agg(
        F.max("invoice_date").alias("_last"), invoices, F.sum("value").alias("monetary"))
    # One row per customer, read twice (per-customer recency and the overall reference time):
    # stored once so the lines are scanned and aggregated once.
    ensure_checkpoint_dir(lines.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    reference = per_customer.select(F.max("_last") + F.expr("INTERVAL 1 DAY")).scalar()
    return per_customer.select(
        "customer_id", F.timestamp_diff("DAY", F.col("_last"), reference).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"), "monetary")


def retail_rfm(spark: SparkSession, tables_dir: str, approximate: bool = False) -> DataFrame:
    raw = read_raw(spark, tables_dir, "retail_lines").select(
        "invoice", "quantity", "invoice_date", "price", "customer_id")
    return rfm_frame(counted_retail_lines(raw), approximate)


def retail_rfm_build(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the RFM table and write it (replacing an earlier one)."""
    out_path = out_path or f"{run_folder(spark, 'rfm')}/rfm"
    return replace_table(retail_rfm(spark, tables_dir), out_path)


def rfm_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = retail_rfm(spark, tables_dir, approximate=True)
    return rfm.select("customer_id", "recency", F.col("frequency").alias("frequency_approx"),
                      "monetary")


def random_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_split(retail_rfm(spark, tables_dir), ["customer_id"], HOLDOUT, SEED).select(
        "customer_id", "split")


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(retail_rfm(spark, tables_dir), ["recency", "frequency", "monetary"])


def describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, tables_dir, "retail_lines")
    return profiling.describe_approx(raw, ["quantity", "price"])


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_counts(read_raw(spark, tables_dir, "retail_lines"))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of every raw input."""
    parts = []
    for name in RAW_TABLES:
        df = read_raw(spark, tables_dir, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- experiment

def clean_experiment_frame(raw: DataFrame, key: str = "trial_id") -> DataFrame:
    """Every column whose name starts with 'f' as a double (failures 0), then treatment and
    conversion; other columns dropped."""
    fcols = [f for f in raw.schema.fields if f.name.startswith("f")]
    keep = [F.col(key)] if key in raw.columns else []
    return raw.select(*keep, *[number_or_zero(f.name, f.dataType).alias(f.name) for f in fcols],
                      F.col("treatment").cast("int"), F.col("conversion").cast("int"))


def experiment_ingest(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      cap: int | None = EXPERIMENT_CAP) -> DataFrame:
    """Clean the experiment table and write it, keeping the ``cap`` smallest trial ids when
    there are more rows (the table is written whatever its size)."""
    cleaned = clean_experiment_frame(read_raw(spark, tables_dir, "uplift_trials"))
    if cap is not None and cleaned.count() > cap:
        cleaned = running_totals(cleaned, ["trial_id"], position="_pos").where(
            F.col("_pos") <= cap).drop("_pos")
    out_path = out_path or f"{run_folder(spark, 'experiment')}/clean"
    return replace_table(cleaned, out_path)


def trial_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(read_raw(spark, tables_dir, "uplift_trials"),
                                  ["treatment", "conversion"])


def sample_rows_exact(spark: SparkSession, tables_dir: str, n: int = 1000,
                      seed: int = SEED) -> DataFrame:
    return sample_exact(read_raw(spark, tables_dir, "uplift_trials"), n, ["trial_id"], seed)
