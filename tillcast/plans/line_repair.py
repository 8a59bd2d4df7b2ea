"""Recovery of sales lines that the daily totals would drop or count twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.parsing import DAY_FIRST_PATTERN, decimal_number, strict_date, stripped
from tillcast.plans.sales import sales_lines
from tillcast.session import run_folder
from tillcast.sources.tables import replace_table, stored

# Ways to write a date, each with the pattern that its text must match.
DATE_FORMATS = {
    "d-M-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
}
# An amount with an optional dollar sign before or after its sign, and commas between groups of three digits.
AMOUNT_PATTERN = r"^(\$?[+-]?|[+-]\$)(\d{1,3}(,\d{3})+(\.\d*)?|\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def readable_date(text: Column) -> Column:
    return F.coalesce(*[strict_date(text, fmt, pattern, True) for fmt, pattern in DATE_FORMATS.items()])


def readable_amount(text: Column) -> Column:
    return decimal_number(F.when(text.rlike(AMOUNT_PATTERN), F.translate(text, "$,", "")), True)


def repaired_lines(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: the line as first delivered (``line``), how often it came (``n_copies``), its
    day and amount where readable, and whether it was clean, repaired or rejected."""
    first = F.min(F.struct("ingested_at", *[c for c in lines.columns if c != "ingested_at"])).alias("line")
    once = lines.groupBy("row_id").agg(F.count("*").alias("n_copies"), first)
    texts = once.withColumn("day_text", stripped("line.order_date")).withColumn("amount_text", stripped("line.sales"))
    clean = F.col("day_text").rlike(DAY_FIRST_PATTERN) & ~F.col("amount_text").rlike("[$,]")
    return (texts.withColumn("ds", readable_date(F.col("day_text")))
            .withColumn("amount", readable_amount(F.col("amount_text")))
            .withColumn("status", F.when(F.col("ds").isNull() | F.col("amount").isNull(), "rejected")
                        .when(clean, "clean").otherwise("repaired"))
            .drop("day_text", "amount_text"))


def sales_lines_repair(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Write each usable sales line once, with its day and amount typed, and the rejected ones as they
    came to a quarantine table; return what became of every line."""
    folder = run_folder(spark, "line_repair")
    raw = sales_lines(spark, tables_dir)
    lines, rejected = stored(repaired_lines(raw)), F.col("status") == "rejected"
    others = [F.col("line")[c].alias(c) for c in raw.columns if c not in ("order_date", "sales")]
    replace_table(lines.where(~rejected).select(*others, "ds", "amount", "status"), out_path or f"{folder}/lines")
    replace_table(lines.where(rejected).select(*[F.col("line")[c].alias(c) for c in raw.columns]),
                  quarantine_path or f"{folder}/quarantine")
    return lines.select("row_id", "n_copies", "ds", "amount", "status")
