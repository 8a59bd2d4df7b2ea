"""Streaming jobs against their batch counterparts, with a restart between two landings."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tillcast.plans import customers_sql
from tillcast.sources.tables import read_raw
from tillcast.streaming import rfm_stream


def _land_in_two_halves(spark, odd_dir, table, source, order_col, run_stream):
    raw = read_raw(spark, odd_dir, table)
    order = F.col(order_col)
    if dict(raw.dtypes)[order_col].startswith("timestamp"):
        order = F.unix_micros(order.cast("timestamp"))
    raw = raw.withColumn("_o", order.cast("double"))
    mid = raw.agg(F.percentile_approx("_o", 0.5)).first()[0]
    halves = [raw.where(F.col("_o") <= mid), raw.where((F.col("_o") > mid) | F.col("_o").isNull())]
    for half in halves:
        half.drop("_o").repartition(2).write.mode("append").parquet(source)
        run_stream().awaitTermination()


def test_rfm_stream_survives_restart(spark, odd_dir, tmp_path):
    source, state, ckpt = (str(tmp_path / n) for n in ("landing", "state", "checkpoint"))

    def run():
        lines = rfm_stream.retail_line_stream(spark, source)
        return rfm_stream.start_rfm(lines, state, ckpt)

    _land_in_two_halves(spark, odd_dir, "retail_lines", source, "invoice_date", run)
    assert_matches_sql(rfm_stream.rfm_table(spark, state), customers_sql.RETAIL_RFM_SQL, odd_dir)
