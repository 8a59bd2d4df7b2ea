"""Repaired sales lines, against reference SQL and made-up texts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from tillcast.plans import line_repair, sales_sql
from tillcast.sources.tables import current_table


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_repair_matches_reference_sql(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    usable, rejected = str(tmp_path / "lines"), str(tmp_path / "rejected")
    got = line_repair.sales_lines_repair(spark, tables_dir, usable, rejected)
    assert_matches_sql(got, sales_sql.SALES_LINES_REPAIR_SQL, tables_dir)
    raw = spark.read.parquet(f"{tables_dir}/store_orders.parquet")
    kept, quarantine = current_table(spark, usable), current_table(spark, rejected)
    assert kept.count() + quarantine.count() == raw.select("row_id").distinct().count()
    assert kept.where("ds IS NULL OR amount IS NULL").count() == 0
    assert quarantine.exceptAll(raw.select(*quarantine.columns)).count() == 0


def test_ways_to_write_amounts_and_dates(spark):
    amounts = {"$1,234.5": 1234.5, "-$3": -3.0, "$-3": -3.0, "1,000,000": 1e6, "1e3": 1000.0, "$.5": 0.5, "7.": 7.0,
               "12,34": None, "1234,567": None, "$$1": None, "-$-1": None, "1e999": None, "NaN": None, "": None,
               "1.5,000": None, "$": None, "1 000": None}
    days = {"1-2-2017": dt.date(2017, 2, 1), "01/12/2017": dt.date(2017, 12, 1), "2016-2-29": dt.date(2016, 2, 29),
            "30-02-2017": None, "2017/01/02": None, "1-2/2017": None, "1-2-17": None, "13-13-2017": None}
    for want, read in ((amounts, line_repair.readable_amount), (days, line_repair.readable_date)):
        texts = spark.createDataFrame([(t,) for t in want], "t string")
        assert {r.t: r.value for r in texts.select("t", read(F.col("t")).alias("value")).collect()} == want
