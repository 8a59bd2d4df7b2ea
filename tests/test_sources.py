"""Sources: CSV extracts with a declared schema and Latin-1 text, and the snapshot upsert."""

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tillcast.sources.tables import LATIN_1, read_csv, strip_column_names
from tillcast.sources.upsert import upsert_snapshot


def test_latin1_csv_with_declared_schema(spark, tmp_path):
    path = tmp_path / "lines.csv"
    # Made-up invoice lines with padded headers and an accented description.
    text = " Invoice ,Description,Quantity,InvoiceDate,Price,Customer ID\n" \
           "536365,Crème brûlée set,6,2022-12-01 08:26:00,2.55,17850\n" \
           "C536379,Discount,-1,2022-12-01 09:41:00,27.5,\n"
    path.write_bytes(text.encode(LATIN_1))
    schema = StructType([StructField(n, t) for n, t in (
        (" Invoice ", StringType()), ("Description", StringType()), ("Quantity", LongType()),
        ("InvoiceDate", TimestampNTZType()), ("Price", DoubleType()),
        ("Customer ID", LongType()))])
    df = strip_column_names(read_csv(spark, str(path), schema, encoding=LATIN_1))
    rows = df.orderBy("Invoice").collect()
    assert df.columns[0] == "Invoice"
    assert rows[0].Description == "Crème brûlée set" and rows[0].Quantity == 6
    assert rows[1]["Customer ID"] is None


def test_upsert_snapshot(spark, tmp_path):
    # Made-up keyed rows.
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    target.write.parquet(str(tmp_path / "v1"))
    source = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    merged = upsert_snapshot(str(tmp_path / "v1"), source, ["k"], str(tmp_path / "v2"))
    assert {r.k: r.v for r in merged.collect()} == {"a": 1, "b": 3, "c": 4}
    again = upsert_snapshot(str(tmp_path / "v2"), source, ["k"], str(tmp_path / "v3"))
    assert {r.k: r.v for r in again.collect()} == {"a": 1, "b": 3, "c": 4}
    assert spark.read.parquet(str(tmp_path / "v1")).count() == 2
