"""Raw inputs whose columns differ from the declared ones, and tables that are written again."""

import shutil

import pytest

from tillcast.plans import customers, sales
from tillcast.sources.tables import current_table, read_raw, replace_table


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_padded_names_are_stripped(spark, small_dir, tmp_path):
    lines = read_raw(spark, small_dir, "store_orders")
    folder = write(lines.withColumnRenamed("sales", " sales "), tmp_path, "store_orders")
    assert sorted(sales.global_daily(spark, folder).collect()) == sorted(
        sales.global_daily(spark, small_dir).collect())


def test_a_missing_column_fails_by_its_name(spark, small_dir, tmp_path):
    folder = write(read_raw(spark, small_dir, "store_orders").drop("sales"), tmp_path, "store_orders")
    with pytest.raises(Exception, match="sales"):
        sales.global_daily(spark, folder).collect()


def test_a_column_of_another_type_is_refused(spark, tmp_path):
    folder = write(spark.sql("select 1L user_id, 'high' p_churn, 2.0D clv"), tmp_path, "score_sheet")
    with pytest.raises(TypeError, match="p_churn"):
        read_raw(spark, folder, "score_sheet")


def test_subscribers_without_charges_are_kept(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir, "subscribers")
    folder = write(raw.drop("total_charges").selectExpr("*", "1 extra"), tmp_path, "subscribers")
    assert customers.clean_subscribers(spark, folder).count() == raw.count()
    roles = {r.column_name: r.role for r in customers.subscriber_column_roles(spark, folder).collect()}
    assert roles["extra"] == "numeric" and "total_charges" not in roles


def test_added_columns_count(spark, small_dir, tmp_path):
    folder = shutil.copytree(small_dir, tmp_path / "tables")
    write(read_raw(spark, small_dir, "retail_lines").selectExpr("*", "null note"),
          tmp_path / "new", "retail_lines")
    raw = read_raw(spark, str(tmp_path / "new"), "retail_lines")
    assert "note" in raw.columns
    shape = {r.table_name: r.n_columns for r in customers.table_shape(spark, str(folder)).collect()}
    assert shape["retail_lines"] == len(raw.columns) - 1


def test_csv_extract(spark, tmp_path):
    # Made-up invoice lines, written as the shops' Latin-1 files are.
    (tmp_path / "retail_lines.csv").write_bytes(
        "invoice, quantity ,price,customer_id,description\n1,2,1.5,7,Café\n".encode("latin-1"))
    row = read_raw(spark, str(tmp_path), "retail_lines").first()
    assert (row.invoice, row.quantity, row.price, row.description) == ("1", 2, 1.5, "Café")


def test_a_table_written_again_shows_the_second_result(spark, small_dir, odd_dir, tmp_path):
    path = str(tmp_path / "rfm")
    first = customers.retail_rfm_build(spark, small_dir, out_path=path)
    n = first.count()
    second = customers.retail_rfm_build(spark, odd_dir, out_path=path)
    assert sorted(current_table(spark, path).collect()) == sorted(second.collect())
    assert first.count() == n  # a reader of the earlier version can go on
    with pytest.raises(FileNotFoundError):
        current_table(spark, str(tmp_path / "none"))
    assert replace_table(spark.range(3), path).count() == current_table(spark, path).count() == 3


def test_csv_text_comes_back_as_written(spark, tmp_path):
    # Made-up lines with quotes, commas and line breaks inside values.
    (tmp_path / "retail_lines.csv").write_text(
        'invoice,quantity,description\n"7",12,"a ""big"" cup, red"\n8,3," two\nlines "\n9,,""\n', "latin-1")
    rows = read_raw(spark, str(tmp_path), "retail_lines").collect()
    assert [r.description for r in rows] == ['a "big" cup, red', " two\nlines ", None]
    assert [r.quantity for r in rows] == [12, 3, None]
