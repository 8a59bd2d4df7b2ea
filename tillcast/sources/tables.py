"""Reading raw extracts and writing tables.

Raw inputs arrive as Parquet or as CSV (the retail file in Latin-1). Either way the file says which
columns there are, and their declared schema says of what type. Derived tables are Parquet. A
rebuild writes a new version of the whole table, which readers then take; logs are appended to;
upserts write a new snapshot (see ``tillcast.sources.upsert``). Nothing here deletes or overwrites
an existing folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, NullType, NumericType, StringType, StructType, TimestampNTZType, TimestampType,
)

from tillcast.sources.schemas import RAW_TABLES
from tillcast.sources.versions import current_version, mark_ready, new_version, path_exists

LATIN_1 = "ISO-8859-1"
#: Extracts whose CSV files are not in UTF-8.
CSV_ENCODINGS = {"retail_lines": LATIN_1}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header, whose values come back as they were written: quotes doubled, and line breaks
    and outer spaces kept. Empty fields are NULL. Columns named in ``schema`` get their types, and a
    value that cannot be read as its type fails the job; others are text. Without a schema the types
    are inferred (slow; prefer a schema).

    As a quoted value may hold line breaks, each file is read by one task: keep a very large extract in
    several files."""
    reader = (spark.read.option("header", True).option("encoding", encoding).option("escape", '"')
              .option("multiLine", True))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    text, types = strip_column_names(reader.csv(path)), {f.name: f.dataType for f in schema}
    return text.select(*[typed_text(c, types.get(c, StringType())) for c in text.columns])


def typed_text(name: str, data_type: DataType) -> Column:
    """A text column in another type; empty text is NULL, and unreadable text raises an error."""
    value = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if isinstance(data_type, StringType):
        return value.alias(name)
    typed = value.try_cast(data_type)
    wrong = F.concat(F.lit(f"column {name} holds no {data_type.simpleString()}: "), value)
    return F.when(value.isNotNull() & typed.isNull(), F.raise_error(wrong).cast(data_type)).otherwise(typed).alias(name)


def _fits(found: DataType, declared: DataType) -> bool:
    """Whether a column of one type can stand for a column declared with the other."""
    numbers, times = NumericType, (DateType, TimestampType, TimestampNTZType)
    return (found == declared or isinstance(found, NullType)
            or isinstance(found, numbers) and isinstance(declared, (numbers, StringType))
            or isinstance(found, times) and isinstance(declared, times))


def with_declared_types(df: DataFrame, declared: StructType) -> DataFrame:
    """The columns of ``df`` with surrounding white space taken off their names, and those that
    ``declared`` names in their declared types. Further columns stay, and missing ones stay
    missing, so a job that needs one fails by its name. A type that cannot stand for the declared
    one raises ``TypeError``."""
    types = {f.name: f.dataType for f in declared}
    df = strip_column_names(df)
    columns = []
    for f in df.schema:
        want = types.get(f.name, f.dataType)
        if not _fits(f.dataType, want):
            raise TypeError(f"column {f.name} is {f.dataType.simpleString()}, "
                            f"expected {want.simpleString()}")
        column = F.col(f"`{f.name}`")
        columns.append(column if f.dataType == want else column.cast(want).alias(f.name))
    return df.select(*columns)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the raw inputs: ``<folder>/<name>.parquet``, or ``<name>.csv`` where only that
    exists. Its columns are those of the file, see ``with_declared_types``."""
    declared, path, text = RAW_TABLES[name], table_path(folder, name), f"{folder.rstrip('/')}/{name}.csv"
    if not path_exists(spark, path) and path_exists(spark, text):
        return read_csv(spark, text, declared, CSV_ENCODINGS.get(name, "UTF-8"))
    return with_declared_types(read_parquet(spark, path), declared)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding white space from column names (CSV headers are often padded)."""
    return df.toDF(*[c.strip() for c in df.columns])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist yet) and return the
    written table. Reading back cuts the lineage: later steps start from the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``path`` and return it as written. Readers
    (``current_table``) see it once it is complete; earlier versions stay on disk."""
    version = new_version(path)
    written = write_table(df, version)
    mark_ready(df.sparkSession, version)
    return written


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """What ``replace_table`` last wrote at ``path``."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    return spark.read.parquet(version)


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a log table; existing rows are never rewritten."""
    df.write.mode("append").parquet(path)


def with_write_time(df: DataFrame, column: str = "created_at",
                    at: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one write time (the caller may pass it, e.g. in tests)."""
    stamp: Column = F.lit(at).cast("timestamp_ntz") if at else F.localtimestamp()
    return df.withColumn(column, F.date_trunc("second", stamp).cast("timestamp_ntz"))


def export_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> None:
    """Export a small, ordered result as one CSV file with a header.

    ``coalesce(1)`` keeps the order of an ordered input; use it for bounded exports only."""
    (df.coalesce(1).write.mode("errorifexists").option("header", True)
     .option("dateFormat", date_format).csv(path))


def series_rows(table: DataFrame, series_id: str, model_version: str | None = None,
                order: str = "ds") -> DataFrame:
    """Stored rows of one series (and optionally one model version) in date order. Works on
    any DataFrame with ``series_id`` (a Parquet table, a catalog table, a JDBC read); the
    predicates are column expressions, so they reach the scan as pushed filters."""
    cond = F.col("series_id") == series_id
    if model_version is not None:
        cond = cond & (F.col("model_version") == model_version)
    return table.where(cond).orderBy(order)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For a small derived table (such as daily series rows) that a job reads in more than one
    branch: the large input behind it is then scanned once, and the lineage is cut."""
    from tillcast.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
