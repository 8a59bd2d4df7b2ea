"""Names and stored steps that the corpus operations share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.session import run_folder
from tillcast.sources.tables import write_table


def kept_step(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again: later steps start from
    these rows, also after the loss of an executor, and Spark knows the size of the table."""
    return write_table(df, run_folder(df.sparkSession, name))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not have, in any case of letters."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
