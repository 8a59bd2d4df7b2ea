"""Key-based upsert into a Parquet table.

Plain Parquet tables have no MERGE, and overwriting a table while reading it destroys it. An
upsert therefore writes a new snapshot: target rows whose key is absent from the source, plus
every source row. Matched keys take the new values, new keys are inserted and nothing is deleted.
Both inputs are shuffled once on the key; the anti join never materialises pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateKeyError(f"repeated key in upsert source: {dupes[0].asDict()}")


def merge_on_keys(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  check_source: bool = True) -> DataFrame:
    """The table after merging ``source`` into ``target`` on ``keys``."""
    if check_source:
        assert_unique_keys(source, keys)
    if target is None:
        return source
    kept = target.join(source.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_snapshot(target_path: str | None, source: DataFrame, keys: Sequence[str],
                    snapshot_path: str) -> DataFrame:
    """Merge ``source`` into the table at ``target_path`` (None for an empty table) and write
    the result as a new snapshot at ``snapshot_path``; returns the new snapshot."""
    spark = source.sparkSession
    target = spark.read.parquet(target_path) if target_path else None
    merged = merge_on_keys(target, source, keys)
    merged.write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)
