"""Global and per-group positions and running totals without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task, and a window
partitioned by a hot group does the same for that group. Here rows are range-partitioned on
(group, order), so a large group is spread over many partitions. Each partition numbers its own
rows, and a small table of per-partition totals gives the offsets that turn local positions into
global ones. The same offsets turn local running sums into running sums over the whole group.

The range boundaries are sampled, so the partitioned rows are checkpointed once to fix them;
both the local numbering and the totals are then read from the same stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import ensure_checkpoint_dir

_PID = "_range_part"


def _as_order(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def running_totals(df: DataFrame, order: Sequence[Column | str],
                   partition_by: Sequence[str] = (), sums: Sequence[tuple[str, str]] = (),
                   position: str = "position", group_rows: str | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``position``, the 1-based place of each row within its ``partition_by`` group in
    ``order``, and for each ``(column, name)`` in ``sums`` the inclusive running sum of that
    column. ``group_rows`` names an optional column holding the group's row count.

    ``order`` must be a total order within a group (end it with a unique key) for positions to
    be reproducible. Costs: one range shuffle, one checkpoint, one hash shuffle of rows that are
    already co-located per range partition, and a join with a table of at most
    (partitions + groups) rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(partition_by)
    order_cols = [_as_order(c) for c in order]
    sort_keys = [*[F.col(k).asc_nulls_first() for k in keys], *order_cols]
    # Without an explicit count, adaptive execution sizes the range partitions to the data;
    # it only merges adjacent ranges, so partition ids stay in global order.
    ranged = (df.repartitionByRange(num_partitions, *sort_keys) if num_partitions
              else df.repartitionByRange(*sort_keys))
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)

    local_w = (Window.partitionBy(_PID, *keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn(position, F.count(F.lit(1)).over(local_w))
    for col_name, out in sums:
        local = local.withColumn(out, F.sum(col_name).over(local_w))

    totals = ranged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s{i}") for i, (c, _) in enumerate(sums)])
    before = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        F.col(_PID).alias("_o_pid"),
        *[F.col(k).alias(f"_o_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_n"),
        F.sum("_n").over(whole).alias("_o_rows"),
        *[F.sum(f"_s{i}").over(before).alias(f"_o_s{i}") for i in range(len(sums))])
    if not keys:
        # One row per range partition: a size known before the job runs.
        offsets = F.broadcast(offsets)
    cond = [local[_PID] == offsets["_o_pid"]] + [
        local[k].eqNullSafe(offsets[f"_o_k{i}"]) for i, k in enumerate(keys)]
    joined = local.join(offsets, on=cond, how="inner")
    out = joined.withColumn(position, (F.col(position) + F.col("_o_n")).cast("bigint"))
    for i, (_, name) in enumerate(sums):
        out = out.withColumn(name, F.col(name) + F.coalesce(F.col(f"_o_s{i}"), F.lit(0)))
    if group_rows:
        out = out.withColumn(group_rows, F.col("_o_rows").cast("bigint"))
    return out.drop(_PID, "_o_pid", "_o_n", "_o_rows",
                    *[f"_o_k{i}" for i in range(len(keys))],
                    *[f"_o_s{i}" for i in range(len(sums))])


def rank_rows(df: DataFrame, order: Sequence[Column | str], name: str = "rank",
              partition_by: Sequence[str] = (), group_rows: str | None = None) -> DataFrame:
    """Consecutive 1-based ranks without shared places (ties must be broken by ``order``)."""
    return running_totals(df, order, partition_by=partition_by, position=name,
                          group_rows=group_rows)
