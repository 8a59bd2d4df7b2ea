"""Properties: distributed positions equal a plain sort whatever the partitioning, and lag
features never look ahead."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillcast.operators.ordering import running_totals
from tillcast.operators.timeseries import lag_features

# Made-up rows: a group (with NULLs), a score with ties and a unique key.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-3, 3), st.integers(0, 10 ** 6)),
    min_size=1, max_size=60, unique_by=lambda r: r[2])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_running_totals_match_plain_sort(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, score int, k long").repartition(parts)
    out = running_totals(df, [F.col("score").desc(), F.col("k").asc()], partition_by=["g"],
                         sums=[("score", "cum")], position="pos", group_rows="n",
                         num_partitions=parts)
    got = {r.k: (r.pos, r.cum, r.n) for r in out.collect()}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        cum = 0
        for i, (_, score, k) in enumerate(members, start=1):
            cum += score
            assert got[k] == (i, cum, len(members))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.floats(-100, 100), min_size=10, max_size=40),
       change_at=st.integers(0, 39), new_value=st.floats(-100, 100))
def test_later_values_never_change_earlier_features(spark, values, change_at, new_value):
    change_at = change_at % len(values)
    start = dt.date(2022, 1, 1)

    def features(ys):
        rows = [("S", start + dt.timedelta(days=i), float(y)) for i, y in enumerate(ys)]
        df = spark.createDataFrame(rows, "series_id string, ds date, y double")
        return {r.ds: tuple(r) for r in lag_features(df).collect()}

    changed = list(values)
    changed[change_at] = new_value
    before, after = features(values), features(changed)
    cutoff = start + dt.timedelta(days=change_at)
    assert {d: r for d, r in before.items() if d < cutoff} == \
        {d: r for d, r in after.items() if d < cutoff}
