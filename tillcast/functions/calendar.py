"""Calendar features and future dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ds: Column | str) -> Column:
    """1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ds))


def is_weekend(ds: Column | str) -> Column:
    return day_of_week(ds).isin(1, 7)


def next_days(last: Column | str, n_days: int) -> Column:
    """Array of the ``n_days`` calendar days after ``last``."""
    d = _col(last)
    return F.sequence(F.date_add(d, 1), F.date_add(d, n_days))
