"""Targeting scores and forecast error terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uplift segment names and the thresholds that separate them.
PERSUADABLE = "Persuadable"
SURE_THING = "Sure Thing"
LOST_CAUSE = "Lost Cause"
DO_NOT_DISTURB = "Do-Not-Disturb"
SEGMENT_THRESHOLD = 0.05


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uplift_value(c: Column | str) -> Column:
    """Uplift with NaN treated as missing (NULL). In Spark NaN compares greater than any number,
    so it must be removed before thresholds are applied."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def uplift_segment(u: Column | str) -> Column:
    """Persuadable above 0.05, Sure Thing in (0, 0.05], Do-Not-Disturb below -0.05, otherwise
    (0, -0.05 to 0, or missing) Lost Cause. ``u`` must already be NaN-free."""
    x = _col(u)
    return (F.when(x > SEGMENT_THRESHOLD, F.lit(PERSUADABLE))
            .when(x > 0, F.lit(SURE_THING))
            .when(x < -SEGMENT_THRESHOLD, F.lit(DO_NOT_DISTURB))
            .otherwise(F.lit(LOST_CAUSE)))


def uplift_positive(u: Column | str) -> Column:
    """Negative uplift counts as 0; a missing uplift stays missing."""
    x = _col(u)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def target_score(p_churn: Column | str, clv: Column | str, positive_uplift: Column | str) -> Column:
    """Expected value at stake: churn risk times lifetime value times positive uplift."""
    return _col(p_churn) * _col(clv) * _col(positive_uplift)


def absolute_error(y: Column | str, yhat: Column | str) -> Column:
    return F.abs(_col(y) - _col(yhat))


def percentage_error(y: Column | str, yhat: Column | str) -> Column:
    """|y - yhat| / |d| with d = 1 where y = 0, so zero-sales days do not divide by zero.
    Averaged and multiplied by 100 it gives MAPE in percent."""
    d = F.when(_col(y) == 0, F.lit(1.0)).otherwise(_col(y))
    return absolute_error(y, yhat) / F.abs(d)
