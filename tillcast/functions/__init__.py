"""Column expressions shared by the jobs. Every function returns a ``Column``."""

from tillcast.functions.parsing import (
    decimal_number, finite_or_null, number_or_zero, strict_date, stripped,
)
from tillcast.functions.scoring import (
    absolute_error, percentage_error, target_score, uplift_positive, uplift_segment,
    uplift_value,
)
