"""Column expressions shared by the operators: lenient casts, exact sums, rounding."""

from retailmart.functions.casts import (
    lenient_double,
    lenient_int,
    parse_date,
    strip_space,
)
from retailmart.functions.numeric import exact_sum, finite, ratio_pct, round2, sum_of_sums, to_double

__all__ = [
    "lenient_double",
    "lenient_int",
    "parse_date",
    "strip_space",
    "exact_sum",
    "finite",
    "ratio_pct",
    "round2",
    "sum_of_sums",
    "to_double",
]
