"""Arithmetic helpers that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: str, count: str) -> Column:
    """Divide two integer expressions and round to one decimal place, half away from zero.

    Integer arithmetic prevents a mean such as 20.15 from rounding down to 20.1 because of its
    binary representation. Returns null if the count is 0.
    """
    tenths = (
        f"(20L * ({total}) + if(({total}) < 0, -1, 1) * ({count})) div (2L * ({count}))"
    )
    return F.expr(f"if(({count}) = 0, NULL, ({tenths}) / 10D)")
