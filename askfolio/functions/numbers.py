"""Number formatting and order-preserving bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    greatest,
    length,
    lit,
    log2,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    when,
)

_BANDS_PER_DOUBLING = 256
_SMALLEST_EXPONENT = -1075


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest non-scientific form, with at least one decimal place."""
    abs_str = F.abs(number).cast("string")
    digits = regexp_replace(abs_str, r"\.0E.*|0*E.*|\.", "")
    decimal_pos = substring_index(abs_str, "E", -1).try_cast("int") + 1
    small_str = concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
    padded = rpad(digits, greatest(length(digits), decimal_pos + 1), "0")
    large_str = overlay(padded, lit("."), decimal_pos + 1, 0)
    sign = when(number < 0, "-").otherwise("")
    return (
        when(~abs_str.contains("E"), number.cast("string"))
        .when(decimal_pos <= 0, concat(sign, small_str))
        .otherwise(concat(sign, large_str))
    )


def magnitude_band(number: Column) -> Column:
    """Map a value to an order-preserving log-scale bucket with a relative width of 0.3%."""
    band = floor((log2(F.abs(number)) - _SMALLEST_EXPONENT) * _BANDS_PER_DOUBLING)
    return when(number > 0, band).when(number < 0, -band).otherwise(0)
