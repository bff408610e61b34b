"""Zero-safe division and exactly rounded ratios.

Rounding a floating-point quotient is sometimes wrong: 23 of 160 is 14.375%, which doubles round to 14.37.
The rounding functions here use integer division instead and return decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.functions.columns import ColumnOrName, as_column

_WIDE_INTEGER_TYPE = "decimal(28,0)"


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the unrounded quotient, or ``default`` if the denominator is zero or either operand is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Return the quotient truncated to a 64-bit integer."""
    return F.call_function("div", as_column(numerator), F.lit(denominator))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Divide two integers, rounding half away from zero. Returns null if the denominator is zero."""
    divisor = F.nullif(as_column(denominator).cast(_WIDE_INTEGER_TYPE), F.lit(0))
    # The first dropped digit determines the rounding, so one extra decimal place is enough.
    scaled_quotient = integer_divide(
        as_column(numerator).cast(_WIDE_INTEGER_TYPE) * 10 ** (decimal_places + 1),
        divisor,
    )
    return F.round(
        scaled_quotient * F.lit(Decimal(1).scaleb(-(decimal_places + 1))),
        decimal_places,
    )


def percent(part: ColumnOrName, total: ColumnOrName, decimal_places: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in :func:`ratio`."""
    return ratio(as_column(part).cast(_WIDE_INTEGER_TYPE) * 100, total, decimal_places)


def decimal_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Like :func:`ratio`, but for a decimal numerator with a fractional part."""
    amount = as_column(numerator)
    scale = 10 ** (decimal_places + 1)
    scaled_fraction = integer_divide(amount % 1, F.lit(Decimal(1) / scale))
    scaled_amount = (
        integer_divide(amount, 1).cast(_WIDE_INTEGER_TYPE) * scale + scaled_fraction
    )
    return ratio(
        scaled_amount,
        as_column(denominator).cast(_WIDE_INTEGER_TYPE) * scale,
        decimal_places,
    )


def sum_as_decimal(column: ColumnOrName) -> Column:
    """Sum integers as decimals to avoid 64-bit overflow."""
    return F.sum(as_column(column).cast(_WIDE_INTEGER_TYPE))
