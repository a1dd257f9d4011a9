"""Exact money arithmetic in integer cents, so totals do not depend on summation order.

Amounts and totals up to 1e30 are supported. Larger values fail the query instead of being rounded.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    ColumnOrName,
    as_column,
    cache_per_application,
)

CENTS_TYPE = "decimal(38, 0)"

# Below this limit, the spacing between doubles is much smaller than a tenth of a cent.
_HIGH_PRECISION_LIMIT = 1e12


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null."""
    return F.abs(value) < math.inf


@cache_per_application
def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding its decimal value half up; null if not finite.

    As a double, 1.005 is slightly below its decimal value but must still round to 101. Comparing
    against the double nearest to the half cent handles this without an expensive decimal cast,
    which is used only for amounts too large for the comparison.
    """
    abs_amount = F.abs(amount)
    floor_cents = F.floor(abs_amount * 100)
    rounded = floor_cents + (abs_amount >= (floor_cents + 0.5) / 100).cast("int")
    decimal_fallback = (as_column(amount).cast("decimal(34, 2)") * 100).cast(CENTS_TYPE)
    fast_path = F.when(
        abs_amount < _HIGH_PRECISION_LIMIT, F.sign(amount).cast("bigint") * rounded
    )
    return fast_path.when(is_finite(amount), decimal_fallback)


@cache_per_application
def from_cents(amount: ColumnOrName) -> Column:
    """Convert cents to an amount with two decimal places."""
    return (as_column(amount).cast(CENTS_TYPE) / 100).cast("double")


@cache_per_application
def mean_from_cents(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount, rounded half up to two decimal places; null when ``count`` is 0."""
    return from_cents(_divide_half_up(as_column(total), as_column(count)))


@cache_per_application
def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return 100 * part / whole, rounded half up to one decimal place; 0 when ``whole`` is 0."""
    per_mille = _divide_half_up(1000 * as_column(part), as_column(whole))
    return F.coalesce(per_mille.cast("double") / 10, F.lit(0.0))


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide and round half up to an integer. Dividing an exact multiple avoids double rounding."""
    numerator = 2 * F.abs(dividend.cast(CENTS_TYPE)) + divisor
    denominator = F.nullif(2 * divisor, F.lit(0))
    quotient = ((numerator - numerator % denominator) / denominator).cast(CENTS_TYPE)
    return F.when(dividend < 0, -quotient).otherwise(quotient)
