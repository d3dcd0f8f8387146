"""Exact integer arithmetic for comparisons that must not depend on floating-point rounding."""

from decimal import Decimal
from fractions import Fraction
from functools import reduce
from operator import mul

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

Ratio = float | int | str | Decimal | Fraction
Count = Column | str | int


def as_fraction(ratio: Ratio) -> Fraction:
    """Convert a ratio to a fraction via its string form, so ``0.1`` is exactly 1/10, not the nearest double."""
    return Fraction(str(ratio))


def validate_ratio(name: str, ratio: Ratio) -> None:
    """Raise ``ValueError`` if ``ratio`` is outside [0, 1]."""
    if not 0 <= as_fraction(ratio) <= 1:
        raise ValueError(f"{name} must be in [0, 1], got {ratio}")


def product(*counts: Count) -> Column:
    """Multiply counts as ``decimal(38,0)``, since the product of two counts in the billions can overflow a bigint."""
    columns = (col(count) if isinstance(count, str) else lit(count) for count in counts)
    return reduce(mul, (column.cast("decimal(38,0)") for column in columns))


def ceil_div(dividend: Count, divisor: Count) -> Column:
    """Divide two positive counts, rounding up to a bigint."""
    return call_function(
        "div", product(dividend) + product(divisor) - 1, product(divisor)
    )


def at_least(count: Count, ratio: Ratio, total: Count) -> Column:
    """Evaluate ``count >= ratio * total`` exactly."""
    ratio = as_fraction(ratio)
    return product(count, ratio.denominator) >= product(total, ratio.numerator)


def at_most(count: Count, ratio: Ratio, total: Count) -> Column:
    """Evaluate ``count <= ratio * total`` exactly."""
    ratio = as_fraction(ratio)
    return product(count, ratio.denominator) <= product(total, ratio.numerator)
