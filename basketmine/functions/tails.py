"""Tail probabilities as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, expm1, lit, sqrt, try_divide, when

# This spacing and node count make the trapezoidal rule accurate to double precision.
_NODE_SPACING = 0.5
_N_NODES = 13
# Below this, the trapezoidal rule suffers from catastrophic cancellation and a three-term series is more accurate.
_SERIES_THRESHOLD = 0.01


def chi_square_tail(statistic: Column) -> Column:
    """Return the chi-square upper-tail probability (p-value) of a finite ``statistic`` with one degree of freedom.

    This equals ``erfc(sqrt(statistic / 2))``. Spark has no complementary error function, so its integral is
    evaluated using the trapezoidal rule with a pole correction (Chiarella and Reichel, 1968).
    """
    x_sq = statistic / 2
    x = sqrt(x_sq)
    nodes = [(i * _NODE_SPACING) ** 2 for i in range(1, _N_NODES + 1)]
    node_sum = sum(
        (2 * math.exp(-node) / (node + x_sq) for node in nodes),
        try_divide(lit(1.0), x_sq),
    )
    pole_term = when(
        x < math.pi / _NODE_SPACING,
        try_divide(lit(2.0), expm1(2 * math.pi / _NODE_SPACING * x)),
    )
    trapezoid_approx = _NODE_SPACING / math.pi * x * node_sum * exp(
        -x_sq
    ) - pole_term.otherwise(0.0)
    series_approx = 1 - 2 / math.sqrt(math.pi) * x * (1 - x_sq / 3 + x_sq * x_sq / 10)
    return when(x < _SERIES_THRESHOLD, series_approx).otherwise(trapezoid_approx)
