"""Standard normal distribution helpers, which Spark does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, sequence, when

# Each expansion converges to full precision within _NUM_TERMS terms on its side of the cutoff.
_SERIES_CUTOFF = 2.5
_NUM_TERMS = 100


def two_sided_p_value(z: Column | str) -> Column:
    """Return the two-sided p-value for the z-score ``z``, accurate to about 13 significant digits.

    Near 0, this uses the complement of a power series (Marsaglia, 2004). In the tails, where that would suffer from
    catastrophic cancellation, it uses the density times Laplace's continued fraction.
    """
    x = F.abs(z)
    term_indices = sequence(lit(_NUM_TERMS), lit(1))
    twice_density = exp(-x * x / 2) * math.sqrt(2 / math.pi)
    series = x * aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
    )
    continued_fraction = aggregate(term_indices, x, lambda acc, k: x + k / acc)
    return when(x < _SERIES_CUTOFF, 1 - twice_density * series).otherwise(
        twice_density / continued_fraction
    )
