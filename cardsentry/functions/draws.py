"""Deterministic random sampling.

Each value is a hash of a seed, a draw name and the row key. Unlike ``F.rand``, it does not depend on
partitioning or row order, so results are reproducible across task retries, clusters and file layouts.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType

from cardsentry.functions.literals import array_literal

DEFAULT_SEED = 42

_FRACTION_BITS = 52
# Cap on Poisson samples. The probability of a larger count is below 1e-10.
_MAX_POISSON = 12


def oversampled_size(min_rows: int) -> float:
    """Return a target sample size that almost surely yields at least ``min_rows``, using a ten-sigma margin."""
    return min_rows + 10 * math.sqrt(min_rows) + 100


class DeterministicRandom:
    """Generates reproducible random values per row key. Draws with different names are independent."""

    def __init__(self, seed: int, *key_columns: Column | str):
        self._seed = seed
        self._identity = key_columns

    def bits(self, name: str) -> Column:
        """Sample a uniform 64-bit integer."""
        salt = hashlib.blake2b(f"{self._seed}/{name}".encode(), digest_size=8).digest()
        return xxhash64(lit(int.from_bytes(salt, signed=True)), *self._identity)

    def fraction(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.bits(name), 64 - _FRACTION_BITS) + 0.5
        ) / 2.0**_FRACTION_BITS

    def uniform(self, name: str, low: float, high: float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return low + self.fraction(name) * (high - low)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a uniform integer from ``low`` to ``high``, inclusive."""
        return low + pmod(self.bits(name), lit(high - low + 1))

    def one_of(self, name: str, values: Sequence[str] | Sequence[int]) -> Column:
        """Sample uniformly from ``values``."""
        element_type = (
            IntegerType()
            if all(isinstance(value, int) for value in values)
            else StringType()
        )
        return get(
            array_literal(values, element_type),
            self.integer(name, 0, len(values) - 1).cast("int"),
        )

    def weighted(
        self, name: str, weights: Mapping[str, int] | Mapping[int, int]
    ) -> Column:
        """Sample a key of ``weights`` in proportion to its weight. Weights should be small integers."""
        return self.one_of(name, list(Counter(weights).elements()))

    def normal(self, name: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.fraction(f"{name}/radius")))
        return radius * cos(self.uniform(f"{name}/angle", 0, 2 * math.pi))

    def gamma(self, name: str, shape: int, scale: float) -> Column:
        """Sample from a gamma distribution with integer shape by summing exponential samples."""
        return -scale * sum(
            log(self.fraction(f"{name}/{term}")) for term in range(shape)
        )

    def unit_poisson(self, name: str) -> Column:
        """Sample from Poisson(1), which approximates a row's count in a bootstrap resample of a large dataset."""
        uniform_sample = self.fraction(name)
        cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON))
        cases = (
            when(uniform_sample < cumulative_prob, k)
            for k, cumulative_prob in enumerate(cdf)
        )
        return coalesce(*cases, lit(_MAX_POISSON))
