"""Deterministic, hash-based random values.

Each value is derived from a hash of the seed, the row key and a salt. It is therefore stable across runs,
repartitioning and task retries, and does not depend on other rows.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    get,
    lit,
    log1p,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from roadledger.functions import ColumnLike


class KeyedRandom:
    """Random value generator for rows identified by ``key``. Different salts produce independent values."""

    def __init__(self, seed: int, *key: ColumnLike):
        self.seed = seed
        self.key = key

    def _bits(self, salt: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{salt}"), *self.key)

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        return low + (high - low) * (
            shiftrightunsigned(self._bits(salt), 11) / float(2**53)
        )

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high`` inclusive."""
        return low + pmod(self._bits(salt), lit(high - low + 1))

    def day(self, salt: str, start: date, end: date) -> Column:
        """Sample a date from ``start`` to ``end`` inclusive."""
        return date_add(
            lit(start), self.integer(salt, 0, (end - start).days).cast("int")
        )

    def exponential(self, salt: str) -> Column:
        """Sample from an exponential distribution with mean 1.

        Normalise the samples within a group to split a total randomly.
        """
        return -log1p(-self.uniform(salt))

    def weighted(self, salt: str, weights: Mapping[str | int, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight. Weights must be small integers."""
        population = [
            choice for choice, weight in weights.items() for _ in range(weight)
        ]
        if not population or min(weights.values()) < 0:
            raise ValueError("weights must not be negative, and one must be positive")
        return get(
            lit(population), self.integer(salt, 0, len(population) - 1).cast("int")
        )
