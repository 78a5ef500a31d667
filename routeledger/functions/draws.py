"""Deterministic random draws derived from a key.

`rand` and `shuffle` depend on partitioning, so a task retry or a different cluster size would change the result.
Hashing the seed together with a key that identifies the draw makes it reproducible.

Draws use multiplicative hashing (Dietzfelbinger, Hagerup, Katajainen and Penttonen, 1997): a hash of the subject times
an odd hash of the round (`occasion`), modulo 2^32. So m + n hashes encode all draws for m subjects over n rounds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from routeledger.functions.units import as_column


class KeyedRandom:
    """Generate zero-indexed random draws from a composite integer key: the subject, followed by the round.

    Draws within one round are independent, as are draws with the same subject and index.
    """

    def __init__(self, *key: Column | str | int):
        *self._subject, self._occasion = map(_as_long, key)

    def unit(self, index: int) -> Column:
        """Return a uniform value in [0, 1). Each 64-bit key supplies two draws, one per 32-bit half."""
        key = self.key(index // 2)
        bits = key.bitwiseAND(0xFFFFFFFF) if index % 2 else shiftrightunsigned(key, 32)
        return (bits * multiplier(self._occasion)).bitwiseAND(0xFFFFFFFF) * 2.0**-32

    def below(self, index: int, bound: Column) -> Column:
        """Return a uniform integer in [0, `bound`)."""
        return (self.unit(index) * bound).cast("int")

    def span(self, size: Column, probability: float) -> Column:
        """Return a struct of indices `i` < `j` < `size` with the given probability, otherwise null."""
        # Given that a draw is below `probability`, it is uniform on that range, so it can be reused for the first index.
        first = (try_divide(self.unit(0), lit(probability)) * size).cast("int")
        second = self.below(1, size - 1)
        positions = struct(
            least(first, second).alias("i"), greatest(first, second + 1).alias("j")
        )
        return when((size >= 2) & (self.unit(0) < probability), positions)

    def shuffle(self, values: Column | str) -> Column:
        """Return a uniform random permutation of an array of distinct integers."""
        keyed_values = transform(
            values, lambda value: struct(self._ticket(value), value.alias("value"))
        )
        return sort_array(keyed_values)["value"]

    def key(self, index: Column | int) -> Column:
        """Return the subject's hash for draws 2 * `index` and 2 * `index` + 1, which is the same in every round."""
        return xxhash64(*self._subject, _as_long(index))

    def _ticket(self, value: Column) -> Column:
        return xxhash64(self.key(value), self._occasion).alias("ticket")


def multiplier(occasion: Column) -> Column:
    """Return the odd multiplier for round `occasion`, which must be a long. It is below 2^31 to prevent overflow."""
    return shiftrightunsigned(xxhash64(occasion), 33).bitwiseOR(1)


def _as_long(value: Column | str | int) -> Column:
    return (lit(int(value)) if isinstance(value, int) else as_column(value)).cast(
        "long"
    )
