"""Deterministic pseudorandom values derived by hashing row keys.

Unlike ``rand()``, results are stable across repartitioning and task retries. ``salt`` keeps the
values independent between steps that share a seed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits as a bigint."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = F.shiftrightunsigned(random_bits(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed bigint in ``[0, upper_bound)``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(upper_bound))
