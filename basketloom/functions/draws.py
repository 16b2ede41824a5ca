"""Deterministic pseudorandom values generated by hashing a seed and a row key.

Unlike `rand()`, they do not depend on partitioning, row order or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 2**40


def uniform_int(bound: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform integer in [0, bound). Different salts produce independent values."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), *keys), F.lit(bound))


def uniform_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1)."""
    return (uniform_int(_RESOLUTION, seed, salt, *keys) + 0.5) / _RESOLUTION
