"""Deterministic pseudorandom values generated by hashing key columns with a seed.

Unlike ``rand``, they are unaffected by row order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys: str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
