"""Deterministic pseudo-random values derived from row keys.

``rand(seed)`` depends on partitioning, so its output can change with task retries or cluster size.
These functions always produce the same value for a given key.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftrightunsigned, size, xxhash64

MANTISSA_BITS = 53


def seeded_hash(salt: str, seed: int, *keys: Column) -> Column:
    """Return a 64-bit hash of the keys. Different salts give uncorrelated values for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_value, 64 - MANTISSA_BITS) / float(2**MANTISSA_BITS)


def poisson(uniform_sample: Column, mean: float) -> Column:
    """Convert a uniform sample to a Poisson count by inverting the CDF to double precision."""
    pmf = [math.exp(-mean)]
    while len(pmf) <= mean or pmf[-1] > 2.0**-MANTISSA_BITS:
        pmf.append(pmf[-1] * mean / len(pmf))
    return size(
        F.filter(
            lit(list(accumulate(pmf))), lambda cdf_value: cdf_value <= uniform_sample
        )
    )
