"""Deterministic pseudorandom values derived from a seed and a row's key columns.

Unlike `rand`, they do not depend on partitioning or row order, so reruns and task retries produce
the same value for each row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def draw(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts produce independent values.

    For a single bigint key the hash is a permutation, so distinct ids never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a uniformly distributed double in the open interval (0, 1)."""
    return (shiftrightunsigned(draw(seed, salt, *key_cols), 12) + 0.5) / float(2**52)


def standard_normal(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a standard normal double (mean 0, standard deviation 1) using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(seed, f"{salt} radius", *key_cols)))
    return radius * cos(math.tau * uniform(seed, f"{salt} angle", *key_cols))
