"""Deterministic pseudo-random numbers derived from a hash of each row's values.

Unlike ``rand`` and ``randomSplit``, results are stable across task retries and independent of
input ordering and partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def stable_fraction(columns: Sequence[str], seed: int, salt: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1). Different salts give independent values."""
    digest = xxhash64(lit(seed), lit(salt), *columns)
    return shiftrightunsigned(digest, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def stable_fold(columns: Sequence[str], num_folds: int, seed: int, salt: str) -> Column:
    """Assign a uniformly distributed fold number from 1 to ``num_folds``."""
    return (floor(stable_fraction(columns, seed, salt) * num_folds) + 1).cast("int")
