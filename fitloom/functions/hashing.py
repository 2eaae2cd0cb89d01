"""Deterministic pseudorandom numbers derived from row keys.

`F.rand` depends on partitioning and row order, so a retried task may produce different values.
These values depend only on the key, the seed and a salt that keeps different uses independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    cos,
    lit,
    log1p,
    lpad,
    md5,
    shiftrightunsigned,
    sqrt,
    substring,
    unhex,
    xxhash64,
)

from fitloom.functions.numeric import ColumnLike, as_column

SEED = 42


def draw(key_cols: Sequence[ColumnLike], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}/{seed}"), *key_cols)


def hash_uniform(key_cols: Sequence[ColumnLike], seed: int, salt: str) -> Column:
    """Hash the key columns to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(draw(key_cols, seed, salt), 11) / float(2**53)


def normal(key_cols: Sequence[ColumnLike], seed: int, salt: str) -> Column:
    """Hash the key columns to a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-hash_uniform(key_cols, seed, f"{salt} radius")))
    return radius * cos(2 * math.pi * hash_uniform(key_cols, seed, f"{salt} angle"))


def md5_last_byte(identifier: ColumnLike) -> Column:
    """Return the last byte (0 to 255) of the MD5 digest of an integer encoded as eight little-endian bytes."""
    hex_digits = lpad(F.hex(as_column(identifier).cast("bigint")), 16, "0")
    little_endian = unhex(
        concat(*[substring(hex_digits, start, 2) for start in range(15, 0, -2)])
    )
    return conv(substring(md5(little_endian), 31, 2), 16, 10).cast("int")
