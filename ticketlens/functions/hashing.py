"""Repeatable pseudo-random numbers that do not depend on partitioning.

`rand(seed)` changes with the number and order of partitions.  A hash of
(seed, salt, key) gives every row the same draw however the data is split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_63 = float(2**63)


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) that is a fixed function of the seed and the columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    # xxhash64 is a signed long; shift it to [0, 2^64) then scale.
    return (h.cast("double") + _TWO_POW_63) / (2.0 * _TWO_POW_63)
