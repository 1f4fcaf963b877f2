"""Join helpers for dimension lookups.

A dimension is broadcast only when the optimizer's size statistics for its
plan, times a stated row-expansion factor, stay under a bound.  For file
scans these statistics come from the file sizes, so the check needs no job.
Beyond the bound the join is left to the planner (sort-merge, or a broadcast
that adaptive execution picks from measured sizes).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions whose estimated size stays under this many bytes are broadcast.
BROADCAST_BYTES_LIMIT = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``'s plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(dim: DataFrame, expansion: int = 1, limit: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Broadcast ``dim`` if its estimated size times ``expansion`` is at most ``limit``.

    ``expansion`` bounds how many rows a generator in ``dim``'s plan makes per
    input row, which size statistics do not account for.
    """
    if estimated_bytes(dim) * expansion <= limit:
        return F.broadcast(dim)
    return dim


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, of which nulls equal each other; the result has ``left``'s keys."""
    other = right.select(*[F.col(key).alias(f"_{key}") for key in keys], *[c for c in right.columns if c not in keys])
    condition = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return left.join(other, condition, how).drop(*[f"_{key}" for key in keys])
