"""Joins of large facts with small tables: size-checked broadcasts, and scans cut to the days that can match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Used for sides derived from dimension tables whose size Spark cannot estimate
    well (a join of issues with campaigns is estimated as the product of both) and
    that meet a large fact on a hot key, such as the weekly digest's issue id. Counting at
    most ``max_rows + 1`` rows of a dimension is cheap; beyond the bound the join is
    left to a shuffle, where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def days_between(fact: DataFrame, day: str, windows: DataFrame, start: str, end: str) -> DataFrame:
    """``fact`` from the earliest ``start`` to the latest ``end`` of a small table of windows.

    The bounds are constants, so they reach the scan of the fact, while a condition on each row's own window is tested
    only after the join. Without any window there is no row.
    """
    first, last = windows.agg(F.min(start), F.max(end)).first()
    return fact.filter(F.col(day).between(F.lit(first), F.lit(last)) if first and last else F.lit(False))
