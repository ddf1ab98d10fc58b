"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_earliest(df: DataFrame, keys: Sequence[str], order: str,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``, nulls last.

    A null key value forms a group of its own. Ties on ``order`` are broken by the
    values of the ``tiebreak`` columns (nulls first), so the kept row does not
    depend on partitioning. The plan is an aggregate (``min``) rather than
    a ranking window: rows are combined map-side before the shuffle, so a key that
    holds a large share of the rows never lands whole in one task.
    """
    # One struct holds each column once: what decides comes first, the rest follows.
    ordering = [F.col(order).isNull().alias("_last"), *dict.fromkeys([order, *tiebreak])]
    rest = [c for c in df.columns if c not in {*ordering[1:], *keys}]
    kept = df.groupBy(*keys).agg(F.min(F.struct(*ordering, *rest)).alias("_kept"))
    # Keys come from the grouping, so that rows placed by them still count as placed.
    return kept.select(*(F.col(c) if c in keys else F.col(f"_kept.{c}") for c in df.columns))
