"""Count pivots written as conditional aggregates.

``groupBy(key).pivot(col, values)`` plans two aggregations (by key and value,
then by key). Counting each listed value with ``count_if`` gives the same wide
table with a single partial aggregate and one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_pivot(df: DataFrame, keys: Sequence[str] | str, col: str,
                values: Mapping[str, str]) -> DataFrame:
    """One row per key; for each ``value -> name`` of ``values``, the rows holding ``value``.

    Values not listed are ignored; a listed value that never occurs counts 0.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(col) == value).alias(name) for value, name in values.items()])


def multi_pivot(df: DataFrame, keys: Sequence[str] | str, col: str, values: Mapping[str, str],
                measures: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Several measures per listed value, flattened to ``{name}_{measure}`` columns.

    Each measure is a function from a row filter to an aggregate, for example
    ``lambda hit: F.count_if(hit)`` or ``lambda hit: F.max(F.when(hit, F.col("t")))``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = []
    for value, name in values.items():
        hit = F.col(col) == value
        for measure, build in measures.items():
            aggs.append(build(hit).alias(f"{name}_{measure}"))
    return df.groupBy(*keys).agg(*aggs)
