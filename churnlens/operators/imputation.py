"""Group-mean imputation and repair.

Groups are few and possibly very unequal in size (a household segment can hold
a third of all contracts), so the means are computed by a partial aggregate and
joined back rather than found by a window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                suffix: str = "") -> DataFrame:
    """Null-skipping means of ``cols`` per ``keys``, over rows whose keys are all non-null."""
    keyed = df.dropna(subset=list(keys))
    return keyed.groupBy(*keys).agg(*[F.avg(c).alias(c + suffix) for c in cols])


def impute_group_mean(df: DataFrame, keys: Sequence[str], trigger: str,
                      cols: Sequence[str]) -> DataFrame:
    """Where ``trigger`` is null, replace every column of ``cols`` by its group mean.

    Rows with a known ``trigger`` pass unchanged. Rows with a null ``trigger`` and
    a null key are dropped, as no group mean applies to them.
    """
    means = group_means(df, keys, cols, suffix="__mean")
    missing = F.col(trigger).isNull()
    whole_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    filled = {c: F.when(missing, F.col(c + "__mean")).otherwise(F.col(c)) for c in cols}
    return (df.where(~missing | whole_key).join(means, list(keys), "left")
            .select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns]))


def repair_group_mean(df: DataFrame, keys: Sequence[str], col: str, valid: Column,
                      out: str) -> DataFrame:
    """``out`` is ``col`` where ``valid`` holds, else the group mean of ``col``.

    The mean includes the invalid values. Rows with a null key are dropped.
    """
    means = group_means(df, keys, [col], suffix="__mean")
    keyed = df.dropna(subset=list(keys))
    joined = keyed.join(means, list(keys))
    return joined.withColumn(out, F.when(valid, F.col(col)).otherwise(F.col(col + "__mean"))) \
        .drop(col + "__mean")
