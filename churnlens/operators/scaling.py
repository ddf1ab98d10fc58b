"""Standardisation with statistics of the training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import with_scalars


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population deviation of each column over non-null training values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return train.agg(*aggs)


def apply_standardizer(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - mean) / deviation``, dividing by 1 when the deviation is 0; null stays null."""
    joined = with_scalars(df, stats)
    scaled = {}
    for c in cols:
        std = F.col(f"{c}__std")
        scaled[c] = (F.col(c) - F.col(f"{c}__mean")) / F.when(std == 0, F.lit(1.0)).otherwise(std)
    out = joined.withColumns(scaled)
    return out.drop(*[f"{c}__{s}" for c in cols for s in ("mean", "std")])


def standardize(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardise ``df`` with the statistics of ``train``."""
    return apply_standardizer(df, fit_standardizer(train, cols), cols)
