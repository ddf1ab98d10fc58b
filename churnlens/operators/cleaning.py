"""Row filters and cell repairs of the contract cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.parsing import is_null_or_iso_datetime


def drop_overflow_rows(df: DataFrame, col: str) -> DataFrame:
    """Drop rows that spilled into the extra column, then the column."""
    return df.where(F.col(col).isNull()).drop(col)


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def drop_shifted_rows(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is null or a valid ``yyyy-MM-dd...`` date-time."""
    return df.where(is_null_or_iso_datetime(F.col(col)))


def exclude_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows where ``col`` equals ``value`` exactly; nulls are kept."""
    return df.where(F.col(col).isNull() | (F.col(col) != value))


def keep_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Keep rows where ``col`` is one of ``values`` (exact text)."""
    return df.where(F.col(col).isin(*values))


def open_range(c: Column, lower: float, upper: float) -> Column:
    """``lower < c < upper``; null is false."""
    return F.coalesce((c > lower) & (c < upper), F.lit(False))


def below_caps(caps: Mapping[str, float]) -> Column:
    """Every listed column strictly below its cap."""
    cond = F.lit(True)
    for col, cap in caps.items():
        cond = cond & (F.col(col) < cap)
    return F.coalesce(cond, F.lit(False))
