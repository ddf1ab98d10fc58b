"""Labels derived from scores and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_label(c: Column, positive: str, negative: str) -> Column:
    """1 for ``positive``, 0 for ``negative``, null for anything else (case-sensitive)."""
    return F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0)).cast("int")


def sentiment_label(mean_negative: Column, mean_positive: Column) -> Column:
    """``"1"`` when the negative score is larger, ``"2"`` when the positive is, else ``"0"``.

    Ties and missing scores are neutral.
    """
    return (F.when(mean_negative > mean_positive, F.lit("1"))
            .when(mean_positive > mean_negative, F.lit("2"))
            .otherwise(F.lit("0")))
