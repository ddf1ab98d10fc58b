"""Rare-category rules, frequency tables and value folding.

All rarity rules compare strictly (``count < share * base``). Frequency tables
cover many columns with one ``unpivot`` and a single aggregate instead of one
pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import stored, with_scalars
from churnlens.operators.ordering import with_position


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``columna`` and its value as text, ``valor``."""
    stacked = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    return stacked.unpivot(list(keep), list(cols), "columna", "valor")


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact rows per (column, value) and their share of all rows, for every column at once."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = long_values(df, cols).groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))
    return with_scalars(counts, total).select(
        "columna", "valor", "filas", (F.col("filas") / F.col("_total")).alias("proporcion"))


def frequent_candidates(df: DataFrame, cols: Sequence[str], support: float) -> DataFrame:
    """(column, value) pairs that may reach ``support`` of the rows, from one streaming pass.

    Uses Spark's frequent-items summary: every value more frequent than
    ``support`` is listed (false positives are possible), and each column keeps
    at most ``1 / support`` candidates, so the result is bounded whatever the
    number of distinct values.
    """
    texts = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    found = texts.stat.freqItems(list(cols), support)
    parts = [found.select(F.lit(c).alias("columna"), F.explode(f"{c}_freqItems").alias("valor"))
             for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approximate_frequencies(df: DataFrame, cols: Sequence[str], share: float) -> DataFrame:
    """Row counts of every value holding at least ``share`` of the rows; rarer values may be missing.

    Candidates come from :func:`frequent_candidates` with half the share as
    support, so no value at or above ``share`` is missed; only the bounded
    candidate set is then counted, behind a broadcast of proven size, so the
    shuffle never carries the long tail of distinct values.
    """
    candidates = frequent_candidates(df, cols, share / 2).distinct()
    long = long_values(df, cols).join(F.broadcast(candidates), ["columna", "valor"], "left_semi")
    return long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))


def frequent_value_sets(df: DataFrame, cols: Sequence[str], share: float) -> dict[str, list[str]]:
    """Per column, the values occurring in at least ``share`` of the rows.

    At most ``1 / share`` values per column can qualify, so the sets are bounded
    and small enough to travel with the plan as literals.
    """
    freq = frequency_table(df, cols).where(F.col("proporcion") >= share)
    sets: dict[str, list[str]] = {c: [] for c in cols}
    for row in freq.select("columna", "valor").collect():
        sets[row["columna"]].append(row["valor"])
    return sets


def fold_rare(df: DataFrame, cols: Sequence[str], share: float, label: str) -> DataFrame:
    """Values of each column occurring in fewer than ``share`` of rows become ``label``.

    Values compare as text; the columns come out as text. A null value is a
    value of its own and folds like any other.
    """
    sets = frequent_value_sets(df, cols, share)
    replaced = {}
    for c in cols:
        text = F.col(c).cast("string")
        keep = text.isin(*[v for v in sets[c] if v is not None]) if any(
            v is not None for v in sets[c]) else F.lit(False)
        if None in sets[c]:
            keep = keep | text.isNull()
        replaced[c] = F.when(F.coalesce(keep, F.lit(False)), text).otherwise(F.lit(label))
    return df.withColumns(replaced)


def with_text_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with each value of ``cols`` replaced by its position among the column's distinct values.

    Values are in ascending text order, nulls last. The distinct values of all columns are ranked by one
    distributed sort and joined back, so a column may have any number of them.
    """
    values = long_values(df, cols).where("valor IS NOT NULL").distinct()
    ranked = stored(with_position(values, ["columna", "valor"], "posicion", 0))
    # One entry per column: where its values begin, and how many there are.
    first = ranked.groupBy("columna").agg(F.min("posicion").alias("desde"), F.count("*").alias("n"))
    columns = first.agg(F.map_from_entries(F.collect_list(F.struct("columna", F.struct("desde", "n")))).alias("_columns"))
    coded = with_scalars(df, columns)
    for c in cols:
        codes = ranked.where(F.col("columna") == c).select(F.col("valor").alias("_value"), F.col("posicion").alias("_position"))
        column = F.col("_columns")[c]
        code = F.coalesce(F.col("_position") - column["desde"], column["n"], F.lit(0)).cast("int")
        coded = (coded.join(codes, F.col(c).cast("string") == F.col("_value"), "left")
                 .withColumn(c, code).drop("_value", "_position"))
    return coded.drop("_columns")
