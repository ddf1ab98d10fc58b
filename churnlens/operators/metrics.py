"""Classification metrics from a label and a hard prediction, as one aggregate.

Every figure comes from the four confusion counts, computed in a single pass;
nothing is collected. A class with no predicted or actual rows scores 0 in F1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import with_scalars


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return _ratio(2 * precision * recall, precision + recall)


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: support-weighted recall (= accuracy), weighted F1 and hard-prediction AUC."""
    c = confusion_counts(df, label, prediction)
    tp, fn, tn, fp = (F.col(x) for x in ("tp", "fn", "tn", "fp"))
    n = tp + fn + tn + fp
    recall = F.try_divide((tp + tn).cast("double"), n.cast("double"))
    f1 = F.try_divide(_f1(tp, fp, fn) * (tp + fn) + _f1(tn, fn, fp) * (tn + fp), n.cast("double"))
    tpr = F.try_divide(tp.cast("double"), (tp + fn).cast("double"))
    tnr = F.try_divide(tn.cast("double"), (tn + fp).cast("double"))
    return c.select(recall.alias("recall"), f1.alias("f1"), ((tpr + tnr) / 2).alias("auc"))


def class_distribution(df: DataFrame, prediction: str, names: dict[int, str]) -> DataFrame:
    """Rows and whole-number percentage (halves to even) per predicted class present."""
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    counts = df.groupBy(prediction).agg(F.count(F.lit(1)).alias("conteo"))
    name = F.lit(None).cast("string")
    for code, label in names.items():
        name = F.when(F.col(prediction) == code, F.lit(label)).otherwise(name)
    return with_scalars(counts, total).select(
        name.alias("clase"), "conteo",
        F.bround(F.col("conteo") * 100 / F.col("_total"), 0).alias("porcentaje"))


def flagged_codes(df: DataFrame, key: str, label: str, prediction: str) -> DataFrame:
    """Distinct keys having a row labelled 0 (active) and predicted 1 (will cancel)."""
    return df.where((F.col(label) == 0) & (F.col(prediction) == 1)).select(key).distinct()
