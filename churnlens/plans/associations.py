"""Association of each model feature with cancellation, to choose the variables worth keeping."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.probability import chi2_upper_tail, t_two_sided
from churnlens.plans.extract import CATEGORICAL, NUMERIC, labelled
from churnlens.sources.tables import read_datos_modelo


@F.pandas_udf(T.DoubleType())
def _p_value(test: pd.Series, statistic: pd.Series, freedom: pd.Series) -> pd.Series:
    tails = {"chi2": chi2_upper_tail, "t": t_two_sided}
    return pd.Series([None if pd.isna(s) else round(tails[t](s, int(f)), 6) for t, s, f in zip(test, statistic, freedom)], dtype="float64")


def chi_squared(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Pearson's statistic and degrees of freedom of each text column against a 0/1 ``label``.

    One pass counts the values of all columns; what follows works on those counts.
    """
    cells = rows.select(F.col(label).alias("y"), F.inline(F.array(*(F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor")) for c in columns))))
    values = cells.where("valor IS NOT NULL").groupBy("campo", "valor").agg(
        F.count_if(F.col("y") == 1).cast("double").alias("ones"), F.count_if(F.col("y") == 0).cast("double").alias("zeros"))
    # Pearson's sum of (seen - expected)^2 / expected, written so that one pass over the counts suffices: with n
    # rows in all, it is n / (n1 * n0) * (n * sum(ones^2 / (ones + zeros)) - n1^2).
    both = F.col("ones") + F.col("zeros")
    sums = values.groupBy("campo").agg(
        F.sum("ones").alias("n1"), F.sum("zeros").alias("n0"), (F.count("*") - 1).alias("grados"),
        F.sum(F.col("ones") ** 2 / both).alias("a"))
    n1, n0 = F.col("n1"), F.col("n0")
    statistic = (n1 + n0) / (n1 * n0) * (F.col("a") * (n1 + n0) - n1 * n1)
    known = (n1 > 0) & (n0 > 0) & (F.col("grados") > 0)
    return sums.select("campo", F.lit("chi2").alias("prueba"), F.when(known, F.greatest(statistic, F.lit(0.0))).alias("estadistico"),
                       F.when(known, F.col("grados")).alias("grados"))


def student_t(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Student's t and degrees of freedom of each numeric column between the rows of a 0/1 ``label``.

    Positive if label 1 has the larger mean. Variances are pooled; nulls and NaN are skipped.
    """
    measures = []
    for c in columns:
        for y in (0, 1):
            x = F.when((F.col(label) == y) & ~F.isnan(c), F.col(c))
            measures += [F.count(x).alias(f"n{y}_{c}"), F.avg(x).alias(f"m{y}_{c}"), F.var_pop(x).alias(f"v{y}_{c}")]
    wide = rows.agg(*measures)
    long = wide.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("campo"), *(F.col(f"{k}{y}_{c}").alias(f"{k}{y}") for y in (0, 1) for k in "nmv")) for c in columns))))
    n0, n1 = F.col("n0"), F.col("n1")
    pooled = (F.col("v0") * n0 + F.col("v1") * n1) / F.nullif(n0 + n1 - 2, F.lit(0))
    known = (n0 > 0) & (n1 > 0) & (n0 + n1 > 2) & (pooled > 0)
    return long.select("campo", F.lit("t").alias("prueba"),
                       F.when(known, (F.col("m1") - F.col("m0")) / F.sqrt(pooled * (1 / F.nullif(n0, F.lit(0)) + 1 / F.nullif(n1, F.lit(0))))).alias("estadistico"),
                       F.when(known, n0 + n1 - 2).alias("grados"))


def churn_feature_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test of each feature of the prepared extract against the churn label.

    Text columns get a chi-squared test, numeric ones a t test. Figures are null where a test isn't defined:
    a label without values, a column with one value, or no variance.
    """
    rows = labelled(read_datos_modelo(spark, source_dir))
    names = spark.createDataFrame([(c,) for c in [*CATEGORICAL, *NUMERIC]], "nombre string")
    found = reduce(DataFrame.unionByName, [chi_squared(rows, list(CATEGORICAL), "etiqueta"), student_t(rows, list(NUMERIC), "etiqueta")])
    test = F.when(F.col("nombre").isin(list(NUMERIC)), "t").otherwise("chi2")
    return names.join(found, F.col("nombre") == F.col("campo"), "left").select(F.col("nombre").alias("campo"), test.alias("prueba"), "estadistico", "grados") \
        .withColumn("valorP", _p_value("prueba", "estadistico", "grados"))
