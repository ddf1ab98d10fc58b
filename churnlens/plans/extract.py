"""Jobs over the prepared feature extract (one row per contract and plan)."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.labels import binary_label
from churnlens.operators.categories import approximate_frequencies, fold_rare, frequency_table, with_text_codes
from churnlens.operators.sampling import split_by_key, undersample
from churnlens.operators.scaling import standardize
from churnlens.sources.tables import read_datos_modelo

CATEGORICAL = config.CATEGORICAL_FEATURES
NUMERIC = config.NUMERIC_FEATURES
SAMPLE_COLUMNS = ["codigoPrograma", "estado", *CATEGORICAL, *NUMERIC]


def with_label(df: DataFrame, status: str = "estado", out: str = "etiqueta") -> DataFrame:
    """Churn label of a trimmed status: Inactivo 1, Activo 0, anything else null."""
    return df.withColumn(out, binary_label(F.trim(F.col(status)), config.LABEL_INACTIVE,
                                           config.LABEL_ACTIVE))


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a known label."""
    return with_label(df).where(F.col("etiqueta").isNotNull())


def ordinal_indexer(cols=CATEGORICAL, suffix: str = "__code") -> StringIndexer:
    """Encoder of text values to their position in ascending text order.

    Unseen values (at scoring time) get the extra code ``k``, a valid index.
    """
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def balanced_rows(extract: DataFrame, seed: int = config.UNDERSAMPLE_SEED) -> DataFrame:
    """Labelled rows balanced by undersampling the active class."""
    return undersample(labelled(extract), "etiqueta", 0, seed, SAMPLE_COLUMNS)


def split_rows(balanced: DataFrame, seed: int = config.SPLIT_SEED) -> DataFrame:
    """Balanced rows marked ``train``/``test`` by contract code."""
    return split_by_key(balanced, "codigoPrograma", config.TEST_SHARE, seed)


# ----------------------------------------------------------------------------- jobs

def collapse_rare_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values under 1% of rows in the twenty categorical columns become Otros."""
    folded = fold_rare(read_datos_modelo(spark, source_dir), CATEGORICAL, config.CATEGORY_SHARE,
                       config.OTHER_TITLE)
    return folded.select("codigoPrograma", "qPersonas", "qMascotas", "localidad", "nombrePlan",
                         "agricultor", "hija", "madre")


def category_frequency_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and share of every value of every categorical column, in one long table."""
    return frequency_table(read_datos_modelo(spark, source_dir), CATEGORICAL)


def approx_category_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the values that can reach 1% of rows, found in one pass without a full shuffle."""
    return approximate_frequencies(read_datos_modelo(spark, source_dir), CATEGORICAL,
                                   config.CATEGORY_SHARE)


def encode_churn_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn label of each extract row."""
    return with_label(read_datos_modelo(spark, source_dir)).select("codigoPrograma", "estado", "etiqueta")


def ordinal_encode_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each categorical value coded by its position in the column's ascending distinct values."""
    cols = ["qPersonas", "qMascotas", "localidad", "nombrePlan", "agricultor", "hija", "madre"]
    return with_text_codes(read_datos_modelo(spark, source_dir).select("codigoPrograma", *cols), cols)


def balanced_undersample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every churned row and an equal number of repeatably drawn active rows."""
    return balanced_rows(read_datos_modelo(spark, source_dir)).select("codigoPrograma", "estado", "etiqueta")


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced rows split 70/30 by contract code."""
    split = split_rows(balanced_rows(read_datos_modelo(spark, source_dir)))
    return split.select("codigoPrograma", "etiqueta", "parte")


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric features z-scored with the mean and population deviation of all rows."""
    extract = read_datos_modelo(spark, source_dir)
    return standardize(extract, extract, NUMERIC) \
        .select("codigoPrograma", "edad", "duracion", "promPercDesc", "gestionNoEjecutada")


def segment_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn share per (people, pets) segment of the labelled extract."""
    rows = labelled(read_datos_modelo(spark, source_dir))
    return rows.groupBy("qPersonas", "qMascotas").agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(F.col("etiqueta") == 1).alias("desertores")) \
        .withColumn("tasa", F.col("desertores") / F.col("filas"))


# ------------------------------------------------------------ reference SQL (DuckDB)

_LABEL_SQL = ("CAST(CASE trim(estado) WHEN 'Inactivo' THEN 1 WHEN 'Activo' THEN 0 END AS INTEGER)")

_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS columna, CAST({c} AS VARCHAR) AS valor FROM datos_modelo" for c in CATEGORICAL)

CATEGORY_FREQUENCY_TABLE_SQL = f"""
SELECT columna, valor, count(*) AS filas, count(*) / (SELECT count(*) FROM datos_modelo) AS proporcion
FROM ({_LONG_SQL}) GROUP BY 1, 2"""

APPROX_CATEGORY_FREQUENCIES_SQL = f"""
SELECT columna, valor, count(*) AS filas FROM ({_LONG_SQL}) GROUP BY 1, 2
HAVING count(*) >= {config.CATEGORY_SHARE} * (SELECT count(*) FROM datos_modelo)"""


def _folded_sql(c: str) -> str:
    return (f"CASE WHEN count(*) OVER (PARTITION BY {c}) < {config.CATEGORY_SHARE} * count(*) OVER () "
            f"THEN '{config.OTHER_TITLE}' ELSE CAST({c} AS VARCHAR) END AS {c}")


COLLAPSE_RARE_CATEGORIES_SQL = "SELECT codigoPrograma, " + ", ".join(
    _folded_sql(c) for c in ["qPersonas", "qMascotas", "localidad", "nombrePlan", "agricultor",
                             "hija", "madre"]) + " FROM datos_modelo"

ENCODE_CHURN_LABEL_SQL = f"SELECT codigoPrograma, estado, {_LABEL_SQL} AS etiqueta FROM datos_modelo"

ORDINAL_ENCODE_FEATURES_SQL = "SELECT codigoPrograma, " + ", ".join(
    f"CAST(dense_rank() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}"
    for c in ["qPersonas", "qMascotas", "localidad", "nombrePlan", "agricultor", "hija", "madre"]
) + " FROM datos_modelo"

STANDARDIZE_FEATURES_SQL = "SELECT codigoPrograma, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 "
    f"ELSE stddev_pop({c}) OVER () END AS {c}"
    for c in ["edad", "duracion", "promPercDesc", "gestionNoEjecutada"]) + " FROM datos_modelo"

SEGMENT_CHURN_RATES_SQL = f"""
SELECT qPersonas, qMascotas, count(*) AS filas, count_if(e = 1) AS desertores,
       count_if(e = 1) / count(*) AS tasa
FROM (SELECT *, {_LABEL_SQL} AS e FROM datos_modelo) WHERE e IS NOT NULL GROUP BY 1, 2"""
