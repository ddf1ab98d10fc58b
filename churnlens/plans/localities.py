"""Churn by sales locality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.text import clean_text
from churnlens.plans.contracts import CLEAN_ROWS_CTE, clean_family_rows, status_columns
from churnlens.plans.members import clean_text_sql
from churnlens.sources.tables import read_programas


def churn_by_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn share of cleaned family contract rows per normalised sales locality.

    Localities are free text with case, accent and spacing variants; the token
    cleaning folds them to one spelling. Rows whose status is neither active
    nor inactive are left out; a null locality is its own group.
    """
    clean = clean_family_rows(read_programas(spark, source_dir))
    labelled = clean.select(clean_text(F.col("LocalidadVenta")).alias("localidad"), *status_columns()) \
        .where(F.col("etiqueta").isNotNull())
    return (labelled.groupBy("localidad")
            .agg(F.count(F.lit(1)).alias("contratos"),
                 F.count_if(F.col("etiqueta") == 1).alias("desertores"))
            .withColumn("tasa", F.col("desertores") / F.col("contratos")))


CHURN_BY_LOCALITY_SQL = f"""WITH {CLEAN_ROWS_CTE},
labelled AS (
  SELECT {clean_text_sql('LocalidadVenta')} AS localidad,
         CASE trim(split_part(EstadoActual, '-', 1)) WHEN 'Inactivo' THEN 1 WHEN 'Activo' THEN 0 END AS e
  FROM clean)
SELECT localidad, count(*) AS contratos, count_if(e = 1) AS desertores, count_if(e = 1) / count(*) AS tasa
FROM labelled WHERE e IS NOT NULL GROUP BY 1"""
