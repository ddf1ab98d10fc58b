"""Holder identity: contract rows that belong to the same holder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators.components import connected_components
from churnlens.plans.contracts import KEYS, clean_family_rows
from churnlens.sources.tables import read_programas


def identity_groups(clean: DataFrame) -> DataFrame:
    """Rows linked by a shared holder id or exact holder name (not the placeholder), to closure."""
    rows = clean.select(*KEYS, "idTomador",
                        F.when(F.col("tomador") != config.PLACEHOLDER_HOLDER, F.col("tomador"))
                        .alias("nombre"))
    labels = connected_components(rows, KEYS, "codigoPrograma", ["idTomador", "nombre"])
    sizes = labels.groupBy("componente").agg(F.count(F.lit(1)).alias("filas_grupo"))
    return labels.join(sizes, "componente").select(
        *KEYS, F.col("componente.label").alias("grupo"), "filas_grupo")


def holder_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per clean contract row: its holder group (smallest code) and the group's row count."""
    return identity_groups(clean_family_rows(read_programas(spark, source_dir)))
