"""Holders who miss their household data because the member workbook spells their name differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.plans.contracts import CLEAN_ROWS_CTE, clean_family_rows
from churnlens.sources.tables import read_inscritos, read_programas


def loose_name(name: Column) -> Column:
    """A name without differences in case, in the accents of vowels, or in white space of any kind."""
    folded = F.translate(F.lower(name), "áéíóú", "aeiou")
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))


def reconciled_names(contracts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of a holder name that no member row has and a member row's name that matches it loosely.

    Rows are counted per name before any join, so a name on a third of the rows is one row of it.
    """
    def named(rows: DataFrame, name: str, count: str) -> DataFrame:
        counted = rows.groupBy(name).agg(F.count(F.lit(1)).alias(count)).withColumn("_loose", loose_name(F.col(name)))
        return counted.where((F.col("_loose") != "") & (F.col("_loose") != loose_name(F.lit(config.PLACEHOLDER_HOLDER))))

    holders, names = named(contracts, "tomador", "contratos"), named(members, "NOMBRE_TOMADOR", "inscritos")
    missed = holders.join(names, F.col("tomador") == F.col("NOMBRE_TOMADOR"), "left_anti")
    return missed.join(names, "_loose").select("tomador", "NOMBRE_TOMADOR", "contratos", "inscritos")


def holder_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract holders without member rows, with the member names that differ only in spelling."""
    return reconciled_names(clean_family_rows(read_programas(spark, source_dir)), read_inscritos(spark, source_dir))


# ------------------------------------------------------------ reference SQL (DuckDB)

def _loose_sql(col: str) -> str:
    space = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return f"trim(regexp_replace(translate(lower({col}), 'áéíóú', 'aeiou'), '{space}', ' ', 'g'))"


HOLDER_NAME_RECONCILIATION_SQL = f"""WITH {CLEAN_ROWS_CTE},
holders AS (SELECT tomador, count(*) AS contratos, {_loose_sql('tomador')} AS loose FROM clean GROUP BY 1),
names AS (SELECT NOMBRE_TOMADOR, count(*) AS inscritos, {_loose_sql('NOMBRE_TOMADOR')} AS loose FROM inscritos GROUP BY 1)
SELECT tomador, NOMBRE_TOMADOR, contratos, inscritos FROM holders JOIN names USING (loose)
WHERE loose NOT IN ('', lower('{config.PLACEHOLDER_HOLDER}'))
  AND tomador NOT IN (SELECT NOMBRE_TOMADOR FROM inscritos WHERE NOMBRE_TOMADOR IS NOT NULL)"""
