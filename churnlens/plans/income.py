"""Billed fees per month, and where each month's change comes from."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import stored
from churnlens.plans.contracts import CLEAN_ROWS_CTE, clean_family_rows, earliest_rows
from churnlens.plans.invoices import INVOICE_OBJECTS_SQL, invoice_rows
from churnlens.sources.tables import read_programas

CHANGES = ["ingresos", "nuevos", "recuperados", "aumentos", "rebajas", "perdidos"]
# Export rows whose invoices one task holds, some 200 MB of text.
TASK_ROWS = 20_000


def billed_amounts(programas: DataFrame) -> DataFrame:
    """``importe`` billed per family contract and calendar month; equal invoice lines count once.

    Rows are placed by contract before anything else, so that neither they nor their invoices are shuffled
    again. The number of partitions follows the rows: Spark would merge them by their compressed size, and
    invoices take many times that room once they are unnested.
    """
    tasks = max(math.ceil(programas.count() / TASK_ROWS), int(programas.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = programas.repartition(tasks, "codigoPrograma")
    family = clean_family_rows(placed).select("codigoPrograma").distinct()
    rows = earliest_rows(placed, ["Cuotas"]).join(family, "codigoPrograma", "left_semi")
    lines = invoice_rows(rows).where("periodoInicial IS NOT NULL AND valorCuotaConDescuento IS NOT NULL")
    return lines.distinct().groupBy("codigoPrograma", F.trunc("periodoInicial", "month").alias("mes")) \
        .agg(F.sum("valorCuotaConDescuento").alias("importe"))


def income_bridge(billed: DataFrame) -> DataFrame:
    """Per month: contracts billed, their total, and what came and went since the month before.

    Each contract is compared with its own last and next billed months. A contract that isn't billed any
    more counts as lost in the month after its last bill. Months without bills are included.
    """
    own = Window.partitionBy("codigoPrograma").orderBy("mes")
    amount, last = F.col("importe"), F.lag("importe").over(own)
    compared = billed.select(
        "mes", "importe", last.alias("last"), (F.lag("mes").over(own) == F.add_months("mes", -1)).alias("follows"),
        F.coalesce(F.lead("mes").over(own) == F.add_months("mes", 1), F.lit(False)).alias("goes_on"))
    nothing, change = F.lit(0.0), amount - F.col("last")
    gained = F.struct(
        F.col("mes"), F.lit(1).alias("contratos"), amount.alias("ingresos"),
        F.when(F.col("follows").isNull(), amount).otherwise(nothing).alias("nuevos"),
        F.when(~F.col("follows"), amount).otherwise(nothing).alias("recuperados"),
        F.when(F.col("follows"), F.greatest(change, nothing)).otherwise(nothing).alias("aumentos"),
        F.when(F.col("follows"), F.greatest(-change, nothing)).otherwise(nothing).alias("rebajas"), nothing.alias("perdidos"))
    lost = F.struct(F.add_months("mes", 1).alias("mes"), F.lit(0).alias("contratos"), *(nothing.alias(c) for c in CHANGES[:-1]), amount.alias("perdidos"))
    events = compared.select(F.inline(F.when(F.col("goes_on"), F.array(gained)).otherwise(F.array(gained, lost))))
    # A row per month, read twice below; the invoices are only read once.
    sums = stored(events.groupBy("mes").agg(F.sum("contratos").alias("contratos"), *(F.sum(c).alias(c) for c in CHANGES)))
    calendar = sums.where("contratos > 0").agg(F.explode(F.sequence(F.min("mes"), F.max("mes"), F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    return calendar.join(sums, "mes", "left").select(
        "mes", F.coalesce("contratos", F.lit(0)).alias("contratos"), *(F.round(F.coalesce(c, nothing), 2).alias(c) for c in CHANGES))


def monthly_income_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in billed fees: new, returning and lost contracts, rises and cuts."""
    return income_bridge(billed_amounts(read_programas(spark, source_dir)))


# ------------------------------------------------------------ reference SQL (DuckDB)

MONTHLY_INCOME_BRIDGE_SQL = f"""WITH {CLEAN_ROWS_CTE},
lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'earliest')}),
billed AS (
  SELECT codigoPrograma AS k, CAST(date_trunc('month', periodoInicial) AS DATE) AS mes, sum(valorCuotaConDescuento) AS x
  FROM (SELECT DISTINCT * FROM lines) WHERE periodoInicial IS NOT NULL AND valorCuotaConDescuento IS NOT NULL
    AND codigoPrograma IN (SELECT codigoPrograma FROM clean) GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series(min(mes), max(mes), INTERVAL 1 MONTH)) AS DATE) AS mes FROM billed),
firsts AS (SELECT k, min(mes) AS first FROM billed GROUP BY 1),
gained AS (
  SELECT b.mes, count(*) AS contratos, sum(b.x) AS ingresos, sum(b.x) FILTER (b.mes = first) AS nuevos,
         sum(b.x) FILTER (b.mes > first AND p.k IS NULL) AS recuperados,
         sum(b.x - p.x) FILTER (b.x > p.x) AS aumentos, sum(p.x - b.x) FILTER (b.x < p.x) AS rebajas
  FROM billed b JOIN firsts USING (k) LEFT JOIN billed p ON p.k = b.k AND p.mes = b.mes - INTERVAL 1 MONTH GROUP BY 1),
lost AS (
  SELECT CAST(p.mes + INTERVAL 1 MONTH AS DATE) AS mes, sum(p.x) AS perdidos
  FROM billed p LEFT JOIN billed b ON p.k = b.k AND p.mes = b.mes - INTERVAL 1 MONTH WHERE b.k IS NULL GROUP BY 1)
SELECT mes, coalesce(contratos, 0) AS contratos, {', '.join(f'round(coalesce({c}, 0), 2) AS {c}' for c in CHANGES)}
FROM months LEFT JOIN gained USING (mes) LEFT JOIN lost USING (mes)"""
