"""How contracts end: the chance of cancelling for each reason over a contract's life, and after bad notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions import parsing as P
from churnlens.operators.joins import with_scalars
from churnlens.plans.contracts import as_of_time
from churnlens.plans.history import HORIZON_DAYS, LIFE_SPANS_CTE, date_before_export, life_spans, running_at
from churnlens.plans.notes import sentiment_labels
from churnlens.sources.tables import read_programas

MONTH_DAYS = 30


def incidence_by_reason(programas: DataFrame) -> DataFrame:
    """Cumulative incidence of cancellation per reason and month of life (Aalen-Johansen).

    Contracts still running count as at risk up to their present age, so that young ones don't pass for
    loyal ones. A month is ``MONTH_DAYS`` days. Contracts are counted once per month and reason; all that
    follows works on those counts.
    """
    spans = with_scalars(life_spans(programas), as_of_time(programas))
    ended = F.coalesce(F.col("fin") <= F.col("fecha_corte"), F.lit(False))
    until = F.when(ended, F.col("fin")).otherwise(F.col("fecha_corte"))
    counts = spans.groupBy(F.floor(P.elapsed_days(F.col("inicio"), until) / MONTH_DAYS).alias("mesContrato"), ended.alias("ended"),
                           F.when(ended, F.col("motivo")).alias("motivo")).agg(F.count("*").alias("n"))

    # One row per month of life, so the windows may stand in one task.
    later = Window.orderBy("mesContrato").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy("mesContrato").rowsBetween(Window.unboundedPreceding, -1)
    left = counts.groupBy("mesContrato").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("ended"), F.col("n")).otherwise(0)).alias("bajas"))
    calendar = left.agg(F.explode(F.sequence(F.lit(0).cast("bigint"), F.max("mesContrato"))).alias("mesContrato"))
    risk = (calendar.join(left, "mesContrato", "left").fillna(0, ["n", "bajas"])
            .withColumn("enRiesgo", F.sum("n").over(later))
            .withColumn("alive", F.coalesce(F.exp(F.sum(F.log1p(-F.col("bajas") / F.col("enRiesgo"))).over(before)), F.lit(1.0))))

    reasons = counts.where("ended").groupBy("motivo").agg(F.map_from_entries(F.collect_list(F.struct("mesContrato", "n"))).alias("per_month"))
    months = risk.agg(F.sort_array(F.collect_list(F.struct("mesContrato", "enRiesgo", "alive"))).alias("months"))
    rows = (with_scalars(reasons, months).select("motivo", "per_month", F.inline("months"))
            .withColumn("bajas", F.coalesce(F.col("per_month")[F.col("mesContrato")], F.lit(0))))
    so_far = Window.partitionBy("motivo").orderBy("mesContrato").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("mesContrato", "motivo", "enRiesgo", "bajas",
                       F.sum(F.col("alive") * F.col("bajas") / F.col("enRiesgo")).over(so_far).alias("incidencia"))


def churn_by_sentiment(programas: DataFrame, notes: DataFrame, corte: dt.date | None,
                       days: int = config.NOTES_WINDOW_DAYS) -> DataFrame:
    """Share of the contracts running at ``corte`` that were cancelled afterwards, per sentiment of their notes.

    Only notes from the ``days`` days before ``corte`` count; contracts without any have a null sentiment.
    Identical rows of ``notes`` count once.
    """
    cut = F.lit(corte).cast("date").cast("timestamp_ntz")
    recent = notes.where((F.col("fechaNota") < cut) & (F.col("fechaNota") >= cut - F.expr(f"INTERVAL {days} DAYS"))).distinct()
    labelled = running_at(programas, corte).join(sentiment_labels(recent), "codigoPrograma", "left")
    return (labelled.groupBy("sentimiento").agg(F.count("*").alias("contratos"), F.sum("cancelado").alias("cancelados"))
            .withColumn("tasa", F.col("cancelados") / F.col("contratos")))


# ----------------------------------------------------------------------------- jobs

def cancellation_incidence_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that a contract has cancelled for each stated reason by each month of its life."""
    return incidence_by_reason(read_programas(spark, source_dir))


def churn_after_note_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether contracts with negative notes cancel more often within the next ``HORIZON_DAYS`` days than others."""
    programas = read_programas(spark, source_dir)
    return churn_by_sentiment(programas, spark.read.parquet(f"{source_dir}/notas_sentimiento.parquet"),
                              date_before_export(programas, HORIZON_DAYS))


# ------------------------------------------------------------ reference SQL (DuckDB)

CANCELLATION_INCIDENCE_BY_REASON_SQL = f"""WITH {LIFE_SPANS_CTE},
ended AS (SELECT codigoPrograma, inicio, CASE WHEN fin <= hasta THEN fin END AS fin, hasta FROM spans, corte),
stated AS (
  SELECT codigoPrograma, FechaRescindido AS fin, min(trim(substr(EstadoActual, strpos(EstadoActual, '-') + 1))) AS motivo
  FROM clean WHERE strpos(EstadoActual, '-') > 0 AND trim(split_part(EstadoActual, '-', 1)) = 'Inactivo' GROUP BY ALL),
codes AS (
  SELECT CAST(floor((epoch_us(coalesce(fin, hasta)) - epoch_us(inicio)) / 86400000000 / {MONTH_DAYS}) AS BIGINT) AS m,
         fin IS NOT NULL AS gone, motivo
  FROM ended LEFT JOIN stated USING (codigoPrograma, fin)),
months AS (SELECT unnest(range((SELECT max(m) + 1 FROM codes))) AS mesContrato),
risk AS (SELECT mesContrato, count_if(m >= mesContrato) AS enRiesgo, count_if(gone AND m = mesContrato) AS todas
         FROM months, codes GROUP BY 1),
alive AS (SELECT a.mesContrato, a.enRiesgo, coalesce(product(1 - b.todas / b.enRiesgo), 1) AS s
          FROM risk a LEFT JOIN risk b ON b.mesContrato < a.mesContrato GROUP BY ALL),
grid AS (SELECT alive.*, r.motivo, (SELECT count(*) FROM codes c WHERE c.gone AND c.m = mesContrato
                                    AND c.motivo IS NOT DISTINCT FROM r.motivo) AS bajas
         FROM alive, (SELECT DISTINCT motivo FROM codes WHERE gone) r)
SELECT mesContrato, motivo, enRiesgo, bajas,
       sum(s * bajas / enRiesgo) OVER (PARTITION BY motivo ORDER BY mesContrato) AS incidencia
FROM grid"""

CHURN_AFTER_NOTE_SENTIMENT_SQL = f"""WITH {LIFE_SPANS_CTE},
day AS (SELECT CAST(CAST(hasta AS DATE) - {HORIZON_DAYS} AS TIMESTAMP) AS d FROM corte),
notes AS (
  SELECT codigoPrograma, avg(negativo) AS n, avg(positivo) AS p
  FROM (SELECT DISTINCT * FROM notas_sentimiento), day
  WHERE fechaNota < d AND fechaNota >= d - INTERVAL {config.NOTES_WINDOW_DAYS} DAY GROUP BY 1),
labelled AS (
  SELECT CASE WHEN notes.codigoPrograma IS NULL THEN NULL WHEN n > p THEN '1' WHEN n < p THEN '2' ELSE '0' END AS sentimiento,
         coalesce(fin < d + INTERVAL {HORIZON_DAYS} DAY, false) AS gone
  FROM spans CROSS JOIN day LEFT JOIN notes USING (codigoPrograma)
  WHERE inicio < d AND (fin IS NULL OR fin >= d))
SELECT sentimiento, count(*) AS contratos, count_if(gone) AS cancelados, count_if(gone) / count(*) AS tasa
FROM labelled GROUP BY 1"""
