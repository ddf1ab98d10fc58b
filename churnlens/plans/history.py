"""Churn over time: monthly rates, features as they stood at an earlier date, and a model tested on later outcomes.

The export shows contracts as they are today. Here, each contract becomes a life span, and only what
was known at a given date counts as a feature, so that figures of cancelled and of running contracts
compare and a model can't learn from the outcome.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import parsing as P
from churnlens.operators.joins import stored, with_scalars
from churnlens.operators.metrics import classification_metrics
from churnlens.plans.contracts import CLEAN_ROWS_CTE, as_of_time, clean_family_rows, earliest_rows, status_columns
from churnlens.plans.invoices import INVOICE_OBJECTS_SQL, invoice_rows
from churnlens.session import fresh_dir
from churnlens.sources.tables import read_programas

# Days after a date within which a cancellation counts as its outcome.
HORIZON_DAYS = 180
FEATURES = ["duracion", "qFacturas", "promPercDesc", "qDescOtorgado", "cambioCuota"]
TREES, DEPTH, MIN_LEAF_ROWS = 20, 3, 50


def life_spans(programas: DataFrame) -> DataFrame:
    """``inicio``, ``fin`` (null while running) and ``motivo`` per code of the clean family contracts.

    ``motivo`` is the reason stated on the inactive row that ended at ``fin``, the first in text order of several.
    Codes without a start, that end before they start, or were cancelled at an unknown time are left out.
    """
    clean = clean_family_rows(programas).select("codigoPrograma", "fechaSolicitud", "FechaRescindido", status_columns()[1],
                                                P.status_rest(F.col("EstadoActual")).alias("motivo"))
    reason = F.when(F.col("etiqueta") == 1, F.col("motivo"))
    # The least of these is the latest end's first stated reason.
    latest = F.struct(F.timestamp_diff("MICROSECOND", F.col("FechaRescindido"), F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")).alias("end"),
                      reason.isNull().alias("none"), reason.alias("motivo"))
    spans = clean.groupBy("codigoPrograma").agg(
        F.min("fechaSolicitud").alias("inicio"), F.max("FechaRescindido").alias("fin"),
        F.coalesce(F.max("etiqueta"), F.lit(0)).alias("cancelado"),
        F.min(F.when(F.col("FechaRescindido").isNotNull(), latest))["motivo"].alias("motivo"))
    timed = F.when(F.col("fin").isNull(), F.col("cancelado") == 0).otherwise(F.col("fin") >= F.col("inicio"))
    return spans.where(F.col("inicio").isNotNull() & timed).select("codigoPrograma", "inicio", "fin", "motivo")


def monthly_rates(programas: DataFrame) -> DataFrame:
    """Contracts running, started and cancelled per calendar month, and the churn rate.

    Starts and ends are counted per month and summed along the calendar; contracts are never joined to the
    months they run through.
    """
    month = lambda c: F.trunc(c, "month")
    events = life_spans(programas).select(F.inline(F.array(
        F.struct(month("inicio").alias("mes"), F.lit(1).alias("alta"), F.lit(0).alias("baja")),
        F.struct(month("fin").alias("mes"), F.lit(0).alias("alta"), F.lit(1).alias("baja")))))
    counts = events.where("mes IS NOT NULL").groupBy("mes").agg(F.sum("alta").alias("altas"), F.sum("baja").alias("bajas"))
    ends = as_of_time(programas).select(month("fecha_corte").alias("hasta"))
    calendar = (with_scalars(counts.agg(F.min("mes").alias("desde")), ends)
                .select(F.explode(F.expr("sequence(desde, hasta, interval 1 month)")).alias("mes")))
    # One row per month, so the window may stand in one task.
    before = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, -1)
    filled = calendar.join(counts, "mes", "left").fillna(0, ["altas", "bajas"])
    running = filled.withColumn("activos", F.coalesce(F.sum(F.col("altas") - F.col("bajas")).over(before), F.lit(0)))
    return running.select("mes", "activos", "altas", "bajas",
                          F.try_divide(F.col("bajas").cast("double"), (F.col("activos") + F.col("altas")).cast("double")).alias("tasa"))


def date_before_export(programas: DataFrame, days: int) -> dt.date | None:
    """The date ``days`` days before the export's as-of date; None for an empty export."""
    return as_of_time(programas).select(F.date_sub(F.to_date("fecha_corte"), days)).first()[0]


def running_at(programas: DataFrame, corte: dt.date | None) -> DataFrame:
    """Contracts running at midnight of ``corte``: days since their start, and whether they were cancelled
    within the next ``HORIZON_DAYS`` days (``cancelado``, 1 or 0)."""
    cut = F.lit(corte).cast("date").cast("timestamp_ntz")
    ended = F.col("fin") < cut + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    return life_spans(programas).where((F.col("inicio") < cut) & (F.col("fin").isNull() | (F.col("fin") >= cut))).select(
        "codigoPrograma", P.elapsed_days(F.col("inicio"), cut).alias("duracion"), F.coalesce(ended, F.lit(False)).cast("int").alias("cancelado"))


def features_at(programas: DataFrame, corte: dt.date | None) -> DataFrame:
    """Contracts running at midnight of ``corte``, with features from before it and their outcome after it.

    Invoices count by the start of their billing period.
    """
    lines = invoice_rows(earliest_rows(programas, ["Cuotas"]), [
        "factura", "valorCuotaSinDescuento", "porcentajeDescuento", "valorDescuento", "periodoCuota"])
    # Invoices of one period are pooled first, so that fees of the first and last period can be compared.
    periods = lines.where(F.col("periodoInicial") < F.lit(corte)).groupBy("codigoPrograma", "periodoInicial").agg(
        F.count("factura").alias("n"), F.sum("porcentajeDescuento").alias("porcentaje"), F.count("porcentajeDescuento").alias("con"),
        F.count_if(F.col("valorDescuento") > 0).alias("descuentos"), F.avg("valorCuotaSinDescuento").alias("cuota"))
    known = periods.groupBy("codigoPrograma").agg(
        F.sum("n").alias("qFacturas"), F.try_divide(F.sum("porcentaje"), F.sum("con").cast("double")).alias("promPercDesc"),
        F.sum("descuentos").alias("qDescOtorgado"),
        (F.max_by("cuota", "periodoInicial") - F.min_by("cuota", "periodoInicial")).alias("cambioCuota"))
    return running_at(programas, corte).join(known, "codigoPrograma", "left").fillna(0, ["qFacturas", "qDescOtorgado"]).select(
        "codigoPrograma", "duracion", "qFacturas", "promPercDesc", "qDescOtorgado", "cambioCuota", "cancelado")


# ----------------------------------------------------------------------------- jobs

def monthly_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts running, started and cancelled in each calendar month, with the monthly churn rate."""
    return monthly_rates(read_programas(spark, source_dir))


def churn_features_at_date(spark: SparkSession, source_dir: str, corte: dt.date | None = None) -> DataFrame:
    """Features and outcome of contracts running at ``corte``, by default ``HORIZON_DAYS`` days before the export."""
    programas = read_programas(spark, source_dir)
    return features_at(programas, corte or date_before_export(programas, HORIZON_DAYS))


def backtest_churn_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on contracts as they stood a year ago, score those running half a year ago, and compare.

    Training outcomes end where the test begins. ``prediccion`` is 1 for chances above the training rows'
    share of cancellations. Writes the scored rows and their metrics (weighted recall, weighted F1, AUC)
    under ``output_dir``. If the training rows have one outcome only, its share is every contract's chance.
    """
    out = output_dir or fresh_dir(spark, "backtest_churn_run")
    programas = read_programas(spark, source_dir)
    train = stored(features_at(programas, date_before_export(programas, 2 * HORIZON_DAYS)))
    test = features_at(programas, date_before_export(programas, HORIZON_DAYS))
    share = train.agg(F.coalesce(F.avg("cancelado"), F.lit(0.0))).first()[0]
    if 0 < share < 1:
        numbers = lambda rows: rows.withColumns({c: F.col(c).cast("double") for c in [*FEATURES, "cancelado"]})
        # A column without any value can't be filled, and tells nothing.
        filled = train.agg(*(F.count(c).alias(c) for c in FEATURES)).first().asDict()
        used = [c for c in FEATURES if filled[c]]
        # One partition in a fixed order: the trees' choices depend on both.
        ordered = numbers(train).repartition(1).sortWithinPartitions("codigoPrograma")
        model = Pipeline(stages=[
            Imputer(inputCols=used, outputCols=[f"{c}_" for c in used], strategy="median"),
            VectorAssembler(inputCols=[f"{c}_" for c in used], outputCol="features"),
            GBTClassifier(labelCol="cancelado", maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=MIN_LEAF_ROWS, seed=7),
        ]).fit(ordered)
        chance = vector_to_array("probability")[1]
        scored = model.transform(numbers(test)).select("codigoPrograma", chance.alias("probabilidad"), F.col("cancelado").cast("int"))
    else:
        scored = test.select("codigoPrograma", F.lit(float(share)).alias("probabilidad"), "cancelado")
    scored = scored.select("codigoPrograma", "probabilidad", (F.col("probabilidad") > share).cast("int").alias("prediccion"), "cancelado")
    scored.write.mode("errorifexists").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    classification_metrics(scored, "cancelado", "prediccion").write.mode("errorifexists").parquet(f"{out}/metrics")
    return scored


# ------------------------------------------------------------ reference SQL (DuckDB)

LIFE_SPANS_CTE = CLEAN_ROWS_CTE + """,
spans AS (
  SELECT codigoPrograma, min(fechaSolicitud) AS inicio, max(FechaRescindido) AS fin
  FROM clean GROUP BY 1
  HAVING min(fechaSolicitud) IS NOT NULL AND (max(FechaRescindido) >= min(fechaSolicitud)
    OR (max(FechaRescindido) IS NULL
        AND NOT coalesce(bool_or(trim(split_part(EstadoActual, '-', 1)) = 'Inactivo'), false)))),
corte AS (SELECT max(fechaSolicitud) AS hasta FROM programas)"""

MONTHLY_CHURN_RATE_SQL = f"""WITH {LIFE_SPANS_CTE},
months AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('month', min(inicio)) FROM spans),
                                     (SELECT date_trunc('month', hasta) FROM corte), INTERVAL 1 MONTH)) AS DATE) AS mes),
counted AS (
  SELECT mes, count_if(inicio < mes AND (fin IS NULL OR fin >= mes)) AS activos,
         count_if(date_trunc('month', inicio) = mes) AS altas, count_if(date_trunc('month', fin) = mes) AS bajas
  FROM months, spans GROUP BY 1)
SELECT *, CASE WHEN activos + altas > 0 THEN bajas / (activos + altas) END AS tasa FROM counted"""

CHURN_FEATURES_AT_DATE_SQL = f"""WITH {LIFE_SPANS_CTE},
day AS (SELECT CAST(CAST(hasta AS DATE) - {HORIZON_DAYS} AS TIMESTAMP) AS d FROM corte),
lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'earliest')}),
known AS (SELECT * FROM lines, day WHERE periodoInicial < d),
ends AS (SELECT codigoPrograma, min(periodoInicial) AS lo, max(periodoInicial) AS hi FROM known GROUP BY 1),
figures AS (
  SELECT codigoPrograma, count(factura) AS n, avg(porcentajeDescuento) AS p, count_if(valorDescuento > 0) AS q,
         avg(CASE WHEN periodoInicial = hi THEN valorCuotaSinDescuento END)
           - avg(CASE WHEN periodoInicial = lo THEN valorCuotaSinDescuento END) AS cambio
  FROM known JOIN ends USING (codigoPrograma) GROUP BY 1)
SELECT codigoPrograma, CAST(floor(epoch_us(d - inicio) / 86400000000) AS BIGINT) AS duracion,
       coalesce(n, 0) AS qFacturas, p AS promPercDesc, coalesce(q, 0) AS qDescOtorgado, cambio AS cambioCuota,
       CAST(coalesce(fin < d + INTERVAL {HORIZON_DAYS} DAY, false) AS INTEGER) AS cancelado
FROM spans CROSS JOIN day LEFT JOIN figures USING (codigoPrograma)
WHERE inicio < d AND (fin IS NULL OR fin >= d)"""
