"""Cleaning of the contract export.

The export has one row per export line, not per contract: exact copies, a second
status row of the same contract and re-requests of the same (contract, status)
at other times. Cleaning keeps the earliest request per (contract, status), then
drops overflowed rows, rows without a business line, rows whose cancellation
cell holds shifted text and corporate contracts, and parses the dirty fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions import parsing as P
from churnlens.functions.labels import binary_label
from churnlens.operators import cleaning
from churnlens.operators.dedup import keep_earliest
from churnlens.operators.imputation import impute_group_mean, repair_group_mean
from churnlens.operators.joins import stored, with_scalars
from churnlens.session import fresh_dir
from churnlens.sources.tables import read_programas

KEYS = ["codigoPrograma", "EstadoActual"]
SEGMENT = ["qPersonas", "qMascotas"]
# Columns that break ties between rows requested at the same earliest time. They
# are always read, so every job keeps the same row of a tied group.
TIEBREAK = ["TipoPrograma", "tomador", "Documento_cliente", "FechaRescindido",
            "valorCuota_1", "valorUltimaCuota", "unnamed_21", "edad",
            "fechaIdealPago_CuotaCancelada", "inscritos_activos", "mascotas_activas", "LocalidadVenta"]
# Wide text columns also break ties, but only in jobs that read them anyway.
WIDE_TIEBREAK = ["Cuotas", "GestionesRecaudo", "Observaciones"]

_CLEAN_SOURCE = [
    "codigoPrograma", "EstadoActual", "fechaSolicitud", "FechaRescindido", "TipoPrograma",
    "tomador", "Documento_cliente", "edad", "inscritos_activos", "mascotas_activas",
    "valorCuota_1", "valorUltimaCuota", "fechaIdealPago_CuotaCancelada", "LocalidadVenta",
    "unnamed_21",
]
# Columns of the de-duplicated rows that the feature jobs share.
SHARED_SOURCE = [*_CLEAN_SOURCE, "Cuotas", "GestionesRecaudo"]


# --------------------------------------------------------------------------- frames

def earliest_rows(programas: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Earliest request per (contract, status), carrying ``columns``.

    Only the requested columns (plus keys and tie-breakers) enter the shuffle.
    """
    wanted = list(dict.fromkeys([*KEYS, "fechaSolicitud", *TIEBREAK, *columns]))
    tiebreak = [*TIEBREAK, *[c for c in WIDE_TIEBREAK if c in columns]]
    kept = keep_earliest(programas.select(*wanted), KEYS, "fechaSolicitud", tiebreak)
    out = list(dict.fromkeys([*KEYS, "fechaSolicitud", *columns])) if columns else wanted
    return kept.select(*out)


def shared_earliest(programas: DataFrame) -> DataFrame:
    """De-duplicated rows with every column the feature steps read, stored for reuse.

    Several steps read these rows, most of them without the wide JSON columns, which
    a stored table lets them skip.
    """
    return stored(earliest_rows(programas, SHARED_SOURCE))


def as_of_time(programas: DataFrame) -> DataFrame:
    """One row: the latest request time of the whole export, ``fecha_corte``."""
    return programas.agg(F.max("fechaSolicitud").alias("fecha_corte"))


def parsed_fields() -> list:
    """Holder id, first fee and payment day parsed from their raw cells."""
    return [
        P.null_sentinels(F.col("Documento_cliente"), "[CM]").alias("idTomador"),
        P.to_number(P.null_sentinels(F.col("valorCuota_1"), "factura")).alias("valorCuota1"),
        P.payment_day(F.col("fechaIdealPago_CuotaCancelada")).alias("diaPagoCuota"),
    ]


def clean_family_rows(programas: DataFrame, extra: Sequence[str] = (),
                      earliest: DataFrame | None = None) -> DataFrame:
    """Cleaned family contract rows with ``extra`` raw columns carried along.

    ``earliest`` may pass de-duplicated rows computed once for several steps.
    """
    rows = earliest if earliest is not None else earliest_rows(programas, [*_CLEAN_SOURCE, *extra])
    rows = cleaning.drop_overflow_rows(rows, "unnamed_21")
    rows = cleaning.drop_missing(rows, ["TipoPrograma"])
    rows = cleaning.drop_shifted_rows(rows, "FechaRescindido")
    rows = cleaning.exclude_value(rows, "TipoPrograma", "Empresarial")
    id_holder, first_fee, pay_day = parsed_fields()
    return rows.select(
        "codigoPrograma", "EstadoActual", "fechaSolicitud",
        P.iso_datetime(F.col("FechaRescindido")).alias("FechaRescindido"),
        "tomador", id_holder, "edad",
        F.col("inscritos_activos").alias("qPersonas"),
        F.col("mascotas_activas").alias("qMascotas"),
        first_fee, "valorUltimaCuota", pay_day, "LocalidadVenta", *extra,
    )


def imputed_fee_rows(clean: DataFrame) -> DataFrame:
    """Clean rows whose missing first fee (and last fee) take their segment's means."""
    return impute_group_mean(clean, SEGMENT, "valorCuota1", ["valorCuota1", "valorUltimaCuota"])


def with_duration(rows: DataFrame, as_of: DataFrame) -> DataFrame:
    """Add ``dias_brutos`` and the repaired ``duracion``; rows with a null segment go."""
    end = F.coalesce(F.col("FechaRescindido"), F.col("fecha_corte"))
    raw = with_scalars(rows, as_of).withColumn(
        "dias_brutos", P.elapsed_days(F.col("fechaSolicitud"), end)).drop("fecha_corte")
    return repair_group_mean(raw, SEGMENT, "dias_brutos", F.col("dias_brutos") > 0, "duracion")


def status_columns(status: str = "EstadoActual") -> list:
    """Main state and churn label of a status text."""
    estado = P.status_prefix(F.col(status))
    return [estado.alias("estado"),
            binary_label(estado, config.LABEL_INACTIVE, config.LABEL_ACTIVE).alias("etiqueta")]


def family_durations(programas: DataFrame, extra: Sequence[str] = (),
                     earliest: DataFrame | None = None) -> DataFrame:
    """Imputed clean rows with durations: the contract base of the feature table."""
    clean = clean_family_rows(programas, extra, earliest)
    return with_duration(imputed_fee_rows(clean), as_of_time(programas))


# ----------------------------------------------------------------------------- jobs

def earliest_request_per_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One export row per contract and status: the earliest request, null times last."""
    return earliest_rows(read_programas(spark, source_dir),
                         ["TipoPrograma", "tomador", "FechaRescindido"])


def export_as_of_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export's as-of time: its latest request time."""
    return as_of_time(read_programas(spark, source_dir))


def contract_field_parsing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holder id and first fee with sentinel nulling, and the payment day, per export row."""
    p = read_programas(spark, source_dir)
    return p.select("codigoPrograma", *parsed_fields())


def clean_family_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned family contract rows, one per (contract, status)."""
    return clean_family_rows(read_programas(spark, source_dir))


def impute_first_fee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rows with missing first fees filled by their segment's mean fees."""
    rows = imputed_fee_rows(clean_family_rows(read_programas(spark, source_dir)))
    return rows.select(*KEYS, *SEGMENT, "valorCuota1", "valorUltimaCuota")


def contract_duration_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each contract has run, to cancellation or the as-of time, repaired by segment means."""
    return family_durations(read_programas(spark, source_dir)) \
        .select(*KEYS, "dias_brutos", "duracion")


def status_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main state and churn label of each clean contract row."""
    clean = clean_family_rows(read_programas(spark, source_dir))
    return clean.select(*KEYS, *status_columns())


def fee_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last fee minus first fee per contract row after imputation."""
    rows = imputed_fee_rows(clean_family_rows(read_programas(spark, source_dir)))
    return rows.select(*KEYS, (F.col("valorUltimaCuota") - F.col("valorCuota1")).alias("cambioCuota"))


def cancellation_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicated inactive rows per stated cancellation reason."""
    rows = earliest_rows(read_programas(spark, source_dir))
    inactive = rows.where(P.status_prefix(F.col("EstadoActual")) == config.LABEL_INACTIVE)
    return inactive.groupBy(P.status_rest(F.col("EstadoActual")).alias("motivo")) \
        .agg(F.count(F.lit(1)).alias("contratos"))


def duplicate_contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract codes keeping several rows after de-duplication, with their request span."""
    rows = earliest_rows(read_programas(spark, source_dir))
    return (rows.groupBy("codigoPrograma")
            .agg(F.count(F.lit(1)).alias("estados"),
                 F.min("fechaSolicitud").alias("primera_solicitud"),
                 F.max("fechaSolicitud").alias("ultima_solicitud"))
            .where(F.col("estados") > 1))


def business_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """De-duplicated contract rows per business line, for the family and corporate lines."""
    rows = earliest_rows(read_programas(spark, source_dir))
    rows = cleaning.keep_values(rows, "TipoPrograma", ["Familiar", "Empresarial"])
    return rows.groupBy("TipoPrograma").agg(F.count(F.lit(1)).alias("contratos"))


QUALITY_RULES = ["duplicado", "desbordado", "sin_tipo", "fecha_corrida", "empresarial", "conservadas"]


def quality_counts(programas: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, in rule order, plus the rows kept."""
    total = programas.agg(F.count(F.lit(1)).alias("total"))
    rows = earliest_rows(programas)
    overflow = F.col("unnamed_21").isNotNull()
    untyped = ~overflow & F.col("TipoPrograma").isNull()
    passed = ~overflow & F.col("TipoPrograma").isNotNull()
    shifted = passed & ~P.is_null_or_iso_datetime(F.col("FechaRescindido"))
    dated = passed & P.is_null_or_iso_datetime(F.col("FechaRescindido"))
    corporate = dated & (F.col("TipoPrograma") == "Empresarial")
    kept = dated & (F.col("TipoPrograma") != "Empresarial")
    counts = rows.agg(
        F.count(F.lit(1)).alias("earliest"),
        F.count_if(overflow).alias("desbordado"),
        F.count_if(untyped).alias("sin_tipo"),
        F.count_if(shifted).alias("fecha_corrida"),
        F.count_if(corporate).alias("empresarial"),
        F.count_if(kept).alias("conservadas"),
    )
    wide = with_scalars(counts, total).withColumn("duplicado", F.col("total") - F.col("earliest"))
    stacked = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return wide.selectExpr(f"stack({len(QUALITY_RULES)}, {stacked}) AS (regla, filas)")


def export_quality_report(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Audit of the contract cleaning: rows each rule removes. Written, then read back."""
    out = output_dir or fresh_dir(spark, "export_quality_report")
    quality_counts(read_programas(spark, source_dir)).coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ reference SQL (DuckDB)

EARLIEST_ROWS_CTE = """
earliest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY codigoPrograma, EstadoActual
      ORDER BY fechaSolicitud ASC NULLS LAST, TipoPrograma NULLS FIRST, tomador NULLS FIRST,
               Documento_cliente NULLS FIRST, FechaRescindido NULLS FIRST, valorCuota_1 NULLS FIRST,
               valorUltimaCuota NULLS FIRST, unnamed_21 NULLS FIRST, edad NULLS FIRST,
               fechaIdealPago_CuotaCancelada NULLS FIRST, Cuotas NULLS FIRST,
               GestionesRecaudo NULLS FIRST, Observaciones NULLS FIRST) AS rn_
    FROM programas) WHERE rn_ = 1)"""

PARSED_FIELDS_SQL = """
  CASE WHEN Documento_cliente IS NULL OR Documento_cliente = ''
            OR regexp_matches(Documento_cliente, '[CM]') THEN NULL
       ELSE Documento_cliente END AS idTomador,
  CASE WHEN valorCuota_1 IS NULL OR valorCuota_1 = '' OR contains(valorCuota_1, 'factura') THEN NULL
       ELSE TRY_CAST(valorCuota_1 AS DOUBLE) END AS valorCuota1,
  CASE WHEN regexp_full_match(fechaIdealPago_CuotaCancelada,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
       THEN CAST(day(TRY_CAST(fechaIdealPago_CuotaCancelada AS TIMESTAMP)) AS INTEGER) END AS diaPagoCuota"""

ISO_OK_SQL = ("(FechaRescindido IS NULL OR (regexp_matches(FechaRescindido, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')"
              " AND TRY_CAST(FechaRescindido AS TIMESTAMP) IS NOT NULL))")

CLEAN_ROWS_CTE = EARLIEST_ROWS_CTE + f""",
clean AS (
  SELECT codigoPrograma, EstadoActual, fechaSolicitud,
         TRY_CAST(FechaRescindido AS TIMESTAMP) AS FechaRescindido, tomador,
         {PARSED_FIELDS_SQL}, edad,
         inscritos_activos AS qPersonas, mascotas_activas AS qMascotas, valorUltimaCuota,
         LocalidadVenta, Cuotas, GestionesRecaudo
  FROM earliest
  WHERE unnamed_21 IS NULL AND TipoPrograma IS NOT NULL AND {ISO_OK_SQL}
    AND TipoPrograma <> 'Empresarial')"""

IMPUTED_ROWS_CTE = CLEAN_ROWS_CTE + """,
seg_means AS (
  SELECT qPersonas, qMascotas, avg(valorCuota1) AS m1, avg(valorUltimaCuota) AS m2
  FROM clean WHERE qPersonas IS NOT NULL AND qMascotas IS NOT NULL GROUP BY ALL),
imputed AS (
  SELECT * FROM clean WHERE valorCuota1 IS NOT NULL
  UNION ALL
  SELECT c.* REPLACE (s.m1 AS valorCuota1, s.m2 AS valorUltimaCuota)
  FROM clean c JOIN seg_means s USING (qPersonas, qMascotas)
  WHERE c.valorCuota1 IS NULL)"""

DURATION_ROWS_CTE = IMPUTED_ROWS_CTE + """,
as_of AS (SELECT max(fechaSolicitud) AS fecha_corte FROM programas),
raw_days AS (
  SELECT i.*, CAST(floor((epoch_us(coalesce(i.FechaRescindido, a.fecha_corte))
                          - epoch_us(i.fechaSolicitud)) / 86400000000.0) AS BIGINT) AS dias_brutos
  FROM imputed i CROSS JOIN as_of a),
day_means AS (
  SELECT qPersonas, qMascotas, avg(dias_brutos) AS md FROM raw_days
  WHERE qPersonas IS NOT NULL AND qMascotas IS NOT NULL GROUP BY ALL),
durations AS (
  SELECT r.*, CASE WHEN r.dias_brutos > 0 THEN r.dias_brutos ELSE d.md END AS duracion
  FROM raw_days r JOIN day_means d USING (qPersonas, qMascotas))"""

EARLIEST_REQUEST_PER_STATUS_SQL = f"""WITH {EARLIEST_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, fechaSolicitud, TipoPrograma, tomador, FechaRescindido
FROM earliest"""

EXPORT_AS_OF_TIME_SQL = "SELECT max(fechaSolicitud) AS fecha_corte FROM programas"

CONTRACT_FIELD_PARSING_SQL = f"SELECT codigoPrograma, {PARSED_FIELDS_SQL} FROM programas"

CLEAN_FAMILY_CONTRACTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, fechaSolicitud, FechaRescindido, tomador, idTomador, edad,
       qPersonas, qMascotas, valorCuota1, valorUltimaCuota, diaPagoCuota, LocalidadVenta
FROM clean"""

IMPUTE_FIRST_FEE_SQL = f"""WITH {IMPUTED_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, qPersonas, qMascotas, valorCuota1, valorUltimaCuota
FROM imputed"""

CONTRACT_DURATION_DAYS_SQL = f"""WITH {DURATION_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, dias_brutos, duracion FROM durations"""

STATUS_LABEL_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, trim(split_part(EstadoActual, '-', 1)) AS estado,
       CAST(CASE trim(split_part(EstadoActual, '-', 1)) WHEN 'Inactivo' THEN 1 WHEN 'Activo' THEN 0
       END AS INTEGER) AS etiqueta
FROM clean"""

FEE_CHANGE_SQL = f"""WITH {IMPUTED_ROWS_CTE}
SELECT codigoPrograma, EstadoActual, valorUltimaCuota - valorCuota1 AS cambioCuota FROM imputed"""

CANCELLATION_REASON_COUNTS_SQL = f"""WITH {EARLIEST_ROWS_CTE}
SELECT CASE WHEN strpos(EstadoActual, '-') > 0
            THEN trim(substr(EstadoActual, strpos(EstadoActual, '-') + 1)) END AS motivo,
       count(*) AS contratos
FROM earliest WHERE trim(split_part(EstadoActual, '-', 1)) = 'Inactivo'
GROUP BY 1"""

DUPLICATE_CONTRACT_REPORT_SQL = f"""WITH {EARLIEST_ROWS_CTE}
SELECT codigoPrograma, count(*) AS estados, min(fechaSolicitud) AS primera_solicitud,
       max(fechaSolicitud) AS ultima_solicitud
FROM earliest GROUP BY 1 HAVING count(*) > 1"""

BUSINESS_LINE_PROFILE_SQL = f"""WITH {EARLIEST_ROWS_CTE}
SELECT TipoPrograma, count(*) AS contratos FROM earliest
WHERE TipoPrograma IN ('Familiar', 'Empresarial') GROUP BY 1"""

EXPORT_QUALITY_REPORT_SQL = f"""WITH {EARLIEST_ROWS_CTE},
flags AS (
  SELECT unnamed_21 IS NOT NULL AS o,
         unnamed_21 IS NULL AND TipoPrograma IS NULL AS u,
         unnamed_21 IS NULL AND TipoPrograma IS NOT NULL AND NOT {ISO_OK_SQL} AS s,
         unnamed_21 IS NULL AND TipoPrograma IS NOT NULL AND {ISO_OK_SQL} AS d,
         TipoPrograma AS t
  FROM earliest),
c AS (
  SELECT (SELECT count(*) FROM programas) - count(*) AS duplicado,
         count_if(o) AS desbordado, count_if(u) AS sin_tipo, count_if(s) AS fecha_corrida,
         count_if(d AND t = 'Empresarial') AS empresarial,
         count_if(d AND t <> 'Empresarial') AS conservadas
  FROM flags)
SELECT regla, CAST(filas AS BIGINT) AS filas FROM c
UNPIVOT (filas FOR regla IN (duplicado, desbordado, sin_tipo, fecha_corrida, empresarial, conservadas))"""

