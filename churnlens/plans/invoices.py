"""Invoices unnested from the ``Cuotas`` JSON text of the contract export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schemas
from churnlens.functions import json_arrays as J
from churnlens.functions import parsing as P
from churnlens.plans.contracts import (
    CLEAN_ROWS_CTE, DURATION_ROWS_CTE, EARLIEST_ROWS_CTE, KEYS, clean_family_rows,
    earliest_rows, family_durations, status_columns,
)
from churnlens.session import fresh_dir
from churnlens.sources.tables import read_programas

AMOUNTS = ["valorTotalFacturaSinDescuento", "valorTotalFacturaConDescuento",
           "valorCuotaSinDescuento", "valorCuotaConDescuento", "porcentajeDescuento",
           "valorDescuento"]
LINE_COLUMNS = ["codigoPrograma", "factura", "valorTotalFacturaSinDescuento",
                "valorTotalFacturaConDescuento", "contrato", "cuota", "valorCuotaSinDescuento",
                "valorCuotaConDescuento", "porcentajeDescuento", "valorDescuento",
                "periodoInicial", "periodoFinal"]


def _schema(fields: Sequence[str]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))


def invoice_rows(rows: DataFrame, fields: Sequence[str] = tuple(schemas.INVOICE_FIELDS),
                 key: str = "codigoPrograma", col: str = "Cuotas") -> DataFrame:
    """One typed row per invoice object of ``col``.

    Only ``fields`` are parsed; the JSON reader skips the other keys, so a job
    that needs three fields does not materialise nine.
    """
    raw = rows.select(key, F.inline(J.parse_array(F.col(col), _schema(fields))))
    out = [F.col(key)]
    for f in fields:
        if f in AMOUNTS:
            out.append(P.to_number(F.col(f)).alias(f))
        elif f == "cuota":
            contract, instalment = P.instalment_parts(F.col("cuota"))
            out += [contract.alias("contrato"), instalment.alias("cuota")]
        elif f == "periodoCuota":
            start, end = P.period_dates(F.col("periodoCuota"))
            out += [start.alias("periodoInicial"), end.alias("periodoFinal")]
        else:
            out.append(F.col(f))
    return raw.select(*out)


def invoice_totals(lines: DataFrame, key: str = "codigoPrograma") -> DataFrame:
    """Invoice count, mean discount percentage and discounted-invoice count per key."""
    return lines.groupBy(key).agg(
        F.count("factura").alias("qFacturas"),
        F.avg("porcentajeDescuento").alias("promPercDesc"),
        F.count_if(F.col("valorDescuento") > 0).alias("qDescOtorgado"),
    )


SUMMARY_FIELDS = ["factura", "porcentajeDescuento", "valorDescuento"]


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per invoice of each de-duplicated contract row."""
    rows = earliest_rows(read_programas(spark, source_dir), ["Cuotas"])
    return invoice_rows(rows).select(*LINE_COLUMNS)


def invoice_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract code: invoice count, mean discount and discounted-invoice count."""
    rows = earliest_rows(read_programas(spark, source_dir), ["Cuotas"])
    return invoice_totals(invoice_rows(rows, SUMMARY_FIELDS))


def monthly_discount_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per billing month: invoices, mean discount percentage and total discount."""
    rows = earliest_rows(read_programas(spark, source_dir), ["Cuotas"])
    lines = invoice_rows(rows, ["porcentajeDescuento", "valorDescuento", "periodoCuota"])
    return (lines.where(F.col("periodoInicial").isNotNull())
            .groupBy(F.trunc("periodoInicial", "month").alias("mes"))
            .agg(F.count(F.lit(1)).alias("facturas"),
                 F.avg("porcentajeDescuento").alias("promPercDesc"),
                 F.coalesce(F.sum("valorDescuento"), F.lit(0.0)).alias("descuentoTotal")))


def codes_with_invoices(programas: DataFrame, earliest: DataFrame | None = None) -> DataFrame:
    """Distinct contract codes with at least one invoice line."""
    rows = earliest if earliest is not None else earliest_rows(programas, ["Cuotas"])
    return invoice_rows(rows, ["factura"]).select("codigoPrograma").distinct()


def contracts_without_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean family contract rows whose code has no invoice line; the invoice join drops them."""
    programas = read_programas(spark, source_dir)
    clean = clean_family_rows(programas).select(*KEYS, "fechaSolicitud")
    return clean.join(codes_with_invoices(programas), "codigoPrograma", "left_anti")


def discount_summary_rows(programas: DataFrame, extra: Sequence[str] = (),
                          earliest: DataFrame | None = None) -> DataFrame:
    """Clean rows with durations, inner-joined to the invoice figures pooled per code."""
    base = family_durations(programas, ["Cuotas", *extra], earliest)
    totals = invoice_totals(invoice_rows(base.select("codigoPrograma", "Cuotas"), SUMMARY_FIELDS))
    return base.drop("Cuotas").join(totals, "codigoPrograma", "inner")


def family_contract_discount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each cleaned family contract with invoices: state, duration and mean discount."""
    rows = discount_summary_rows(read_programas(spark, source_dir))
    return rows.select("codigoPrograma", status_columns()[0], "duracion", "qFacturas", "promPercDesc")


def quarantine_rows(programas: DataFrame) -> DataFrame:
    """Export rows whose invoice or collection JSON is not a valid array."""
    cells = programas.selectExpr(
        "codigoPrograma", "EstadoActual",
        "stack(2, 'Cuotas', Cuotas, 'GestionesRecaudo', GestionesRecaudo) AS (columna, texto)")
    bad = cells.where(F.col("texto").isNotNull() & ~J.is_json_array(F.col("texto")))
    return bad.select("codigoPrograma", "EstadoActual", "columna",
                      F.length("texto").alias("longitud"),
                      J.complete_object_count(F.col("texto")).alias("objetos_completos"))


def invalid_json_quarantine(spark: SparkSession, source_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Quarantine table of rows with invalid JSON arrays. Written, then read back."""
    out = output_dir or fresh_dir(spark, "invalid_json_quarantine")
    quarantine_rows(read_programas(spark, source_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ reference SQL (DuckDB)

# A flat JSON object, and the complete objects that open an array (RE2 syntax).
OBJECT_RE = r'\{(?:[^{}"]|"(?:[^"\\]|\\.)*")*\}'
PREFIX_RE = r'^\s*\[\s*(' + OBJECT_RE + r'(?:\s*,\s*' + OBJECT_RE + r')*)'


def _objects_sql(col: str) -> str:
    return (f"CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
            f"THEN regexp_extract_all({col}, '{OBJECT_RE}') "
            f"ELSE regexp_extract_all(regexp_extract({col}, '{PREFIX_RE}', 1), '{OBJECT_RE}') END")


def _num(field: str) -> str:
    return f"TRY_CAST(json_extract_string(o, '$.{field}') AS DOUBLE) AS {field}"


_CUOTA_RE = "^Contrato# ([0-9]+)-Cuota# ([0-9]+)$"
_PERIOD_RE = "^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) - ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$"

INVOICE_OBJECTS_SQL = f"""
  SELECT codigoPrograma, factura, valorTotalFacturaSinDescuento, valorTotalFacturaConDescuento,
    CASE WHEN regexp_matches(cu, '{_CUOTA_RE}') THEN TRY_CAST(regexp_extract(cu, '{_CUOTA_RE}', 1) AS BIGINT) END AS contrato,
    CASE WHEN regexp_matches(cu, '{_CUOTA_RE}') THEN TRY_CAST(regexp_extract(cu, '{_CUOTA_RE}', 2) AS INTEGER) END AS cuota,
    valorCuotaSinDescuento, valorCuotaConDescuento, porcentajeDescuento, valorDescuento,
    CASE WHEN regexp_matches(pe, '{_PERIOD_RE}') THEN CAST(try_strptime(regexp_extract(pe, '{_PERIOD_RE}', 1), '%d/%m/%Y') AS DATE) END AS periodoInicial,
    CASE WHEN regexp_matches(pe, '{_PERIOD_RE}') THEN CAST(try_strptime(regexp_extract(pe, '{_PERIOD_RE}', 2), '%d/%m/%Y') AS DATE) END AS periodoFinal
  FROM (
    SELECT codigoPrograma, json_extract_string(o, '$.factura') AS factura,
      {_num('valorTotalFacturaSinDescuento')}, {_num('valorTotalFacturaConDescuento')},
      json_extract_string(o, '$.cuota') AS cu,
      {_num('valorCuotaSinDescuento')}, {_num('valorCuotaConDescuento')},
      {_num('porcentajeDescuento')}, {_num('valorDescuento')},
      json_extract_string(o, '$.periodoCuota') AS pe
    FROM (SELECT codigoPrograma, unnest({_objects_sql('Cuotas')}) AS o FROM SOURCE_ROWS))"""

INVOICE_LINES_CTE = EARLIEST_ROWS_CTE + f""",
lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'earliest')})"""

INVOICE_LINES_SQL = f"WITH {INVOICE_LINES_CTE} SELECT * FROM lines"

INVOICE_SUMMARY_SQL = f"""WITH {INVOICE_LINES_CTE}
SELECT codigoPrograma, count(factura) AS qFacturas, avg(porcentajeDescuento) AS promPercDesc,
       count_if(valorDescuento > 0) AS qDescOtorgado
FROM lines GROUP BY 1"""

MONTHLY_DISCOUNT_PROFILE_SQL = f"""WITH {INVOICE_LINES_CTE}
SELECT CAST(date_trunc('month', periodoInicial) AS DATE) AS mes, count(*) AS facturas,
       avg(porcentajeDescuento) AS promPercDesc, coalesce(sum(valorDescuento), 0.0) AS descuentoTotal
FROM lines WHERE periodoInicial IS NOT NULL GROUP BY 1"""

CONTRACTS_WITHOUT_INVOICES_SQL = f"""WITH {CLEAN_ROWS_CTE},
lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'earliest')})
SELECT codigoPrograma, EstadoActual, fechaSolicitud FROM clean
WHERE codigoPrograma NOT IN (SELECT codigoPrograma FROM lines)"""

DISCOUNT_SUMMARY_CTE = DURATION_ROWS_CTE + f""",
summary_lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'durations')}),
totals AS (
  SELECT codigoPrograma, count(factura) AS qFacturas, avg(porcentajeDescuento) AS promPercDesc,
         count_if(valorDescuento > 0) AS qDescOtorgado
  FROM summary_lines GROUP BY 1),
summary AS (SELECT d.*, t.qFacturas, t.promPercDesc, t.qDescOtorgado
            FROM durations d JOIN totals t USING (codigoPrograma))"""

FAMILY_CONTRACT_DISCOUNT_SUMMARY_SQL = f"""WITH {DISCOUNT_SUMMARY_CTE}
SELECT codigoPrograma, trim(split_part(EstadoActual, '-', 1)) AS estado, duracion, qFacturas,
       promPercDesc
FROM summary"""

INVALID_JSON_QUARANTINE_SQL = f"""
SELECT codigoPrograma, EstadoActual, columna, CAST(length(texto) AS INTEGER) AS longitud,
       CAST(len(regexp_extract_all(regexp_extract(texto, '{PREFIX_RE}', 1), '{OBJECT_RE}')) AS INTEGER)
         AS objetos_completos
FROM (SELECT codigoPrograma, EstadoActual, 'Cuotas' AS columna, Cuotas AS texto FROM programas
      UNION ALL
      SELECT codigoPrograma, EstadoActual, 'GestionesRecaudo', GestionesRecaudo FROM programas)
WHERE texto IS NOT NULL AND NOT (json_valid(texto) AND json_type(texto) = 'ARRAY')"""
