"""Collection attempts unnested from the ``GestionesRecaudo`` JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config, schemas
from churnlens.functions import json_arrays as J
from churnlens.functions import parsing as P
from churnlens.operators.joins import stored, with_scalars
from churnlens.operators.pivots import count_pivot, multi_pivot
from churnlens.plans.contracts import (
    CLEAN_ROWS_CTE, KEYS, clean_family_rows, earliest_rows, shared_earliest,
)
from churnlens.plans.invoices import (
    DISCOUNT_SUMMARY_CTE, INVOICE_OBJECTS_SQL, OBJECT_RE, PREFIX_RE, codes_with_invoices,
    discount_summary_rows,
)
from churnlens.sources.tables import read_programas

ATTEMPT_COLUMNS = ["codigoPrograma", "estado", "comentario", "fechaEnvio", "fechaIdealPago", "Mensaje"]


def attempt_rows(rows: DataFrame, key: str = "codigoPrograma", col: str = "GestionesRecaudo") -> DataFrame:
    """Usable collection attempts: state and outcome split, both dates valid.

    An attempt is kept when its state and both date texts are present, each date
    text has at least ten characters and no lower-case ``a``, and its first ten
    characters read as ``yyyy-MM-dd``.
    """
    raw = rows.select(key, F.inline(J.parse_array(F.col(col), schemas.ATTEMPT_ARRAY)))
    usable = (F.col("Estado").isNotNull() & P.usable_date_text(F.col("FechaEnvio"))
              & P.usable_date_text(F.col("fechaidealpago")))
    return raw.where(usable).select(
        key,
        P.status_prefix(F.col("Estado")).alias("estado"),
        P.second_piece(F.col("Estado")).alias("comentario"),
        P.leading_date(F.col("FechaEnvio")).alias("fechaEnvio"),
        P.leading_date(F.col("fechaidealpago")).alias("fechaIdealPago"),
        "Mensaje",
    )


def export_attempts(programas: DataFrame, earliest: DataFrame | None = None) -> DataFrame:
    """Usable attempts of every de-duplicated export row."""
    rows = earliest if earliest is not None else earliest_rows(programas, ["GestionesRecaudo"])
    return attempt_rows(rows)


def modelled_attempts(programas: DataFrame, earliest: DataFrame | None = None) -> DataFrame:
    """Attempts of codes that have a clean family row and at least one invoice line."""
    clean_codes = clean_family_rows(programas, earliest=earliest).select("codigoPrograma").distinct()
    attempts = export_attempts(programas, earliest)
    attempts = attempts.join(clean_codes, "codigoPrograma", "left_semi")
    return attempts.join(codes_with_invoices(programas, earliest), "codigoPrograma", "left_semi")


def outcome_rarity(attempts: DataFrame, share: float = config.OUTCOME_SHARE) -> DataFrame:
    """Attempts per non-null outcome, flagged rare under ``share`` of those attempts."""
    counted = attempts.where(F.col("comentario").isNotNull())
    total = counted.agg(F.count(F.lit(1)).alias("_total"))
    per_outcome = counted.groupBy("comentario").agg(F.count(F.lit(1)).alias("intentos"))
    return with_scalars(per_outcome, total).select(
        "comentario", "intentos", (F.col("intentos") < F.col("_total") * share).alias("rara"))


def frequent_outcome_counts(programas: DataFrame, earliest: DataFrame | None = None) -> DataFrame:
    """Per code, attempts of each known outcome, rare outcomes folded away."""
    # Read twice below; the JSON texts are only parsed once.
    attempts = stored(modelled_attempts(programas, earliest).select("codigoPrograma", "comentario"))
    frequent = outcome_rarity(attempts).where(~F.col("rara")).select("comentario")
    kept = attempts.join(frequent, "comentario", "left_semi")
    return count_pivot(kept, "codigoPrograma", "comentario", config.OUTCOME_COLUMNS)


def with_outcome_counts(rows: DataFrame, programas: DataFrame,
                        earliest: DataFrame | None = None) -> DataFrame:
    """Rows with the four outcome counts of their code; codes without attempts get zeros."""
    counts = frequent_outcome_counts(programas, earliest)
    names = list(config.OUTCOME_COLUMNS.values())
    return rows.join(counts, "codigoPrograma", "left").fillna(0, names)


# ----------------------------------------------------------------------------- jobs

def collection_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable collection attempts of each de-duplicated export row."""
    return export_attempts(read_programas(spark, source_dir)).select(*ATTEMPT_COLUMNS)


def collection_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from the ideal payment date to the sent date of each usable attempt."""
    attempts = export_attempts(read_programas(spark, source_dir))
    return attempts.select("codigoPrograma", "fechaIdealPago",
                           F.datediff("fechaEnvio", "fechaIdealPago").alias("dias_gestion"))


def rare_collection_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome frequencies of the modelled attempts, rare ones flagged."""
    return outcome_rarity(modelled_attempts(read_programas(spark, source_dir)))


def collection_outcome_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per summarised contract row, attempts of each known frequent outcome."""
    programas = read_programas(spark, source_dir)
    earliest = shared_earliest(programas)
    rows = discount_summary_rows(programas, earliest=earliest).select(*KEYS)
    return with_outcome_counts(rows, programas, earliest) \
        .select(*KEYS, *config.OUTCOME_COLUMNS.values())


def outcome_measures_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code with attempts: count and latest sent date of each known outcome."""
    attempts = export_attempts(read_programas(spark, source_dir))
    wide = multi_pivot(attempts, "codigoPrograma", "comentario", config.OUTCOME_COLUMNS, {
        "intentos": lambda hit: F.count_if(hit),
        "ultimoEnvio": lambda hit: F.max(F.when(hit, F.col("fechaEnvio"))),
    })
    return wide


# ------------------------------------------------------------ reference SQL (DuckDB)

def _attempt_objects_sql(source: str) -> str:
    objects = (f"CASE WHEN json_valid(GestionesRecaudo) AND json_type(GestionesRecaudo) = 'ARRAY' "
               f"THEN regexp_extract_all(GestionesRecaudo, '{OBJECT_RE}') "
               f"ELSE regexp_extract_all(regexp_extract(GestionesRecaudo, '{PREFIX_RE}', 1), "
               f"'{OBJECT_RE}') END")
    return f"""
  SELECT codigoPrograma, trim(split_part(es, '-', 1)) AS estado,
         CASE WHEN strpos(es, '-') > 0 THEN trim(split_part(es, '-', 2)) END AS comentario,
         CAST(TRY_CAST(left(fe, 10) AS DATE) AS DATE) AS fechaEnvio,
         CAST(TRY_CAST(left(fi, 10) AS DATE) AS DATE) AS fechaIdealPago, Mensaje
  FROM (SELECT codigoPrograma, json_extract_string(o, '$.Estado') AS es,
               json_extract_string(o, '$.FechaEnvio') AS fe,
               json_extract_string(o, '$.fechaidealpago') AS fi,
               json_extract_string(o, '$.Mensaje') AS Mensaje
        FROM (SELECT codigoPrograma, unnest({objects}) AS o FROM {source}))
  WHERE es IS NOT NULL AND fe IS NOT NULL AND fi IS NOT NULL
    AND length(fe) >= 10 AND length(fi) >= 10 AND NOT contains(fe, 'a') AND NOT contains(fi, 'a')
    AND regexp_full_match(left(fe, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(left(fi, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(left(fe, 10) AS DATE) IS NOT NULL AND TRY_CAST(left(fi, 10) AS DATE) IS NOT NULL"""


ATTEMPTS_CTE = CLEAN_ROWS_CTE + f""",
attempts AS ({_attempt_objects_sql('earliest')}),
lines AS ({INVOICE_OBJECTS_SQL.replace('SOURCE_ROWS', 'earliest')}),
modelled AS (
  SELECT * FROM attempts
  WHERE codigoPrograma IN (SELECT codigoPrograma FROM clean)
    AND codigoPrograma IN (SELECT codigoPrograma FROM lines)),
rarity AS (
  SELECT comentario, count(*) AS intentos,
         count(*) < (SELECT count(*) FROM modelled WHERE comentario IS NOT NULL) * {config.OUTCOME_SHARE}
           AS rara
  FROM modelled WHERE comentario IS NOT NULL GROUP BY 1)"""

COLLECTION_ATTEMPTS_SQL = f"WITH {ATTEMPTS_CTE} SELECT * FROM attempts"

COLLECTION_LAG_DAYS_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT codigoPrograma, fechaIdealPago, CAST(fechaEnvio - fechaIdealPago AS INTEGER) AS dias_gestion
FROM attempts"""

RARE_COLLECTION_OUTCOMES_SQL = f"WITH {ATTEMPTS_CTE} SELECT * FROM rarity"


def _count_cols(source: str) -> str:
    return ", ".join(f"count_if(comentario = '{v}') AS {n}" for v, n in config.OUTCOME_COLUMNS.items())


OUTCOME_COUNTS_CTE = """,
outcome_counts AS (
  SELECT codigoPrograma, {cols}
  FROM modelled WHERE comentario IN (SELECT comentario FROM rarity WHERE NOT rara)
  GROUP BY 1)""".format(cols=_count_cols("modelled"))

COLLECTION_OUTCOME_PIVOT_SQL = (
    "WITH " + DISCOUNT_SUMMARY_CTE + ",\n" + ATTEMPTS_CTE.replace(CLEAN_ROWS_CTE + ",", "", 1)
    .replace("FROM clean)", "FROM clean)", 1) + OUTCOME_COUNTS_CTE + """
SELECT s.codigoPrograma, s.EstadoActual, """ + ", ".join(
        f"coalesce(o.{n}, 0) AS {n}" for n in config.OUTCOME_COLUMNS.values()) + """
FROM summary s LEFT JOIN outcome_counts o USING (codigoPrograma)""")

OUTCOME_MEASURES_PIVOT_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT codigoPrograma, """ + ", ".join(
    f"count_if(comentario = '{v}') AS {n}_intentos, "
    f"max(CASE WHEN comentario = '{v}' THEN fechaEnvio END) AS {n}_ultimoEnvio"
    for v, n in config.OUTCOME_COLUMNS.items()) + """
FROM attempts GROUP BY 1"""

COLLECTION_OUTCOME_COUNTS_SQL = f"""WITH {ATTEMPTS_CTE}
SELECT codigoPrograma, """ + ", ".join(
    f"count_if(comentario = '{v}') AS {n}" for v, n in config.OUTCOME_COLUMNS.items()) + """
FROM attempts GROUP BY 1"""
