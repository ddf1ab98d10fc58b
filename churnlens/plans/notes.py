"""Dated observation notes of the contract export, cleaned for text analysis.

``Observaciones`` holds one note per line as ``dd/MM/yyyy HH:mm text``. Notes
from the analysis window (the last 300 days up to the export's as-of date) feed
text analysis; a sentiment label is derived from mean negative and positive
scores of a contract's notes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.functions.labels import sentiment_label
from churnlens.functions.text import clean_text
from churnlens.operators.joins import with_scalars
from churnlens.plans.contracts import EARLIEST_ROWS_CTE, KEYS, as_of_time, earliest_rows
from churnlens.plans.members import clean_text_sql
from churnlens.sources.tables import read_programas

NOTE_PREFIX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} "


def note_time(line: Column) -> Column:
    """Time of a note line; null if the line isn't a dated note."""
    iso = F.concat(F.substring(line, 7, 4), F.lit("-"), F.substring(line, 4, 2), F.lit("-"),
                   F.substring(line, 1, 2), F.substring(line, 11, 6))
    return F.when(line.rlike(NOTE_PREFIX), iso.try_cast("timestamp_ntz"))


def latest_note(observations: Column) -> Column:
    """The note line with the latest time, unchanged; of equal times the last one; null if there is none.

    Works inside the cell: notes never become rows.
    """
    lines = F.transform(F.split(observations, "\r?\n", -1), lambda line, i: F.struct(note_time(line).alias("fecha"), i.alias("i"), line.alias("linea")))
    return F.array_max(F.filter(lines, lambda n: n["fecha"].isNotNull()))["linea"]


def note_lines(rows: DataFrame) -> DataFrame:
    """One row per valid dated note line: ``fecha`` and the raw text after the prefix."""
    lines = rows.select(*KEYS, F.explode(F.split(F.col("Observaciones"), "\r?\n", -1)).alias("linea"))
    dated = lines.withColumn("fecha", note_time(F.col("linea")))
    return dated.where(F.col("fecha").isNotNull()).select(
        *KEYS, "fecha", F.substring("linea", 18, 1 << 30).alias("nota"))


def recent_notes(programas: DataFrame, days: int = config.NOTES_WINDOW_DAYS) -> DataFrame:
    """Cleaned notes dated within ``days`` days before the as-of date, inclusive."""
    notes = note_lines(earliest_rows(programas, ["Observaciones"]))
    window = as_of_time(programas).select(
        F.to_date("fecha_corte").alias("_hasta"), F.date_sub(F.to_date("fecha_corte"), days).alias("_desde"))
    kept = with_scalars(notes, window).where(
        (F.to_date("fecha") >= F.col("_desde")) & (F.to_date("fecha") <= F.col("_hasta")))
    return kept.select(*KEYS, "fecha", clean_text(F.col("nota")).alias("texto"))


def sentiment_labels(scores: DataFrame, negative: str = "negativo", positive: str = "positivo",
                     keys=("codigoPrograma",)) -> DataFrame:
    """Per key: mean negative and positive note scores and the sentiment label.

    ``"1"`` negative, ``"2"`` positive, ``"0"`` neutral (ties and missing scores).
    """
    means = scores.groupBy(*keys).agg(F.avg(negative).alias("mean_neg"), F.avg(positive).alias("mean_pos"))
    return means.withColumn("sentimiento", sentiment_label(F.col("mean_neg"), F.col("mean_pos")))


def recent_observation_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated notes of the last 300 days before the as-of time, cleaned for text analysis."""
    return recent_notes(read_programas(spark, source_dir))


def contract_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment per contract from the mean scores of its notes; exact copies of a scored note count once."""
    return sentiment_labels(spark.read.parquet(f"{source_dir}/notas_sentimiento.parquet").distinct())


# ------------------------------------------------------------ reference SQL (DuckDB)

RECENT_OBSERVATION_NOTES_SQL = f"""WITH {EARLIEST_ROWS_CTE},
lines AS (SELECT codigoPrograma, EstadoActual, unnest(string_split_regex(Observaciones, '\\r?\\n')) AS linea
          FROM earliest),
dated AS (SELECT *, CAST(try_strptime(left(linea, 16), '%d/%m/%Y %H:%M') AS TIMESTAMP) AS fecha
          FROM lines WHERE regexp_matches(linea, '{NOTE_PREFIX}')),
window_ AS (SELECT CAST(max(fechaSolicitud) AS DATE) AS hasta FROM programas)
SELECT codigoPrograma, EstadoActual, fecha, {clean_text_sql('substr(linea, 18)')} AS texto
FROM dated, window_
WHERE fecha IS NOT NULL AND CAST(fecha AS DATE) >= hasta - INTERVAL {config.NOTES_WINDOW_DAYS} DAY
  AND CAST(fecha AS DATE) <= hasta"""
