"""The list that the retention team calls: flagged contracts with holder, address, fee and latest note."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators.cleaning import open_range
from churnlens.operators.joins import stored
from churnlens.operators.ordering import with_position
from churnlens.plans.notes import latest_note
from churnlens.session import fresh_dir
from churnlens.sources.reports import write_dated_csv
from churnlens.sources.tables import read_programas

CONTACT = ["EstadoActual", "tomador", "Direccion", "LocalidadVenta", "valorUltimaCuota", "Observaciones"]


def newest_rows(programas: DataFrame) -> DataFrame:
    """Per code, the contact fields of its newest export row that didn't overflow.

    Null times come last. Rows of the same time are ordered by the fields themselves, nulls last.
    """
    rows = programas.where("unnamed_21 IS NULL")
    age = F.timestamp_diff("MICROSECOND", F.col("fechaSolicitud"), F.lit("2100-01-01").cast("timestamp_ntz"))
    order = [F.isnull("fechaSolicitud"), age]
    for c in CONTACT:
        order += [F.isnull(c), F.col(c)]
    best = F.min(F.struct(*(o.alias(f"o{i}") for i, o in enumerate(order))))
    return rows.groupBy("codigoPrograma").agg(best.alias("best")).select(
        "codigoPrograma", *(F.col(f"best.o{2 * i + 3}").alias(c) for i, c in enumerate(CONTACT)))


def call_list(programas: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row per code of ``flagged``, numbered by fee, highest first; implausible fees count as missing."""
    codes = flagged.select("codigoPrograma").distinct()
    newest = newest_rows(programas.join(codes, "codigoPrograma", "left_semi"))
    fee = F.when(open_range(F.col("valorUltimaCuota"), config.FEE_LOWER, config.FEE_UPPER), F.col("valorUltimaCuota"))
    rows = codes.join(newest, "codigoPrograma", "left").withColumn("valorUltimaCuota", fee).select(
        "codigoPrograma", *CONTACT[:-1], latest_note(F.col("Observaciones")).alias("ultimaNota"),
        F.coalesce(-fee, F.lit(0.0)).alias("_fee"))
    return with_position(rows, ["_fee", "codigoPrograma"], "orden", 1).select(
        "orden", "codigoPrograma", *CONTACT[:-1], "ultimaNota")


def retention_call_list(spark: SparkSession, source_dir: str, flagged: DataFrame, output_dir: str | None = None,
                        run_date: dt.date | None = None) -> DataFrame:
    """The call list of the contracts in ``flagged``, also written as a dated CSV file under ``output_dir``."""
    calls = stored(call_list(read_programas(spark, source_dir), flagged))
    write_dated_csv(calls.orderBy("orden"), output_dir or fresh_dir(spark, "retention_call_list"), run_date, "llamadas")
    return calls
