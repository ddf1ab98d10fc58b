"""Streaming ingest of contract export files.

Each job reads export files as they land (fixed schema, no inference), keeps
its running state in Structured Streaming's state store, and appends the keys
changed in each micro-batch to a keyed parquet table with ``foreachBatch``.
Progress and state live under a checkpoint folder: stopping and restarting at
any point resumes from the last committed micro-batch, and a replayed batch
rewrites the same rows, so nothing is lost or counted twice.

By default the jobs process every file available now and stop
(``trigger(availableNow=True)``); pass ``continuous=True`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import config, schemas
from churnlens.functions import json_arrays as J
from churnlens.functions import parsing as P
from churnlens.operators.keyed_tables import append_version, read_newest
from churnlens.plans.contracts import KEYS, TIEBREAK
from churnlens.session import fresh_dir


def export_stream(spark: SparkSession, source: str, file_glob: str | None = "programas*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Export rows of the parquet files landing in ``source``."""
    reader = spark.readStream.schema(schemas.PROGRAMAS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query_builder, continuous: bool):
    writer = query_builder
    writer = writer.trigger(processingTime="30 seconds") if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def _earliest_by(figures: list, extra_tiebreak: list) -> F.Column:
    ordering = F.struct(F.col("fechaSolicitud").isNull(), F.col("fechaSolicitud"),
                        *[F.col(c) for c in TIEBREAK], *[F.col(c) for c in extra_tiebreak])
    return F.min_by(F.struct(*figures), ordering)


def _keep_current(state: DataFrame, target: str, checkpoint: str, continuous: bool) -> DataFrame:
    """Append the changed rows of ``state`` to the keyed table at ``target``; returns its current rows."""
    def append(batch: DataFrame, batch_id: int) -> None:
        append_version(batch, target)

    _run(state.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", checkpoint), continuous)
    return read_newest(state.sparkSession, target, state.schema, KEYS)


def _write_quarantine(rows: DataFrame, out: str, chk: str, continuous: bool):
    overflowed = rows.where(F.col("unnamed_21").isNotNull())
    writer = (overflowed.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out}/desbordados").option("checkpointLocation", f"{chk}/desbordados"))
    return _run(writer, continuous)


def contract_export_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None, file_glob: str | None = "programas*.parquet",
                           files_per_batch: int | None = None, continuous: bool = False) -> DataFrame:
    """Per (contract, status): earliest request and number of export rows, kept current."""
    out = output_dir or fresh_dir(spark, "contract_export_stream")
    chk = checkpoint_dir or f"{out}/_checkpoints"
    rows = export_stream(spark, source_dir, file_glob, files_per_batch)
    _write_quarantine(rows, out, chk, continuous)
    state = rows.where(F.col("unnamed_21").isNull()).groupBy(*KEYS).agg(
        F.min("fechaSolicitud").alias("fechaSolicitud"), F.count(F.lit(1)).alias("filas"))
    return _keep_current(state, f"{out}/programas_estado", f"{chk}/programas_estado", continuous)


def _invoice_figures() -> list:
    fields = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in
                                       ["factura", "porcentajeDescuento", "valorDescuento"]]))
    arr = J.parse_array(F.col("Cuotas"), fields)
    pct = F.filter(F.transform(arr, lambda x: P.to_number(x["porcentajeDescuento"])),
                   lambda v: v.isNotNull())
    return [
        F.coalesce(F.size(arr), F.lit(0)).alias("lineas"),
        F.coalesce(F.size(F.filter(arr, lambda x: x["factura"].isNotNull())), F.lit(0)).alias("facturas"),
        F.coalesce(F.aggregate(pct, F.lit(0.0), lambda a, v: a + v), F.lit(0.0)).alias("suma_desc"),
        F.coalesce(F.size(pct), F.lit(0)).alias("n_desc"),
        F.coalesce(F.size(F.filter(arr, lambda x: P.to_number(x["valorDescuento"]) > 0)),
                   F.lit(0)).alias("con_desc"),
    ]


def invoice_summary_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None, file_glob: str | None = "programas*.parquet",
                           files_per_batch: int | None = None, continuous: bool = False) -> DataFrame:
    """Per contract code: invoice count, mean discount and discounted invoices, kept current.

    Each (contract, status) contributes only its earliest-request row: a late
    row with an earlier request time replaces the figures counted before.
    """
    out = output_dir or fresh_dir(spark, "invoice_summary_stream")
    chk = checkpoint_dir or f"{out}/_checkpoints"
    rows = export_stream(spark, source_dir, file_glob, files_per_batch)
    figures = _invoice_figures()
    state = (rows.groupBy(*KEYS)
             .agg(_earliest_by(figures, ["Cuotas"]).alias("f"))
             .select(*KEYS, "f.*"))
    current = _keep_current(state, f"{out}/cuotas_estado", f"{chk}/cuotas_estado", continuous)
    return current.groupBy("codigoPrograma").agg(
        F.sum("facturas").cast("bigint").alias("qFacturas"),
        F.try_divide(F.sum("suma_desc"), F.sum("n_desc")).alias("promPercDesc"),
        F.sum("con_desc").cast("bigint").alias("qDescOtorgado"),
        F.sum("lineas").alias("lineas")).where("lineas > 0").drop("lineas")


def _usable(x) -> F.Column:
    return (x["Estado"].isNotNull() & P.usable_date_text(x["FechaEnvio"])
            & P.usable_date_text(x["fechaidealpago"]))


def _outcome_figures() -> list:
    arr = J.parse_array(F.col("GestionesRecaudo"), schemas.ATTEMPT_ARRAY)
    usable = F.filter(arr, _usable)
    out = [F.coalesce(F.size(usable), F.lit(0)).alias("usables")]
    def outcome_is(value: str):
        return lambda x: P.second_piece(x["Estado"]) == value

    for value, name in config.OUTCOME_COLUMNS.items():
        hits = F.filter(usable, outcome_is(value))
        out.append(F.coalesce(F.size(hits), F.lit(0)).alias(name))
    return out


def collection_outcome_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              file_glob: str | None = "programas*.parquet",
                              files_per_batch: int | None = None, continuous: bool = False) -> DataFrame:
    """Running per-code counts of usable collection attempts of each known outcome."""
    out = output_dir or fresh_dir(spark, "collection_outcome_stream")
    chk = checkpoint_dir or f"{out}/_checkpoints"
    rows = export_stream(spark, source_dir, file_glob, files_per_batch)
    state = (rows.groupBy(*KEYS)
             .agg(_earliest_by(_outcome_figures(), ["GestionesRecaudo"]).alias("f"))
             .select(*KEYS, "f.*"))
    names = list(config.OUTCOME_COLUMNS.values())
    current = _keep_current(state, f"{out}/gestiones_estado", f"{chk}/gestiones_estado", continuous)
    return current.groupBy("codigoPrograma").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in names],
        F.sum("usables").alias("usables")).where("usables > 0").drop("usables")


# ------------------------------------------------------------ reference SQL (DuckDB)

CONTRACT_EXPORT_STREAM_SQL = """
SELECT codigoPrograma, EstadoActual, min(fechaSolicitud) AS fechaSolicitud, count(*) AS filas
FROM programas WHERE unnamed_21 IS NULL GROUP BY 1, 2"""
