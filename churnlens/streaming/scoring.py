"""Streaming scoring of prepared contract rows with a saved churn model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.operators.keyed_tables import append_version, read_versions
from churnlens.plans.extract import with_label
from churnlens.plans.modelling import saved_model, score
from churnlens.session import fresh_dir
from churnlens.streaming.exports import _run

CODE = ["codigoPrograma"]


def flag_stream(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Codes of streamed active rows that the model predicts will cancel."""
    active = with_label(rows).where(F.col("etiqueta") == 0)
    return score(model, active).where(F.col("prediccion") == 1).select(*CODE)


def at_risk_scoring_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           checkpoint_dir: str | None = None, model_path: str | None = None,
                           file_glob: str | None = "datos_modelo*.parquet",
                           files_per_batch: int | None = None, continuous: bool = False) -> DataFrame:
    """Score extract files as they land; keep the flagged active codes in a keyed table.

    The model is loaded once, before the stream starts.
    """
    out = output_dir or fresh_dir(spark, "at_risk_scoring_stream")
    chk = checkpoint_dir or f"{out}/_checkpoints"
    model = saved_model(spark, source_dir, model_path)
    reader = spark.readStream.schema(schemas.DATOS_MODELO)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    flagged = flag_stream(reader.parquet(source_dir), model)
    target = f"{out}/desertores"

    def append(batch: DataFrame, batch_id: int) -> None:
        append_version(batch.distinct(), target)

    writer = (flagged.writeStream.outputMode("append").foreachBatch(append)
              .option("checkpointLocation", f"{chk}/desertores"))
    _run(writer, continuous)
    return read_versions(spark, target, flagged.schema).select(*CODE).distinct()
