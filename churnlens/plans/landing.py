"""Landing the raw exports as typed tables, and the keyed contract-status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schemas
from churnlens.operators.dedup import keep_earliest
from churnlens.operators.keyed_tables import VERSION, append_version, read_versions
from churnlens.plans.contracts import KEYS, TIEBREAK, WIDE_TIEBREAK
from churnlens.session import fresh_dir
from churnlens.sources.reports import read_features_csv
from churnlens.sources.tables import read_inscritos, read_programas

LANDED_COLUMNS = [f.name for f in schemas.PROGRAMAS.fields
                  if f.name not in ("Estados", "fechaNacimiento", "Direccion", "coordenadas", "unnamed_21")]
UPSERT_COLUMNS = ["codigoPrograma", "EstadoActual", "fechaSolicitud", "TipoPrograma", "tomador",
                  "Cuotas", "GestionesRecaudo"]
STATUS_COLUMNS = [c for c in dict.fromkeys([*UPSERT_COLUMNS, *TIEBREAK, *WIDE_TIEBREAK]) if c != "unnamed_21"]
STATUS_SCHEMA = T.StructType([schemas.PROGRAMAS[c] for c in STATUS_COLUMNS])


def split_overflow(programas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed rows without the extra column, overflowed rows unchanged)."""
    overflowed = F.col("unnamed_21").isNotNull()
    return programas.where(~overflowed).drop("unnamed_21"), programas.where(overflowed)


def land_contract_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed landed export plus a quarantine of overflowed rows; returns the landed rows."""
    out = output_dir or fresh_dir(spark, "land_contract_export")
    landed, quarantined = split_overflow(read_programas(spark, source_dir))
    landed.write.mode("errorifexists").parquet(f"{out}/programas")
    quarantined.write.mode("errorifexists").parquet(f"{out}/programas_desbordados")
    return spark.read.schema(landed.schema).parquet(f"{out}/programas").select(*LANDED_COLUMNS)


def land_member_workbook(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed landed member rows; returns them as written."""
    out = output_dir or fresh_dir(spark, "land_member_workbook")
    read_inscritos(spark, source_dir).write.mode("errorifexists").parquet(f"{out}/inscritos")
    return spark.read.schema(schemas.INSCRITOS).parquet(f"{out}/inscritos")


def land_prepared_features(spark: SparkSession, csv_path: str, output_dir: str | None = None) -> DataFrame:
    """The prepared feature extract from its CSV file as a typed table; returns it as written."""
    out = output_dir or fresh_dir(spark, "land_prepared_features")
    read_features_csv(spark, csv_path).write.mode("errorifexists").parquet(f"{out}/datos_modelo")
    return spark.read.schema(schemas.DATOS_MODELO).parquet(f"{out}/datos_modelo")


def _earliest(rows: DataFrame) -> DataFrame:
    tiebreak = [c for c in STATUS_COLUMNS if c not in (*KEYS, "fechaSolicitud")]
    return keep_earliest(rows, KEYS, "fechaSolicitud", tiebreak)


def upsert_export(batch: DataFrame, target: str, quarantine: str) -> None:
    """Add one export batch to the keyed contract-status table at ``target``.

    Overflowed rows are appended to ``quarantine`` instead.
    """
    landed, overflowed = split_overflow(batch)
    overflowed.write.mode("append").parquet(quarantine)
    append_version(_earliest(landed.select(*STATUS_COLUMNS)), target)


def read_status_table(spark: SparkSession, target: str) -> DataFrame:
    """The earliest request of each (contract, status) over all batches; a null time never beats a time."""
    return _earliest(read_versions(spark, target, STATUS_SCHEMA).drop(VERSION)).select(*UPSERT_COLUMNS)


def contract_export_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           batches: int = 1) -> DataFrame:
    """Merge the export into an initially empty keyed table, in ``batches`` slices by request order."""
    out = output_dir or fresh_dir(spark, "contract_export_upsert")
    programas = read_programas(spark, source_dir)
    slice_of = F.pmod(F.xxhash64("codigoPrograma", "fechaSolicitud"), F.lit(batches))
    for i in range(batches):
        upsert_export(programas.where(slice_of == i), f"{out}/programas_estado",
                      f"{out}/programas_desbordados")
    return read_status_table(spark, f"{out}/programas_estado")


# ------------------------------------------------------------ reference SQL (DuckDB)

LAND_CONTRACT_EXPORT_SQL = f"SELECT {', '.join(LANDED_COLUMNS)} FROM programas WHERE unnamed_21 IS NULL"

LAND_MEMBER_WORKBOOK_SQL = "SELECT * FROM inscritos"

CONTRACT_EXPORT_UPSERT_SQL = f"""
SELECT {', '.join(UPSERT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY codigoPrograma, EstadoActual
    ORDER BY fechaSolicitud ASC NULLS LAST, TipoPrograma NULLS FIRST, tomador NULLS FIRST,
             Documento_cliente NULLS FIRST, FechaRescindido NULLS FIRST, valorCuota_1 NULLS FIRST,
             valorUltimaCuota NULLS FIRST, edad NULLS FIRST, fechaIdealPago_CuotaCancelada NULLS FIRST,
             Cuotas NULLS FIRST, GestionesRecaudo NULLS FIRST, Observaciones NULLS FIRST) AS rn_
  FROM programas WHERE unnamed_21 IS NULL)
WHERE rn_ = 1"""
