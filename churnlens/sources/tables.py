"""Readers of the three raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``source_dir`` with its explicit schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(source_dir, name))


def read_programas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract export rows, one per export line."""
    return read_table(spark, source_dir, "programas")


def read_inscritos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Covered-member workbook rows."""
    return read_table(spark, source_dir, "inscritos")


def read_datos_modelo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared feature extract, one row per contract and plan."""
    return read_table(spark, source_dir, "datos_modelo")
