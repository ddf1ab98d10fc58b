"""Readers and writers of prepared feature files and dated run outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schemas

# Text keeps its spaces, quotes and line breaks. An empty text is written as "", a null as nothing.
_CSV = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A blank field reads as null, so no text may stand for null when reading.
_NO_TEXT = "\u0000null\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder with a header, as written by :func:`write_csv`.

    Columns are found by their names in the header; the result has the order and types of ``schema``.
    Fields may contain line breaks, so each file is read by one task.
    """
    reader = spark.read.options(**_CSV, multiLine="true", nullValue=_NO_TEXT, emptyValue="")
    names = reader.csv(path, schema=None).columns
    missing = [f.name for f in schema if f.name not in names]
    if missing:
        raise ValueError(f"columns missing in {path}: {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema}
    found = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
    return reader.schema(found).csv(path).select(*(f.name for f in schema))


def write_csv(df: DataFrame, path: str) -> None:
    """``df`` as CSV files with a header, such that :func:`read_csv` gives back equal values."""
    # Line breaks at the edge of a field only survive in quotes, hence quotes around every text.
    df.write.mode("errorifexists").options(**_CSV, nullValue="", emptyValue='""').csv(path)


def read_features_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.DATOS_MODELO) -> DataFrame:
    """A prepared feature table saved as CSV with a header, read with declared types."""
    return read_csv(spark, path, schema)


def dated_path(out_dir: str, stem: str, suffix: str, run_date: dt.date | None = None) -> str:
    run_date = run_date or dt.date.today()
    return f"{out_dir.rstrip('/')}/{stem}{run_date.isoformat()}.{suffix}"


def write_dated_csv(df: DataFrame, out_dir: str, run_date: dt.date | None = None,
                    stem: str = "desertores") -> str:
    """Write ``df`` with a header under ``out_dir/<stem><date>.csv``; returns that folder."""
    path = dated_path(out_dir, stem, "csv", run_date)
    write_csv(df, path)
    return path
