"""Keyed parquet tables that writers only append to.

Each write adds its rows under a new ``_version``, and readers pick the right row of each key. Earlier
rows stay readable whatever happens to a write. One that ends halfway leaves some keys at their earlier
rows, and repeating it completes the table. A write costs as much as its rows, however large the table is.
One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "_version"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows ever written, with ``_version``. A table without rows or files is empty."""
    versioned = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], versioned)
    return spark.read.schema(versioned).parquet(path)


def append_version(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table as the newest version of their keys."""
    [newest] = read_versions(rows.sparkSession, path, T.StructType()).agg(F.max(VERSION)).first()
    version = 0 if newest is None else newest + 1
    (rows.withColumn(VERSION, F.lit(version).cast("long"))
     .write.mode("append").partitionBy(VERSION).parquet(path))


def read_newest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key; null is a key like any other."""
    figures = F.struct(*[c for c in schema.names if c not in keys])
    return (read_versions(spark, path, schema).groupBy(*keys)
            .agg(F.max_by(figures, VERSION).alias("_row")).select(*keys, "_row.*"))
