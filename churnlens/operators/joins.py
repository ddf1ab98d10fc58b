"""Computing a table once, and joining one-row aggregates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpoint_root, fresh_dir


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder; the lineage ends there.

    The rows are cached only while the checkpoint is written, so the input is
    computed once and no executor memory stays pinned afterwards.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared work folder and read from there.

    Unlike a checkpoint, the table takes little room, is read column by column, and has a known size by
    which Spark plans joins.
    """
    path = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (a global ``agg``) to every row.

    A global aggregate has exactly one row by construction, so broadcasting it is
    always bounded.
    """
    return df.crossJoin(F.broadcast(one_row))
