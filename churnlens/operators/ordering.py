"""Dense positions in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import materialize


def with_position(df: DataFrame, order: Sequence[str], out: str = "orden", start: int = 1) -> DataFrame:
    """Add ``out``: the row's 0-based position in ascending ``order``, plus ``start``.

    A window without a partition would put every row in one task. Instead the
    rows are range-partitioned and sorted, each partition's row count is taken
    (one row per partition), and a row's position is its partition's offset plus
    its index inside the partition. With an empty ``order`` the rows keep their
    current partitions and get dense positions in no particular order, which
    suits interchangeable rows such as exact copies. The checkpoint fixes the
    ids, so a lost executor cannot renumber rows between the two passes.
    """
    ordered = (df.orderBy(*order) if order else df)
    ordered = materialize(ordered.withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    joined = ordered.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return joined.withColumn(out, position.cast("bigint")).drop("_pid", "_mid", "_first", "_offset")
