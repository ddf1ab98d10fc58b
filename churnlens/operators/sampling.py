"""Exact, repeatable sampling without replacement.

``sample`` and ``randomSplit`` return approximately ``n`` rows and depend on the
partitioning. Here each row gets a seeded 64-bit hash of its contents; the
sample is the ``n`` rows with the smallest hashes. To avoid sorting everything
in one task, rows are counted by the first 16 bits of their hash, which shows
the bucket that the boundary lies in. That bucket's rows are counted by the next
16 bits, and so on until whole buckets make up the sample; the driver gets at
most 65,536 counts a step, whatever the table's size. Rows that agree in all 64
bits are copies of each other, so that many of them are taken by dense positions
computed per partition: a group of copies holding a third of the table never
lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.ordering import with_position

STEP_BITS = 16


def smallest_by_hash(df: DataFrame, n: int, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, chosen by a seeded hash of ``cols``.

    The same seed and rows give the same selection whatever the partitioning.
    Rows identical in ``cols`` are interchangeable, so ties between them do not
    change the result.
    """
    if n <= 0:
        return df.limit(0)
    # The hash is deterministic, so each pass may recompute it from the source.
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols or df.columns]))
    below, edge = F.lit(False), F.lit(True)
    for bits in range(STEP_BITS, 65, STEP_BITS):
        prefix = F.shiftrightunsigned("_h", 64 - bits)
        counts = hashed.where(edge).groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("n")).collect()
        for row in sorted(counts, key=lambda r: r.prefix):
            if row.n >= n:
                break
            n -= row.n
        else:
            return df
        below, edge = below | (edge & (prefix < row.prefix)), prefix == row.prefix
        if row.n == n:
            return hashed.where(below | edge).drop("_h")
    copies = with_position(hashed.where(edge), [], "_pos", 1).where(F.col("_pos") <= n).drop("_pos")
    return hashed.where(below).unionByName(copies).drop("_h")


def undersample(df: DataFrame, label: str, majority: int = 0, seed: int = 42,
                cols: Sequence[str] | None = None) -> DataFrame:
    """All minority rows plus as many majority rows, drawn without replacement.

    Rows whose label is neither class are dropped. When the majority class is
    the smaller one, all of its rows are kept.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    minority_rows = df.where(F.col(label).isNotNull() & (F.col(label) != majority))
    n_minority = sum(v for k, v in counts.items() if k is not None and k != majority)
    majority_rows = df.where(F.col(label) == majority)
    chosen = smallest_by_hash(majority_rows, n_minority, seed, cols)
    return minority_rows.unionByName(chosen)


def split_by_key(df: DataFrame, key: str, test_share: float = 0.30, seed: int = 100,
                 part: str = "parte") -> DataFrame:
    """Mark each row ``train`` or ``test``; every key goes wholly to one part.

    The test part holds ``ceil(test_share * distinct keys)`` keys chosen by a
    seeded hash of the key.
    """
    keys = df.select(key).distinct()
    n_keys = keys.count()
    n_test = math.ceil(test_share * n_keys - 1e-9)
    test_keys = smallest_by_hash(keys, n_test, seed, [key]).withColumn("_test", F.lit(True))
    marked = df.join(test_keys, key, "left")
    return marked.withColumn(part, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_test")
