"""Connected components of nodes and edges, and of rows that share attribute values.

Each round gives every node the smallest label among itself and its neighbours, and then replaces each
label by that label's own label. The second step doubles the distance a label travels, so a chain of n
nodes needs about log2(n) rounds. Rounds go on until no label changes. Each ends in a checkpoint, which
bounds the lineage; minima are combined before the shuffle, so a node with very many edges is no burden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for all ends of ``edges`` (``a``, ``b``)."""
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
                         .select("node", F.least("node", "_near").alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("_near")))
        hooked = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new"))
        own = hooked.select(F.col("node").alias("_label"), F.col("_new").alias("_label_of"))
        jumped = materialize(hooked.join(own, F.col("_new") == F.col("_label")).select(
            "node", F.col("_label_of").alias("component"), (F.col("_label_of") != F.col("_old")).alias("_changed")))
        labels = jumped.drop("_changed")
        if jumped.where("_changed").isEmpty():
            return labels


def connected_components(rows: DataFrame, row_keys: Sequence[str], label: str, attributes: Sequence[str]) -> DataFrame:
    """Per row (``row_keys``), ``componente``: the component's smallest (``label``, row id).

    ``componente`` is a struct (``label``, ``rid``) ordered by ``label`` first,
    so its ``label`` field is the smallest label in the component, and it is
    unique per component even when two components share that smallest label.
    Rows are linked when they share a non-null value of any column in
    ``attributes``; values of different columns never link to each other. Key
    columns may hold nulls.
    """
    keys = list(row_keys)
    # A surrogate row id, fixed by the checkpoint, so joins never compare null keys.
    base = materialize(rows.select(*keys, label, *attributes)
                       .withColumn("_rid", F.monotonically_increasing_id()))
    node = F.struct(F.col(label).alias("label"), F.col("_rid").alias("rid"))
    links = None
    for a in attributes:
        # All rows with a value are linked to the smallest of them.
        values = base.where(F.col(a).isNotNull()).select(F.col(a).alias("_value"), node.alias("a"))
        least = values.groupBy("_value").agg(F.min("a").alias("b"))
        e = values.join(least, "_value").select("a", "b")
        links = e if links is None else links.unionByName(e)
    found = component_labels(links)
    return (base.withColumn("_node", node).join(found, F.col("_node") == F.col("node"), "left")
            .select(*keys, F.coalesce("component", "_node").alias("componente")))
