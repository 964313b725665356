"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b): the smallest id that can be reached.

    Every node takes the smallest label among its own, its neighbours' and its
    label's label, until none changes. Labels are written each round, so a lost
    executor repeats one round at most.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("far"))
        labels = materialize(
            labels.join(near, "id").join(jump, "component")
            .select("id", F.least("component", "near", "far").alias("component"),
                    (F.least("near", "far") < F.col("component")).alias("changed")), "labels")
        if not labels.filter("changed").limit(1).count():
            return labels.drop("changed")
