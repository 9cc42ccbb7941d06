"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns ``a`` and ``b``, long).

    Each round takes the smallest label among neighbours and then jumps to that label's own
    label, so chains shorten by half a round. Labels are written between rounds, which cuts the
    lineage. Returns ``id`` and ``component``; an empty table gives an empty result.
    """
    both = materialize(
        links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links"
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    while True:
        labels = materialize(labels, "labels")
        nearest = (
            both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        lowered = labels.join(nearest, "id").select("id", F.least("component", "near").alias("component"))
        beyond = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        moved = materialize(
            lowered.join(beyond, "component", "left").select("id", F.least("component", "further").alias("component")), "labels"
        )
        if moved.join(labels, ["id", "component"], "left_anti").isEmpty():
            return moved
        labels = moved
