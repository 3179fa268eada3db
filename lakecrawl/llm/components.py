"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecrawl.llm.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id (columns ``a`` and ``b``) can reach: id, component.

    Every round takes over the smallest label among the neighbours and then the label
    of that label, so a chain shortens by more than half. Each round is written to
    shared storage, and minima are combined before the shuffle.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        above = labels.select(F.col("id").alias("next"), F.col("component").alias("above"))
        moved = hooked.join(above, "next", "left").select("id", F.least("next", "above").alias("component"), (F.least("next", "above") < F.col("component")).alias("changed"))
        moved = materialize(moved, "labels")
        labels = moved.select("id", "component")
        if moved.where("changed").isEmpty():
            return labels
