"""Identity groups: connected components of customer ids and display names.

Ids and names are the two sides of a bipartite graph; each touchpoint row
with both joins them by an edge. Node texts start with their side, ids
before names, so the least node of a component is its least id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digestline.operators.components import component_labels

ID, NAME = "i:", "n:"


def identity_groups(touchpoints: DataFrame) -> DataFrame:
    """One row per non-NULL customer id: least id of its component, ids and names in it."""
    edges = touchpoints.select(
        F.concat(F.lit(ID), "customerId").alias("a"), F.concat(F.lit(NAME), "regarding").alias("b")
    )
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith(ID)).alias("group_ids"), F.count_if(F.col("node").startswith(NAME)).alias("group_names")
    )
    text = lambda node: F.substr(F.col(node), F.lit(len(ID) + 1))
    groups = labels.where(F.col("node").startswith(ID)).join(sizes, "component")
    groups = groups.select(text("node").alias("customerId"), text("component").alias("group_id"), "group_ids", "group_names")
    ids = touchpoints.where(F.col("customerId").isNotNull()).select("customerId").distinct()
    return ids.join(groups, "customerId", "left").select(
        "customerId",
        F.coalesce("group_id", "customerId").alias("group_id"),
        F.coalesce("group_ids", F.lit(1)).cast("long").alias("group_ids"),
        F.coalesce("group_names", F.lit(0)).cast("long").alias("group_names"),
    )
