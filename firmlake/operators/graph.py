"""Connected components of nodes linked through shared attribute values.

Nodes and values form a bipartite graph (node -- value it holds).  Each round
of min-label propagation gives every value the smallest label of its nodes and
every node the smallest label of its values; labels only decrease, and when a
round changes nothing each node carries the smallest node id of its
component.  A round is two aggregations and three joins, all partitioned by
node, value or label, so no component, however large, is gathered in one
aggregation.  The tables of labels per value and per label are rebalanced before
their joins, which makes both sides plain shuffles: adaptive execution can then split
the join for a contact value shared by very many firms, or for the label of a
component that holds a large share of all nodes.  Each round ends with pointer jumping (a node takes its
label's label), so the number of rounds grows with the logarithm of the
graph's diameter in the common case rather than with the diameter.  The
label table is checkpointed each round to cut the lineage.  The loop runs
until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.session import checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         value: str = "value") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of the component."""
    checkpoint_dir(nodes.sparkSession)
    edges = memberships.select(node, value).distinct().checkpoint(eager=True)
    labels = nodes.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    while True:
        per_value = edges.join(labels, node).groupBy(value).agg(F.min("label").alias("vlabel"))
        per_node = edges.join(per_value.hint("rebalance"), value).groupBy(node).agg(F.min("vlabel").alias("cand"))
        stepped = labels.join(per_node, node, "left") \
            .select(node, F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label"),
                    F.coalesce(F.col("cand") < F.col("label"), F.lit(False)).alias("_moved"))
        # Pointer jumping: a node takes its label's own label, which is never
        # larger and lies in the same component, so a long chain shortens
        # geometrically instead of by two hops per round.
        parents = stepped.select(F.col(node).alias("_parent"), F.col("label").alias("_plabel"))
        updated = stepped.join(parents.hint("rebalance"), F.col("label") == F.col("_parent"), "left") \
            .select(node, F.least(F.col("label"), F.coalesce(F.col("_plabel"), F.col("label"))).alias("label"),
                    (F.col("_moved") | F.coalesce(F.col("_plabel") < F.col("label"), F.lit(False))).alias("_moved")) \
            .checkpoint(eager=True)
        moved = updated.where("_moved").limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    return labels.withColumnRenamed("label", "component")


def component_sizes(components: DataFrame, node: str = "node") -> DataFrame:
    """Adds ``component_size``: nodes per component (a count per component joined back)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes.hint("rebalance"), "component")
