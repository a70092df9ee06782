"""Connected components of nodes linked through shared keys.

The graph is bipartite: nodes (ids) and keys (an e-mail, a phone number);
two nodes are connected when a chain of shared keys links them. Labels
start as the node ids and the smallest label flows node → key → node each
round, through two combinable ``min`` aggregations, until no label changes.
A key shared by a huge number of nodes is just a large group of a ``min``
(reduced map-side) and one side of a join that adaptive execution splits;
no pairs of nodes are ever emitted. Each round's labels are checkpointed to
the shared checkpoint folder, so the plan stays short and a lost executor
never forces a recomputation from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component): component is the smallest node of the node's group;
    nodes without edges are their own group."""
    checkpoint_root(nodes.sparkSession)
    links = edges.select(node, key).filter(F.col(node).isNotNull() & F.col(key).isNotNull()).distinct().checkpoint()
    labels = nodes.select(node).filter(F.col(node).isNotNull()).distinct().withColumn("label", F.col(node))
    labels = labels.checkpoint()
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while True:
        key_labels = links.join(labels, node).groupBy(key).agg(F.min("label").alias("key_label"))
        offered = links.join(key_labels, key).groupBy(node).agg(F.min("key_label").alias("offered"))
        labels = (
            labels.join(offered, node, "left")
            .select(node, F.least(F.col("label"), F.col("offered")).alias("label"))
            .checkpoint()
        )
        # Labels only decrease, so an unchanged sum means no label changed.
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            break
        total = new_total
    return labels.withColumnRenamed("label", "component")
