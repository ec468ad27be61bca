"""Connected components of a bipartite graph, by alternating minimum labels.

Nodes on the left (ids) link to nodes on the right (keys).  Each id starts
with its own label; every round gives each key the smallest label of its ids
and then each id the smallest label of its keys, and then lets each id jump to
the label of the id that its label names.  Labels only decrease, and the loop
ends when a round changes none, so every id ends with the smallest id of its
component.  The jumps halve long chains, so rounds grow with the logarithm of
the component diameter in the usual case.

Each round is two partially aggregated ``min`` group-bys, so a key shared by
very many ids costs no single task more than its partition; the label table
is checkpointed to the shared folder every round to keep the lineage short
and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, component``: the smallest ``left`` value connected to each ``left`` value.

    ``edges`` holds distinct (left, right) pairs with non-NULL values.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(left, right).distinct().checkpoint(eager=True)
    labels = edges.select(left).distinct().withColumn("label", F.col(left))
    labels = labels.checkpoint(eager=True)
    while True:
        per_key = (edges.join(labels, left)
                   .groupBy(right).agg(F.min("label").alias("key_label")))
        proposed = (edges.join(per_key, right)
                    .groupBy(left).agg(F.min("key_label").alias("proposed")))
        lowered = (labels.join(proposed, left, "left")
                   .select(left, F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.col("proposed") < F.col("label")).alias("changed")))
        lowered = lowered.checkpoint(eager=True)
        jumps = lowered.where("changed").select(F.col(left).alias("label"),
                                                F.col("label").alias("jump"))
        updated = (lowered.join(jumps, "label", "left")
                   .select(left, F.coalesce("jump", "label").alias("label"), "changed"))
        if updated.where("changed").limit(1).count() == 0:
            return updated.select(left, F.col("label").alias("component"))
        labels = updated.select(left, "label")
