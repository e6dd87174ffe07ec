"""Connected components of a bipartite name-code graph by min-label propagation.

Every name starts with itself as label. Each round gives a code the smallest
label of its names and a name the smallest label of its codes, then lets each
name jump to its label's own label (labels are names of the same component
and never grow, so this keeps the result exact while long chains collapse in
about logarithmically many rounds). Rounds repeat until no label changes.
Every round is a few grouped joins, and the label table is checkpointed to the
shared folder so lineage stays short and a lost executor only recomputes the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaiko.session import shared_dir


def name_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(name, label): label = smallest name connected to it. ``edges``: distinct (name, code)."""
    shared_dir(edges.sparkSession)
    edges = edges.select("name", "code").distinct().checkpoint()
    labels = edges.select("name").distinct().withColumn("label", F.col("name")).checkpoint()
    for _ in range(max_rounds):
        code_labels = edges.join(labels, "name").groupBy("code").agg(F.min("label").alias("label"))
        proposed = edges.join(code_labels, "code").groupBy("name").agg(F.min("label").alias("new_label"))
        stepped = labels.join(proposed, "name", "left").select(
            "name", F.col("label").alias("_old"), F.least("label", F.coalesce("new_label", "label")).alias("label")
        )
        parents = stepped.select(F.col("name").alias("label"), F.col("label").alias("_parent"))
        updated = (
            stepped.join(parents, "label", "left")
            .select("name", "_old", F.least("label", F.coalesce("_parent", "label")).alias("label"))
            .checkpoint()
        )
        changed = updated.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels
    raise RuntimeError(f"labels did not settle within {max_rounds} rounds")
