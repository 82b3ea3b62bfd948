"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.staging import Staging


def connected_components(links: DataFrame, stage: Staging, a: str = "a", b: str = "b") -> DataFrame:
    """``node, label`` for every linked node; the label is the smallest node of its component.

    Each turn gives a node the smallest label among its neighbours and then the
    label of that label, so the number of turns grows with the logarithm of a
    component's diameter. A node with very many links is reduced before the shuffle.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = stage.write(both.unionByName(both.select(F.col("other").alias("node"), F.col("node").alias("other"))))
    labels = stage.write(both.groupBy("node").agg(F.min("other").alias("low"))
                         .select("node", F.least("node", "low").alias("label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "label"), "other")
                .groupBy("node").agg(F.min("label").alias("low")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"),
                                                 F.least("label", "low").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        moved = stage.write(lower.join(up, "label").select("node", "old", F.least("label", "top").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels
