"""Connected components of links between 64-bit values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import stored


def components(links: DataFrame) -> DataFrame:
    """``value`` and ``component`` (its smallest reachable value) for every end of ``links`` (``a``, ``b``).

    Each round takes the smallest label among neighbours, then the label of that label, so chains shorten by
    more than half; rounds end when no label changes. Labels are minimum aggregates, so a value with very
    many links is summed up within tasks. Every round is stored, which keeps plans short and survives lost
    executors.
    """
    links = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "component-links"
    )
    labels = stored(links.groupBy(F.col("a").alias("value")).agg(F.least(F.min("b"), F.col("value")).alias("component")), "component-labels")
    while True:
        near = links.join(labels, links["b"] == labels["value"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["value"] == near["a"]).select(
            "value", "component", F.least("component", "near").alias("next")
        )
        far = labels.select(F.col("value").alias("next"), F.col("component").alias("far"))
        after = stored(
            step.join(far, "next", "left").select(
                "value", "component", F.least("next", F.coalesce("far", "next")).alias("next")
            ),
            "component-labels",
        )
        labels = after.select("value", F.col("next").alias("component"))
        if after.where("next <> component").isEmpty():
            return labels
