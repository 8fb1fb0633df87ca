"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtcast.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (columns a, b); component is the smallest id reachable.

    Each pass maps every id to the smallest among itself and its neighbours and
    links the images instead, so the links shrink quickly and long chains take few
    passes. An id maps only to smaller ones, so the smallest id of a component is the
    one that remains. The passes' maps are then applied one after the other.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while links.limit(1).count():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("to"))
        step = stored(step, "smallest-neighbour")
        steps.append(step)
        links = (
            links.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        links = stored(links, "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        moved = step.select(F.col("id").alias("component"), "to")
        found = found.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found
