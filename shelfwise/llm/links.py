"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.frames import Workspace


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links`` (a, b).

    Every round joins each id to the neighbour, or itself, that comes first in a
    random order, and replaces both ends of every link by what they joined. A
    constant share of the ids goes each round, whatever the shape of the graph.
    Ids are only ever aggregated by minimum, so an id with very many links is no burden.
    """
    links = work.save(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not links.isEmpty():
        order = lambda name: F.struct(F.xxhash64(F.col(name), F.lit(len(steps))).alias("h"), F.col(name).alias("id"))
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = work.save(ends.groupBy(F.col("a").alias("id")).agg(F.min(order("b")).alias("first"))
                           .select("id", F.least("first", order("id"))["id"].alias("into")))
        steps.append(joined)
        a, b = (joined.select(F.col("id").alias(x), F.col("into").alias(f"{x}_into")) for x in "ab")
        moved = links.join(a, "a").join(b, "b").select(F.least("a_into", "b_into").alias("a"),
                                                       F.greatest("a_into", "b_into").alias("b"))
        following = work.save(moved.where("a <> b").distinct())
        work.drop(links)
        links = following
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        after = step.select(F.col("id").alias("into"), F.col("into").alias("later"))
        found = found.join(after, "into", "left").select("id", F.coalesce("later", "into").alias("into"))
    found = work.save(found)
    least = work.save(found.groupBy("into").agg(F.min("id").alias("component")))
    return found.join(least, "into").select("id", "component")
