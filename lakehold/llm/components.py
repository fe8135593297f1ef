"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.text import stored


def follow(spark: SparkSession, hooks: DataFrame) -> DataFrame:
    """Follow pointers ``node -> up`` to their ends: returns ``node, component``.

    Every node points to a smaller one and stands once; ends have no row. Each pass makes the
    pointers four times as long.
    """
    hooks = hooks.select("node", "up")
    while True:
        one, two = (hooks.select(F.col("node").alias(f"at{k}"), F.col("up").alias(f"up{k}")) for k in (1, 2))
        far = hooks.join(one, F.col("up") == F.col("at1"), "left").join(two, F.col("up1") == F.col("at2"), "left")
        passed = stored(spark, far.select("node", F.coalesce("up2", "up1", "up").alias("up"), F.col("up2").isNotNull().alias("more")), "pointers")
        hooks = passed.select("node", "up")
        if passed.where("more").isEmpty():
            return hooks.withColumnRenamed("up", "component")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label nodes with the smallest node they can reach over ``links(a, b)``.

    Returns ``node, component`` for all nodes but those that are the smallest themselves. In each
    round every node hooks to its smallest neighbour, pointers are followed to their ends, and the
    links between what remains go on to the next round, which has at most half the nodes. Rounds
    are written to shared storage; the driver learns only whether links remain.
    """
    edges = stored(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    labels = edges.select(F.col("b").alias("node"), F.col("a").alias("component")).where(F.lit(False))
    while not edges.isEmpty():
        hooks = follow(spark, edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("up")))
        edges = stored(spark, relabelled(edges, hooks).where("a < b").distinct(), "links")
        moved = hooks.select(F.col("node").alias("component"), F.col("component").alias("up"))
        labels = labels.join(moved, "component", "left").select("node", F.coalesce("up", "component").alias("component")).union(hooks)
    return labels


def relabelled(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` between the components of their ends."""
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_up")) for x in ("a", "b"))
    ends = links.join(a, "a", "left").join(b, "b", "left").select(F.coalesce("a_up", "a").alias("x"), F.coalesce("b_up", "b").alias("y"))
    return ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
