"""Connected components of large graphs, in a number of rounds that grows with the logarithm.

Rounds of two steps turn every component into a star around its smallest node.
First every node hands its larger neighbours to the smallest node it knows; then it
hands itself and its smaller neighbours to that node.  Chains halve from round to
round.  Lineage is cut with ``checkpoint()`` after each round, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestshelf.session import work_dir


def _handed_over(neighbours: DataFrame, larger: bool) -> DataFrame:
    """(node, smallest) links that replace each node's links to its neighbours."""
    nearest = neighbours.groupBy("a").agg(F.min("b").alias("smallest"))
    nearest = nearest.withColumn("smallest", F.least("a", "smallest"))
    moved = neighbours.where("b > a") if larger else neighbours
    links = moved.join(nearest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return links if larger else links.unionByName(nearest.withColumnRenamed("smallest", "b"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """node and component, the smallest node it reaches, for every node with a link to another.

    Links have no direction; repeated links, links to itself and links with a null end
    change nothing.
    """
    work_dir(links.sparkSession)
    edges = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                          (F.col(left) != F.col(right)).alias("differ"))
             .where("differ").select("a", "b").distinct().checkpoint(eager=True))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        gathered = _handed_over(both, larger=True).where("a != b").distinct()
        edges = _handed_over(gathered, larger=False).where("a != b").distinct().checkpoint(eager=True)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    centres = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(centres.withColumn("component", F.col("node"))))


def item_components(edges: DataFrame, item: str = "item_id", name: str = "name") -> DataFrame:
    """item_id and the smallest item id of its component (``component``).

    Items that share a name are in one component.
    """
    work_dir(edges.sparkSession)
    links = (edges.select(F.col(item).alias("item"), F.col(name).alias("name"))
             .where(F.col("item").isNotNull() & F.col("name").isNotNull())
             .distinct().checkpoint(eager=True))
    first = links.groupBy("name").agg(F.min("item").alias("first"))
    stars = links.join(first, "name").select("item", "first")
    found = connected_components(stars, "item", "first")
    return (links.select("item").distinct()
            .join(found, F.col("item") == F.col("node"), "left")
            .select(F.col("item").alias(item),
                    F.coalesce("component", "item").alias("component")))


def name_components(edges: DataFrame, item: str = "item_id", name: str = "name") -> DataFrame:
    """Every name that an item has, and the ``component`` of its items."""
    work_dir(edges.sparkSession)
    links = (edges.select(F.col(item).alias(item), F.col(name).alias(name))
             .where(F.col(item).isNotNull() & F.col(name).isNotNull())
             .distinct().checkpoint(eager=True))
    return links.join(item_components(links, item, name), item).groupBy(name).agg(
        F.min("component").alias("component"))


def cluster_summary(edges: DataFrame, item: str = "item_id", name: str = "name") -> DataFrame:
    """Per item: its cluster id and the cluster's distinct item and name counts."""
    links = (edges.select(F.col(item).alias(item), F.col(name).alias(name))
             .where(F.col(item).isNotNull() & F.col(name).isNotNull())
             .distinct().checkpoint(eager=True))
    comps = item_components(links, item, name).checkpoint(eager=True)
    names = (links.join(comps, item).select("component", name).distinct()
             .groupBy("component").agg(F.count(F.lit(1)).alias("cluster_names")))
    items = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_items"))
    return (comps.join(items, "component").join(names, "component")
            .select(item, F.col("component").alias("cluster_id"), "cluster_items",
                    "cluster_names"))
