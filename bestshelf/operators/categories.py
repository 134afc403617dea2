"""Category configuration as a dimension, and request resolution against it.

The configuration is a handful of groups, each with an ordered list of
subgroups.  Resolution is two keyed lookups:

* group: exact name match gives ``group_code``; a non-null unknown name is an
  ``unknown_group`` error that quarantines the request instead of stopping
  the run;
* subgroup: exact name match within the group, the first configured element
  winning; no match gives a null code without an error, and the URL falls
  back to the group's.

Both lookups are joins against the dimension.  The dimension is tiny, but
its size is checked before it is broadcast; beyond the bound the joins are
left to the planner (sort-merge, or AQE's runtime broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestshelf.functions.text import (DEFAULT_BASE_URL, DEFAULT_PREFIX, dataset_name,
                                      listing_url, safe_name)

BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def category_dimension(tree: DataFrame) -> DataFrame:
    """One row per configured subgroup; a group without subgroups gives one row.

    Columns: group_name, group_code, ordinal (1-based, null for the group
    row), sub_group_name, sub_group_code (as stored; 0 and null kept).
    """
    exploded = tree.select(
        "group_name", "group_code",
        F.posexplode_outer("sub_groups").alias("pos", "sub"))
    return exploded.select(
        "group_name", "group_code",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("sub.name").alias("sub_group_name"),
        F.col("sub.sub_group_code").alias("sub_group_code"))


def first_subgroups(dimension: DataFrame) -> DataFrame:
    """Per (group, subgroup name): the code of its first configured element."""
    first = (dimension.where(F.col("ordinal").isNotNull())
             .groupBy("group_name", "sub_group_name")
             .agg(F.min(F.struct("ordinal", "sub_group_code")).alias("first")))
    return first.select("group_name", "sub_group_name",
                        F.col("first.sub_group_code").alias("first_code"))


def configured_urls(dimension: DataFrame, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every dimension row's listing URL plus the overall list's row."""
    rows = dimension.select("group_name", "ordinal",
                            listing_url("group_code", "sub_group_code", base).alias("url"))
    spark = dimension.sparkSession
    overall = spark.createDataFrame([(None, None, base)],
                                    "group_name string, ordinal int, url string")
    return rows.unionByName(overall)


def resolve_requests(requests: DataFrame, tree: DataFrame, base: str = DEFAULT_BASE_URL,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Resolve each request to codes, URL and dataset name, flagging unknown groups.

    Adds group_code, sub_group_code, sub_group_matched, url, dataset, error
    to the request columns.
    """
    dim = category_dimension(tree)
    groups = broadcast_if_small(tree.select(
        F.col("group_name").alias("__g"), F.col("group_code").alias("__group_code")))
    subs = broadcast_if_small(first_subgroups(dim).select(
        F.col("group_name").alias("__sg"), F.col("sub_group_name").alias("__ss"),
        F.col("first_code").alias("__first_code")).withColumn("__matched", F.lit(True)))
    joined = (requests
              .join(groups, F.col("group_name") == F.col("__g"), "left")
              .join(subs, (F.col("group_name") == F.col("__sg"))
                    & (F.col("sub_group_name") == F.col("__ss")), "left"))
    overall = F.col("group_name").isNull()
    unknown = ~overall & F.col("__g").isNull()
    has_sub = F.col("sub_group_name").isNotNull()
    resolved = ~overall & ~unknown
    sub_code = F.when(resolved & has_sub, F.nullif(F.col("__first_code"), F.lit(0)))
    matched = F.when(resolved & has_sub, F.coalesce(F.col("__matched"), F.lit(False)))
    group_code = F.when(resolved, F.col("__group_code"))
    url = F.when(overall, F.lit(base)).when(resolved, listing_url(group_code, sub_code, base))
    name = F.when(overall, F.lit(f"{prefix}_all")).when(
        resolved, dataset_name("group_name", "sub_group_name", prefix))
    out = joined.select(
        *[F.col(c) for c in requests.columns],
        group_code.alias("group_code"), sub_code.alias("sub_group_code"),
        matched.alias("sub_group_matched"), url.alias("url"), name.alias("dataset"),
        F.when(unknown, F.lit("unknown_group")).alias("error"))
    return out


def group_lookup(requests: DataFrame, tree: DataFrame) -> DataFrame:
    """request_id, group_code and the unknown_group flag (exact, case-sensitive)."""
    groups = broadcast_if_small(tree.select(
        F.col("group_name").alias("__g"), F.col("group_code").alias("group_code")))
    joined = requests.join(groups, F.col("group_name") == F.col("__g"), "left")
    return joined.select(
        "request_id", "group_code",
        (F.col("group_name").isNotNull() & F.col("__g").isNull()).alias("unknown_group"))


def dataset_names(requests: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """request_id and the dataset its requested names give, resolved or not."""
    return requests.select("request_id",
                           dataset_name("group_name", "sub_group_name", prefix).alias("dataset"))


def safe_names(requests: DataFrame) -> DataFrame:
    """Every distinct requested group or subgroup name and its file-safe form."""
    names = (requests.select(F.col("group_name").alias("name"))
             .unionByName(requests.select(F.col("sub_group_name").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", safe_name("name").alias("safe"))


def dataset_collisions(resolved: DataFrame) -> DataFrame:
    """Datasets reached by two or more distinct URLs, with their request counts."""
    ok = resolved.where(F.col("error").isNull())
    return (ok.groupBy("dataset")
            .agg(F.array_sort(F.collect_set("url")).alias("urls"),
                 F.count(F.lit(1)).alias("requests"))
            .where(F.size("urls") >= 2))
