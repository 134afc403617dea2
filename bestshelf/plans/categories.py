"""Jobs over the category configuration and crawl requests.

The configuration is a small fixed table; requests grow with the data.
Resolution joins requests to the (size-checked, broadcast) dimension, so it
is one narrow pass over the requests with no shuffle of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.functions import text
from bestshelf.functions.text import DEFAULT_BASE_URL
from bestshelf.operators import categories as C
from bestshelf.operators import extract as X
from bestshelf.session import new_run_dir, prepare
from bestshelf.sources.pages import page_items, read_pages
from bestshelf.sources.tables import category_tree, crawl_requests, table_path


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per configured subgroup; groups without subgroups give one row."""
    prepare(spark)
    return C.category_dimension(category_tree(spark, data_dir))


def listing_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing URL of every configured entry, plus the overall list."""
    prepare(spark)
    dim = C.category_dimension(category_tree(spark, data_dir))
    return C.configured_urls(dim)


def group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's group code by exact name, flagging unconfigured names."""
    prepare(spark)
    return C.group_lookup(crawl_requests(spark, data_dir), category_tree(spark, data_dir))


def resolve_category_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's codes, listing URL and dataset name, or an unknown_group error."""
    prepare(spark)
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    return resolved.select("request_id", "group_code", "sub_group_code", "sub_group_matched",
                           "url", "dataset", "error")


def subgroup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subgroup code within a known group, first configured match winning."""
    prepare(spark)
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    return (resolved.where(F.col("error").isNull() & F.col("group_name").isNotNull()
                           & F.col("sub_group_name").isNotNull())
            .select("request_id", "sub_group_code", "sub_group_matched"))


def safe_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested name and its file-safe form."""
    prepare(spark)
    return C.safe_names(crawl_requests(spark, data_dir))


def dataset_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's dataset name from its requested names, resolved or not."""
    prepare(spark)
    return C.dataset_names(crawl_requests(spark, data_dir))


def unknown_group_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: requests whose group is not configured, unchanged.

    They are written as a table of the run's folder and read back.
    """
    prepare(spark)
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    quarantine = f"{new_run_dir(spark, 'crawl-requests')}/unknown-group"
    (resolved.where(F.col("error") == "unknown_group")
     .select("request_id", "group_name", "sub_group_name", "requested_at")
     .write.parquet(quarantine))
    return spark.read.parquet(quarantine)


def dataset_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset names that two or more distinct listing URLs resolve to."""
    prepare(spark)
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    return C.dataset_collisions(resolved)


def wanted_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs of the requests that resolve without error."""
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    return resolved.where(F.col("error").isNull()).select("url").distinct()


def read_captured_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured pages of the requested listing URLs, one row per page."""
    prepare(spark)
    pages = read_pages(spark, table_path(data_dir, "shop_pages"), wanted_urls(spark, data_dir))
    return pages.select("page_id", "url", "captured_at", "ingested_at", "http_status", "html")


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured URL: requests, captures, listings and the last capture time.

    A group's own URL counts as configured even when all its subgroups have codes,
    because requests for an unknown subgroup resolve to it.
    """
    prepare(spark)
    tree = category_tree(spark, data_dir)
    groups = tree.select(text.listing_url("group_code", F.lit(None).cast("long")).alias("url"))
    urls = (C.configured_urls(C.category_dimension(tree)).select("url")
            .unionByName(groups).distinct())
    resolved = C.resolve_requests(crawl_requests(spark, data_dir), tree)
    requests = (resolved.where(F.col("error").isNull()).groupBy("url")
                .agg(F.count(F.lit(1)).alias("requests")))
    items = page_items(spark, data_dir, urls=urls)
    split = X.split_rejects(items, keep=("url", "captured_at"))
    pages = split.groupBy("url").agg(
        F.countDistinct("page_id").alias("pages"),
        F.sum(F.when(F.col("kind") == "listing", 1).otherwise(0)).cast("long").alias("listings"),
        F.max("captured_at").alias("last_captured_at"))
    return (urls.join(requests, "url", "left").join(pages, "url", "left")
            .select("url", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("pages", F.lit(0)).alias("pages"),
                    F.coalesce("listings", F.lit(0)).alias("listings"),
                    "last_captured_at"))


def request_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests per resolved dataset; unknown-group requests as a null dataset."""
    prepare(spark)
    resolved = C.resolve_requests(crawl_requests(spark, data_dir),
                                  category_tree(spark, data_dir))
    return (resolved.groupBy(F.to_date("requested_at").alias("day"), "dataset")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("url").alias("distinct_urls")))


# Reference SQL (DuckDB, tables registered as views under their names).

CATEGORY_DIMENSION_SQL = """
SELECT t.group_name, t.group_code, CAST(g.o AS INTEGER) AS ordinal,
       t.sub_groups[g.o].name AS sub_group_name,
       t.sub_groups[g.o].sub_group_code AS sub_group_code
FROM category_tree t, LATERAL (SELECT UNNEST(generate_series(1, len(t.sub_groups))) AS o) g
WHERE len(t.sub_groups) > 0
UNION ALL
SELECT group_name, group_code, NULL, NULL, NULL
FROM category_tree WHERE sub_groups IS NULL OR len(sub_groups) = 0
"""

LISTING_URL_SQL = f"""
WITH dim AS ({CATEGORY_DIMENSION_SQL})
SELECT group_name, ordinal,
       '{DEFAULT_BASE_URL}?groupCode=' || CAST(group_code AS VARCHAR)
       || CASE WHEN sub_group_code IS NOT NULL AND sub_group_code <> 0
               THEN '&subGroupCode=' || CAST(sub_group_code AS VARCHAR) ELSE '' END AS url
FROM dim
UNION ALL SELECT NULL, NULL, '{DEFAULT_BASE_URL}'
"""

GROUP_LOOKUP_SQL = """
SELECT r.request_id, t.group_code,
       (r.group_name IS NOT NULL AND t.group_name IS NULL) AS unknown_group
FROM crawl_requests r LEFT JOIN category_tree t ON r.group_name = t.group_name
"""

RESOLVED_REQUESTS_SQL = f"""
WITH dim AS ({CATEGORY_DIMENSION_SQL}),
ranked AS (
  SELECT group_name, sub_group_name, sub_group_code,
         row_number() OVER (PARTITION BY group_name, sub_group_name ORDER BY ordinal) AS rn
  FROM dim WHERE ordinal IS NOT NULL),
first_sub AS (SELECT group_name, sub_group_name, sub_group_code FROM ranked WHERE rn = 1),
j AS (
  SELECT r.*, t.group_code AS g_code, t.group_name AS g_name,
         f.sub_group_code AS f_code, f.group_name AS f_group
  FROM crawl_requests r
  LEFT JOIN category_tree t ON r.group_name = t.group_name
  LEFT JOIN first_sub f ON r.group_name = f.group_name AND r.sub_group_name = f.sub_group_name),
k AS (
  SELECT *, group_name IS NOT NULL AND g_name IS NULL AS unknown,
         group_name IS NOT NULL AND g_name IS NOT NULL AS ok,
         CASE WHEN group_name IS NOT NULL AND g_name IS NOT NULL AND sub_group_name IS NOT NULL
              THEN nullif(f_code, 0) END AS s_code
  FROM j)
SELECT request_id,
       CASE WHEN ok THEN g_code END AS group_code,
       s_code AS sub_group_code,
       CASE WHEN ok AND sub_group_name IS NOT NULL THEN f_group IS NOT NULL END AS sub_group_matched,
       CASE WHEN group_name IS NULL THEN '{DEFAULT_BASE_URL}'
            WHEN ok THEN '{DEFAULT_BASE_URL}?groupCode=' || CAST(g_code AS VARCHAR)
                 || coalesce('&subGroupCode=' || CAST(s_code AS VARCHAR), '') END AS url,
       CASE WHEN group_name IS NULL THEN 'shop_all'
            WHEN ok THEN 'shop_' || translate(group_name, '<>:"/\\|?*', '_________')
                 || coalesce('_' || translate(sub_group_name, '<>:"/\\|?*', '_________'), '')
       END AS dataset,
       CASE WHEN unknown THEN 'unknown_group' END AS error,
       requested_at, group_name, sub_group_name
FROM k
"""

RESOLVE_CATEGORY_REQUESTS_SQL = f"""
SELECT request_id, group_code, sub_group_code, sub_group_matched, url, dataset, error
FROM ({RESOLVED_REQUESTS_SQL})
"""

SUBGROUP_LOOKUP_SQL = f"""
SELECT request_id, sub_group_code, sub_group_matched FROM ({RESOLVED_REQUESTS_SQL})
WHERE error IS NULL AND group_name IS NOT NULL AND sub_group_name IS NOT NULL
"""

SAFE_NAME_SQL = """
SELECT name, translate(name, '<>:"/\\|?*', '_________') AS safe FROM (
  SELECT group_name AS name FROM crawl_requests UNION SELECT sub_group_name FROM crawl_requests)
WHERE name IS NOT NULL
"""

DATASET_NAME_SQL = """
SELECT request_id,
       CASE WHEN group_name IS NULL THEN 'shop_all'
            ELSE 'shop_' || translate(group_name, '<>:"/\\|?*', '_________')
                 || coalesce('_' || translate(sub_group_name, '<>:"/\\|?*', '_________'), '')
       END AS dataset
FROM crawl_requests
"""

UNKNOWN_GROUP_REQUESTS_SQL = """
SELECT r.request_id, r.group_name, r.sub_group_name, r.requested_at
FROM crawl_requests r
WHERE r.group_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_tree t WHERE t.group_name = r.group_name)
"""

DATASET_NAME_COLLISIONS_SQL = f"""
SELECT dataset, list_sort(list(DISTINCT url)) AS urls, count(*) AS requests
FROM ({RESOLVED_REQUESTS_SQL}) WHERE error IS NULL
GROUP BY dataset HAVING count(DISTINCT url) >= 2
"""

READ_CAPTURED_PAGES_SQL = f"""
SELECT DISTINCT page_id, url, captured_at, ingested_at, http_status, html
FROM shop_pages
WHERE url IN (SELECT url FROM ({RESOLVED_REQUESTS_SQL}) WHERE error IS NULL)
"""

REQUEST_VOLUME_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, dataset, count(*) AS requests,
       count(DISTINCT url) AS distinct_urls
FROM ({RESOLVED_REQUESTS_SQL}) GROUP BY ALL
"""
