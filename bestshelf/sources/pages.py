"""Captured listing pages and the items extracted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.operators.extract import dedupe_page_items, extract_items
from bestshelf.sources.tables import shop_pages

PAGE_KEYS = ("page_id", "url", "captured_at")


def spread_for_parsing(pages: DataFrame, scan: DataFrame | None = None,
                       tasks_per_core: int = 2) -> DataFrame:
    """Give the parser enough tasks when the scan yields too few.

    Parsing costs far more per byte than moving bytes, so when the page scan
    has fewer partitions than the cluster can run at once (few large row
    groups), pages are redistributed round-robin.  A large input already
    scans in many partitions and is left alone.  ``scan`` is the bare file
    scan the pages come from: its partition count is known from file
    metadata alone, without running any of the joins above it.
    """
    sc = pages.sparkSession.sparkContext
    target = max(1, sc.defaultParallelism * tasks_per_core)
    if (scan if scan is not None else pages).rdd.getNumPartitions() < target:
        return pages.repartition(target)
    return pages


# With the place of its first copy, a repeated page takes about 200 bytes.
MAX_REDELIVERED_BROADCAST = 1_000_000


def drop_redelivered_pages(pages: DataFrame, max_broadcast: int = MAX_REDELIVERED_BROADCAST):
    """Keep one copy of each page delivered more than once, before any parsing.

    ``pages`` is a file scan; copies of a page are told apart by file and row.
    Repeated ids are found on the page_id column alone (8 bytes a row, combined
    map-side), then the place of their first copy, and one scan of the pages leaves
    the other copies out behind a size-checked broadcast, without a shuffle.  Pages
    without an id are all kept.  Returns ``(pages, deduplicated)``; with more than
    ``max_broadcast`` repeated ids the pages are returned as they are and
    ``deduplicated`` is False, so the caller drops the copies instead.
    """
    repeated = (pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1 AND page_id IS NOT NULL").select("page_id"))
    found = repeated.limit(max_broadcast + 1).count()
    if found == 0:
        return pages, True
    if found > max_broadcast:
        return pages, False
    placed = pages.withColumn("__place", F.struct("_metadata.file_path", "_metadata.row_index"))
    first = (placed.select("page_id", "__place").join(F.broadcast(repeated), "page_id", "left_semi")
             .groupBy("page_id").agg(F.min("__place").alias("__first")))
    return (placed.join(F.broadcast(first), "page_id", "left")
            .where("__first IS NULL OR __first = __place").select(*pages.columns)), True


def page_items(spark: SparkSession, data_dir: str, keys=PAGE_KEYS,
               urls: DataFrame | None = None, by_page: bool = False) -> DataFrame:
    """Items of every distinct captured page (see ``extract_items``).

    ``urls`` optionally restricts pages to those whose url is in the given
    one-column table (a semi-join applied before any HTML is parsed).
    ``by_page`` is for callers that group or window by page next: items are
    then hash-partitioned by page_id once, and that one shuffle serves both
    the redelivery dedup and the caller's per-page step.  Otherwise repeated
    pages are dropped before parsing and the items need no shuffle.
    """
    scan = shop_pages(spark, data_dir).select(*keys, "html")
    pages, done = (scan, False) if by_page else drop_redelivered_pages(scan)
    if urls is not None:
        wanted = urls.select(F.col(urls.columns[0]).alias("url")).distinct()
        pages = pages.join(wanted, "url", "left_semi").select(*keys, "html")
    items = extract_items(spread_for_parsing(pages, scan))
    return items if done else dedupe_page_items(items)


def distinct_pages(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    """One row per page_id (redelivered copies are identical), without html."""
    return shop_pages(spark, data_dir).select(*columns).dropDuplicates(["page_id"])


def read_pages(spark: SparkSession, path: str, urls: DataFrame | None = None) -> DataFrame:
    """Captured pages from a Parquet dataset, optionally only the given URLs.

    One row per distinct page_id, all columns unchanged; the URL match is
    exact text.  The url table is deduplicated and semi-joined, so a page is
    never repeated by the join.
    """
    pages, done = drop_redelivered_pages(spark.read.parquet(path))
    if urls is not None:
        wanted = urls.select(F.col(urls.columns[0]).alias("url")).where(
            F.col("url").isNotNull()).distinct()
        pages = pages.join(wanted, "url", "left_semi")
    return pages if done else pages.dropDuplicates(["page_id"])
