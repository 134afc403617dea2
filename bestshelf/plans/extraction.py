"""Jobs over captured listing pages: extraction, rejects, per-page reports.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``.  Pages delivered twice (same page_id) count
once.  Extraction parses each distinct page once per job; all later steps
are JVM-side expressions, aggregates and windows keyed by page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.functions.keywords import (active_keywords, label_by_keywords,
                                          matched_keywords_expr, name_keyword_pairs)
from bestshelf.functions.text import DEFAULT_BASE_URL, listing_url, normal_spaces
from bestshelf.operators import extract as X
from bestshelf.operators.categories import (
    broadcast_if_small,
    category_dimension,
    configured_urls,
    resolve_requests,
)
from bestshelf.operators.exports import PARTITION_COLUMNS, landed_rows
from bestshelf.operators.ordering import next_within
from bestshelf.session import new_run_dir, prepare, work_dir
from bestshelf.sources.pages import distinct_pages, page_items
from bestshelf.sources.tables import category_tree, crawl_requests, export_rows, food_keywords

FIELDS = ("rank", "name", "original_price", "sale_price")
LATE_SECONDS = 3600


def _split(spark, data_dir, keys=("page_id", "url", "captured_at"), keep=(), by_page=False):
    items = page_items(spark, data_dir, keys=keys, by_page=by_page)
    return X.split_rejects(items, keep=keep)


def _listings(spark, data_dir, keep=(), by_page=False):
    return X.listings_of(_split(spark, data_dir, keep=keep, by_page=by_page))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ranked item of every page (positions 1-200), raw fields."""
    prepare(spark)
    items = X.explode_items(page_items(spark, data_dir))
    return items.select("page_id", "url", "captured_at", "position", *FIELDS)


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items having both a rank and a name element; prices as extracted."""
    prepare(spark)
    items = X.explode_items(page_items(spark, data_dir))
    kept = items.where(F.col("rank").isNotNull() & F.col("name").isNotNull())
    return kept.select("page_id", "position", *FIELDS)


def optional_price_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent price blocks become 'N/A', each price on its own, with flags."""
    prepare(spark)
    kept = required_fields(spark, data_dir)
    return kept.select(
        "page_id", "position",
        F.coalesce("original_price", F.lit(X.NA_TEXT)).alias("original_price"),
        F.coalesce("sale_price", F.lit(X.NA_TEXT)).alias("sale_price"),
        F.col("original_price").isNull().alias("original_defaulted"),
        F.col("sale_price").isNull().alias("sale_defaulted"))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and rejects with reasons; rejects also written as their own table.

    The split is written once as two Parquet tables (listings, rejects)
    under a fresh run folder; the returned rows are both tables read back.
    """
    prepare(spark)
    split = _split(spark, data_dir)
    out = new_run_dir(spark, "split-rejects")
    write_split(split, out)
    return read_split(spark, out)


def write_split(split: DataFrame, folder: str) -> None:
    """Write listings and rejects as separate tables from one computation."""
    (split.write.mode("overwrite").partitionBy("kind")
     .option("compression", "snappy").parquet(folder))


def read_split(spark: SparkSession, folder: str) -> DataFrame:
    schema = ("page_id long, position int, error string, rank string, name string, "
              "original_price string, sale_price string, kind string")
    df = spark.read.schema(schema).parquet(folder)
    return df.select("page_id", "position", "kind", "error", *FIELDS)


def page_item_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: items shown, items kept under the 200 cap, items beyond it."""
    prepare(spark)
    return X.page_item_counts(page_items(spark, data_dir, by_page=True))


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based index of each listing among its page's listings."""
    prepare(spark)
    listings = _listings(spark, data_dir, by_page=True)
    return X.with_row_index(listings).select("page_id", "position", "row_index")


def keyword_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing labelled 1 when its name contains an active keyword."""
    prepare(spark)
    listings = _listings(spark, data_dir)
    labelled = label_by_keywords(listings, "name", food_keywords(spark, data_dir))
    return labelled.select("page_id", "position", "name", "label")


def page_extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: items found, listings, rejects and default / empty prices."""
    prepare(spark)
    items = page_items(spark, data_dir, by_page=True)
    return summarise_pages(X.split_rejects(items, keep=("url", "captured_at", "items_found")))


def summarise_pages(split: DataFrame) -> DataFrame:
    """The page summary of extracted items, fresh or saved."""
    listing = F.col("kind") == "listing"

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("int")

    return split.groupBy("page_id").agg(
        F.first("url").alias("url"), F.first("captured_at").alias("captured_at"),
        F.max("items_found").cast("int").alias("items_found"),
        count_if(listing).alias("listings"),
        count_if(~listing).alias("rejects"),
        count_if(listing & (F.col("original_price") == X.NA_TEXT)).alias("original_na"),
        count_if(listing & (F.col("sale_price") == X.NA_TEXT)).alias("sale_na"),
        count_if(listing & ((F.col("original_price") == "") | (F.col("sale_price") == "")))
        .alias("empty_price"))


def reject_reasons_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected items and affected pages per exact url and reason."""
    prepare(spark)
    rejects = X.rejects_of(_split(spark, data_dir, keep=("url",)))
    return rejects.groupBy("url", "error").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("page_id").alias("pages"))


def capture_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pages, empty or broken pages, capped pages, non-OK and late pages."""
    prepare(spark)
    keys = ("page_id", "captured_at", "ingested_at", "http_status")
    items = page_items(spark, data_dir, keys=keys, by_page=True)
    per_page = items.groupBy("page_id").agg(
        F.first("captured_at").alias("captured_at"),
        F.first("ingested_at").alias("ingested_at"),
        F.first("http_status", ignorenulls=False).alias("http_status"),
        F.max("items_found").alias("items_found"),
        F.max(F.col("position").isNull().cast("int")).alias("no_items"))
    late = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")) > LATE_SECONDS * 1_000_000
    not_ok = F.col("http_status").isNull() | (F.col("http_status") != 200)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return per_page.groupBy(F.to_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pages"),
        count_if(F.col("no_items") == 1).alias("no_items_pages"),
        count_if(F.col("items_found") > X.MAX_ITEMS).alias("capped_pages"),
        count_if(not_ok).alias("not_ok_pages"),
        count_if(late).alias("late_pages"))


def listing_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with the shop item id taken from its first link."""
    prepare(spark)
    items = page_items(spark, data_dir)
    listings = X.explode_items(items).where(F.col("rank").isNotNull() & F.col("name").isNotNull())
    return listings.select("page_id", "position", X.item_id_from_href("href").alias("item_id"),
                           "name")


def late_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ingested more than an hour after they were captured."""
    prepare(spark)
    pages = distinct_pages(spark, data_dir, ("page_id", "url", "captured_at", "ingested_at"))
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("captured_at")) / 1_000_000)
    return (pages.withColumn("lag_seconds", lag.cast("long"))
            .where((F.unix_micros("ingested_at") - F.unix_micros("captured_at"))
                   > LATE_SECONDS * 1_000_000)
            .select("page_id", "url", "captured_at", "ingested_at", "lag_seconds"))


def repeated_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs captured more than once within one UTC minute (would overwrite in the lake)."""
    prepare(spark)
    pages = distinct_pages(spark, data_dir, ("page_id", "url", "captured_at"))
    grouped = pages.groupBy("url", F.date_trunc("minute", "captured_at").alias("capture_minute"))
    return (grouped.agg(F.count(F.lit(1)).alias("pages"),
                        F.array_sort(F.collect_list("page_id")).alias("page_ids"))
            .where(F.col("pages") >= 2))


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical listings repeated within one page, with copies and first position."""
    prepare(spark)
    listings = _listings(spark, data_dir, by_page=True)
    return (listings.groupBy("page_id", *FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("position").alias("first_position"))
            .where(F.col("copies") >= 2))


def rank_vs_position_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose scraped rank text is not their position (e.g. ad slots)."""
    prepare(spark)
    listings = _listings(spark, data_dir)
    return (listings.where(F.col("rank") != F.col("position").cast("string"))
            .select("page_id", "position", "rank",
                    F.coalesce(F.col("rank").rlike(r"\A[0-9]{1,9}\z"), F.lit(False))
                    .alias("rank_is_number")))


def keyword_share_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact url and label value: listing rows and distinct pages."""
    prepare(spark)
    listings = _listings(spark, data_dir, keep=("url",))
    labelled = label_by_keywords(listings, "name", food_keywords(spark, data_dir))
    return labelled.groupBy("url", "label").agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("page_id").alias("pages"))


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active keyword: listings and distinct names containing it (zero hits kept)."""
    prepare(spark)
    listings = _listings(spark, data_dir).select("name")
    keywords = food_keywords(spark, data_dir)
    active = (keywords.where(F.col("active") & F.col("keyword").isNotNull())
              .select("keyword").distinct())
    inline = active_keywords(keywords)
    if inline is not None:
        hits = listings.select("name", F.explode(matched_keywords_expr("name", inline))
                               .alias("keyword"))
    else:
        pairs = name_keyword_pairs(listings, "name", keywords)
        hits = listings.join(pairs, "name")
    counts = hits.groupBy("keyword").agg(F.count(F.lit(1)).alias("listings"),
                                         F.countDistinct("name").alias("names"))
    return (active.join(counts, "keyword", "left")
            .select("keyword", F.coalesce("listings", F.lit(0)).alias("listings"),
                    F.coalesce("names", F.lit(0)).alias("names")))


def latest_snapshot_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per url, the listings of its latest capture that produced any.

    The listings are checkpointed, so that both sides of the join share one extraction.
    """
    prepare(spark)
    work_dir(spark)
    listings = X.with_row_index(_listings(spark, data_dir, keep=("url", "captured_at"),
                                          by_page=True)).checkpoint()
    latest = (listings.groupBy("url")
              .agg(F.max(F.struct("captured_at", "page_id")).alias("w"))
              .select("url", F.col("w.page_id").alias("page_id")))
    return (listings.join(latest, ["url", "page_id"], "left_semi")
            .select("url", "page_id", "captured_at", "position", "row_index", *FIELDS))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shop item ids into products: ids sharing a listing name, transitively."""
    from bestshelf.operators.graph import cluster_summary

    prepare(spark)
    ids = listing_item_ids(spark, data_dir).where(F.col("item_id").isNotNull())
    return cluster_summary(ids.select("item_id", "name"))


def overall_list_by_group(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per day and category group: how much of the overall list its own lists' items fill.

    An item belongs to every group on whose pages it was ever seen, and counts once in each;
    listings of no group have a null ``group_name``.
    """
    prepare(spark)
    groups = category_tree(spark, data_dir)
    urls = (configured_urls(category_dimension(groups), base).where("group_name IS NOT NULL")
            .select("group_name", "url")
            .unionByName(groups.select("group_name", listing_url("group_code", F.lit(None).cast("long"), base)
                                       .alias("url"))).distinct().persist())
    wanted = urls.select("url").unionByName(spark.createDataFrame([(base,)], "url string"))
    items = X.explode_items(page_items(spark, data_dir, urls=wanted)).where("rank IS NOT NULL AND name IS NOT NULL")
    items = items.select("url", F.to_date("captured_at").alias("day"), "position",
                         X.item_id_from_href(F.col("href")).alias("item_id")).checkpoint()
    members = (items.where("item_id IS NOT NULL").select("url", "item_id").distinct()
               .join(broadcast_if_small(urls), "url").select("item_id", "group_name").distinct())
    urls.unpersist()
    # Equal items of a day are counted before they meet their groups.
    overall = items.where(F.col("url") == base).groupBy("day", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("best_position"))
    days = overall.groupBy("day").agg(F.sum("n").alias("all_listings"))
    counts = overall.join(members, "item_id", "left").groupBy("day", "group_name").agg(
        F.sum("n").alias("listings"), F.count("item_id").alias("items"),
        F.min("best_position").alias("best_position"))
    return counts.join(days, "day").select("day", "group_name", "listings", "items", "best_position",
                                           (F.col("listings") / F.col("all_listings")).alias("share"))


def export_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every landed export line the product that captured pages show under its name.

    Page names have single spaces, so exported names are compared in that form.  Each name is
    in one product at most, so lines are neither lost nor doubled.
    """
    from bestshelf.operators.graph import name_components

    prepare(spark)
    products = name_components(listing_item_ids(spark, data_dir)).select(
        F.col("name").alias("shown_name"), F.col("component").alias("product_id"))
    lines = landed_rows(export_rows(spark, data_dir)).select(
        "dataset", *PARTITION_COLUMNS, "line_no", "name")
    return (lines.join(products, normal_spaces("name") == F.col("shown_name"), "left")
            .drop("shown_name"))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl request: the first usable capture of its URL from then on, and the wait for it.

    A capture is usable when it has a listing.  The URLs of requests still waiting are written
    as a table of the run's folder, to be crawled again.
    """
    prepare(spark)
    requests = resolve_requests(crawl_requests(spark, data_dir), category_tree(spark, data_dir)).select(
        "request_id", "url", "requested_at", "error")
    items = page_items(spark, data_dir, urls=requests.where("url IS NOT NULL").select("url"))
    captures = (X.listings_of(X.split_rejects(items, keep=("url", "captured_at")))
                .select("page_id", "url", "captured_at").distinct())
    served = first_capture_after(requests, captures).checkpoint()
    (served.where("status = 'waiting'").select("url").distinct()
     .write.parquet(f"{new_run_dir(spark, 'request-fulfilment')}/crawl-again"))
    return served


def first_capture_after(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """request_id, url, status, page_id, captured_at and wait_seconds of every request.

    Requests and captures of a URL are put in one order of time, in which each request looks
    for the next capture; a URL with very many of them is spread over tasks.
    """
    known = requests.where("error IS NULL")
    timeline = known.select(
        "url", F.col("requested_at").alias("time"), F.lit(None).cast("long").alias("page"), "request_id",
        F.lit(None).cast("struct<page_id:bigint,captured_at:timestamp>").alias("capture")
    ).unionByName(captures.select(
        "url", F.col("captured_at").alias("time"), F.col("page_id").alias("page"),
        F.lit(None).cast(known.schema["request_id"].dataType).alias("request_id"),
        F.struct("page_id", "captured_at").alias("capture")))
    found = (next_within(timeline, ["url"], ["time", "page"], "capture", "served")
             .where("capture IS NULL").select("request_id", "url", F.col("time").alias("requested_at"), "served"))
    micros = F.unix_micros("served.captured_at") - F.unix_micros("requested_at")
    return found.select(
        "request_id", "url", F.when(F.col("served").isNull(), "waiting").otherwise("served").alias("status"),
        "served.page_id", "served.captured_at", F.floor(micros / 1_000_000).alias("wait_seconds")
    ).unionByName(requests.where("error IS NOT NULL").select("request_id", "url", F.lit("unknown_group").alias("status")),
                  allowMissingColumns=True)
