"""Listing extraction as one distributed pass over a pages table.

``extract_items`` is the only step that runs Python: one ``mapInArrow``
call parses each page and emits one row per item.  Everything after it --
required fields, price defaults, the rejects split, the dense row index --
is plain Column expressions and windows that stay in the JVM.

Column pruning and filters stop at ``mapInArrow``, so callers select the
page keys and the ``html`` column and filter pages *before* extracting.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bestshelf.operators import html_items, markup

MAX_ITEMS = 200
NA_TEXT = "N/A"
LISTING_FIELDS = ("rank", "name", "original_price", "sale_price")

# Ship the parser by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[html_items.__name__])
cloudpickle.register_pickle_by_value(sys.modules[markup.__name__])

_ITEM_FIELDS = [
    T.StructField("position", T.IntegerType()),
    T.StructField("items_found", T.IntegerType()),
    T.StructField("rank", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("original_price", T.StringType()),
    T.StructField("sale_price", T.StringType()),
    T.StructField("href", T.StringType()),
]


def extract_items(pages: DataFrame, html_column: str = "html",
                  max_items: int = MAX_ITEMS) -> DataFrame:
    """One row per item at positions 1..max_items of every page.

    Output: every non-html column of ``pages``, then ``position`` (null for a
    page with no items, which yields exactly one row), ``items_found`` (the
    page's uncapped item count), the four raw fields (null when the element
    is absent, '' when it is empty) and the item's first link ``href``.
    The cap is applied before anything is rejected, so item 201 never takes
    the place of a rejected item.
    """
    keys = [c for c in pages.columns if c != html_column]
    schema = T.StructType([pages.schema[k] for k in keys] + _ITEM_FIELDS)
    fn = html_items.make_batch_extractor(keys, html_column, max_items)
    return pages.mapInArrow(fn, schema)


def dedupe_page_items(items: DataFrame) -> DataFrame:
    """Drop the items of redelivered pages (same page_id, identical row).

    Hash-partitioning by page_id first means the dedup and any later
    per-page aggregation or window reuse one shuffle; pages are at most a
    few hundred items, so no partition key is hot.
    """
    # Copies of a page are identical rows, so their items are identical too.
    return items.repartition("page_id").distinct()


def explode_items(items: DataFrame) -> DataFrame:
    """Items with a position: one row per ranked item, raw fields."""
    return items.where(F.col("position").isNotNull())


def page_item_counts(items: DataFrame) -> DataFrame:
    """Per page: items found, items kept under the cap, items beyond it."""
    per_page = items.groupBy("page_id").agg(
        F.coalesce(F.max("items_found"), F.lit(0)).alias("items_found"))
    kept = F.least(F.col("items_found"), F.lit(MAX_ITEMS)).cast("int")
    return per_page.select(
        "page_id", "items_found", kept.alias("items_kept"),
        (F.col("items_found") - kept).cast("int").alias("items_beyond_cap"))


def reject_reason() -> F.Column:
    """Why an item is rejected: its page has no items or fails to parse, no rank, or no name."""
    return (F.when(F.col("items_found").isNull(), F.lit("parse_error"))
            .when(F.col("position").isNull(), F.lit("no_items"))
            .when(F.col("rank").isNull(), F.lit("missing_rank"))
            .when(F.col("name").isNull(), F.lit("missing_name")))


def with_price_defaults(df: DataFrame) -> DataFrame:
    """Absent prices become 'N/A', each on its own; '' stays ''."""
    return df.withColumns({
        "original_price": F.coalesce("original_price", F.lit(NA_TEXT)),
        "sale_price": F.coalesce("sale_price", F.lit(NA_TEXT)),
    })


def split_rejects(items: DataFrame, keep=()) -> DataFrame:
    """Listings and rejects in one table, told apart by ``kind``.

    Rejects carry an ``error`` (missing_rank, missing_name, no_items, parse_error) and null
    fields; listings carry their fields with absent prices set to 'N/A'.
    ``keep`` names extra page columns to carry along.
    """
    error = reject_reason()
    is_listing = error.isNull()
    fields = {}
    for name in LISTING_FIELDS:
        value = F.col(name)
        if name in ("original_price", "sale_price"):
            value = F.coalesce(value, F.lit(NA_TEXT))
        fields[name] = F.when(is_listing, value).alias(name)
    return items.select(
        "page_id", *keep, "position",
        F.when(is_listing, F.lit("listing")).otherwise(F.lit("reject")).alias("kind"),
        error.alias("error"),
        *fields.values())


def listings_of(split: DataFrame) -> DataFrame:
    return split.where(F.col("kind") == "listing")


def rejects_of(split: DataFrame) -> DataFrame:
    return split.where(F.col("kind") == "reject")


def with_row_index(listings: DataFrame, partition=("page_id",)) -> DataFrame:
    """Dense 0-based index of each listing among its page's listings.

    It differs from position - 1 after any reject.  The window partitions by
    page, so it reuses the page shuffle and never meets a hot key.
    """
    w = Window.partitionBy(*partition).orderBy("position")
    return listings.withColumn("row_index", (F.row_number().over(w) - 1).cast("long"))


def item_id_from_href(href: F.Column) -> F.Column:
    """The shop's item id: digits of '/item/<1-18 digits>' with optional ?/# tail."""
    digits = F.regexp_extract(href, r"(?s)^/item/([0-9]{1,18})(?:[?#].*)?$", 1)
    return F.when(digits != "", digits.cast("long"))
