"""Exact deduplication by content hash, with the bytes compared inside each hash group.

Texts are grouped by a 128-bit hash together with the text itself, so two
texts that merely share a hash never end up in one class.  The grouping
combines copies before the shuffle: a text repeated a billion times leaves
each task once.  Rows are then attached to their class by the two digests of
their text, without moving any text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """Lower-cases A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal normalised texts the row with the largest id stays.  Null and
    empty texts are equal.  A row without an id stays only if no equal text has
    one; rows repeated with the same id count separately in ``group_size`` and
    share one decision.  Other columns are ignored; an empty table gives no rows.
    """
    text = normalised(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                        content_hash(text).alias("content_hash"))
    classes = (keyed.groupBy("content_hash", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("content_hash", F.sha2("text", 256).alias("text_sha256"),
                       "keep_id", "group_size"))
    rows = keyed.select("doc_id", "content_hash", F.sha2("text", 256).alias("text_sha256"))
    return (rows.join(classes, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class, with all its columns: the one with the largest id.

    Ids may be missing or repeated; of rows with the same id the largest text stays.
    """
    text = normalised(F.col(text_col))
    return (docs.select(F.md5(text).alias("content_hash"), text.alias("text"),
                        F.struct(*docs.columns).alias("row"))
            .groupBy("content_hash", "text")
            .agg(F.max_by("row", F.struct(f"row.{id_col}", f"row.{text_col}")).alias("row"))
            .select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy classes of the whole ``documents`` table."""
    return copy_classes(read_table(spark, data_dir, "documents"))
