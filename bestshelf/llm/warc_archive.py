"""A content-addressed web archive: payload bytes once, record headers apart.

An archive is a folder with two Parquet tables.  ``payloads`` holds every
distinct payload once under its SHA-256; ``headers`` holds the exact WARC/1.1
header of every record with the key of its payload.  Reading joins the two,
checks each payload against its key and gives back whole records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table

#: Payloads shorter than this are cheaper to repeat than to refer to.
REVISIT_FROM_BYTES = 1000
PAGE_DATE = "1970-01-01T00:00:00Z"


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _header(date: str) -> Column:
    """The header block of a record, ending in the empty line."""
    revisit = F.col("refers_to").isNotNull()
    urn = F.lit("<urn:x-page:")
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(urn, F.coalesce(F.col("record_id").cast("string"),
                                                          F.lit("none")), F.lit(">"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(
            _field("WARC-Refers-To", F.concat(urn, F.col("refers_to").cast("string"), F.lit(">"))),
            _field("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(F.lit("")),
        _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes"))
               .cast("string")),
        F.lit("\r\n"))


def write_archive(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = PAGE_DATE) -> None:
    """Write one record per row under ``root``, which must not exist yet.

    A null payload is empty, a null URL is ``about:blank``.  Of records with equal
    payloads of ``REVISIT_FROM_BYTES`` or more, the one with the largest id is the
    response and the others revisit it; rows without an id are always responses.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("payload_key"))
    (rows.groupBy("payload_key", "payload").agg(F.max("record_id").alias("response_id"))
     .write.parquet(f"{root}/payloads"))
    owners = pages.sparkSession.read.parquet(f"{root}/payloads").select(
        "payload_key", "response_id")
    shared = ((F.col("n_bytes") >= REVISIT_FROM_BYTES)
              & (F.col("record_id") != F.col("response_id")))
    (rows.select("record_id", "url", "payload_key", F.octet_length("payload").alias("n_bytes"),
                 F.sha1("payload").alias("sha1"))
     .join(owners, "payload_key")
     .withColumn("refers_to", F.when(shared, F.col("response_id")))
     .select("record_id", "payload_key", _header(date).alias("header"))
     .write.parquet(f"{root}/headers"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """One row per record: record_id, header, payload, record.

    ``payload`` is the full payload, for a revisit that of its response;
    ``record`` is the record as it stands in a WARC file.  A payload that no
    longer matches its key fails the read.
    """
    stored = spark.read.parquet(f"{root}/payloads").select("payload_key", "payload")
    sound = F.sha2("payload", 256) == F.col("payload_key")
    checked = F.when(sound, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("binary"))
    block = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(
        F.col("payload"))
    return (spark.read.parquet(f"{root}/headers")
            .join(stored.select("payload_key", checked.alias("payload")), "payload_key")
            .select("record_id", "header", "payload",
                    F.concat(F.col("header").cast("binary"), block,
                             F.lit("\r\n\r\n").cast("binary")).alias("record")))


def header_field(name: str) -> Column:
    """The value of a header field, null if the record has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read it back and describe every record."""
    root = f"{new_run_dir(spark, 'archive')}/warc"
    write_archive(read_table(spark, data_dir, "pages"), root)
    refers_to = F.regexp_extract(F.coalesce(header_field("WARC-Refers-To"), F.lit("")),
                                 r"page:(-?\d+)>", 1)
    return read_archive(spark, root).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"))
