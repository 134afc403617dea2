"""Sink jobs: write listing rows in each export format and read them back.

Each job writes under a fresh run folder in the shared work folder and
returns the rows as read back, so the result shows the round trip is exact.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bestshelf.functions.keywords import label_by_keywords
from bestshelf.functions.text import whole_number
from bestshelf.operators import exports as E
from bestshelf.operators import sinks as S
from bestshelf.operators.lake import spread_for_write
from bestshelf.session import new_run_dir, prepare
from bestshelf.sources.tables import export_rows, food_keywords

RECORD_COLUMNS = ("file_path", "dataset", "export_minute", "line_no", "row_index", "rank",
                  "name", "original_price", "sale_price")
_RECORD_TYPES = {
    "file_path": T.StringType(), "dataset": T.StringType(), "export_minute": T.TimestampType(),
    "line_no": T.LongType(), "row_index": T.LongType(), "rank": T.StringType(),
    "name": T.StringType(), "original_price": T.StringType(), "sale_price": T.StringType(),
}
OVERALL_DATASET = "shop_all"


def _schema(columns, partition=("dataset",)):
    ordered = [c for c in columns if c not in partition] + list(partition)
    return T.StructType([T.StructField(c, _RECORD_TYPES[c]) for c in ordered])


def json_records_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records as JSON per dataset, read back unchanged."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    out = new_run_dir(spark, "json-sink")
    S.write_json_records(records, out)
    return S.read_json_records(spark, out, _schema(RECORD_COLUMNS)).select(*RECORD_COLUMNS)


CSV_ORDER = ("row_index", "file_path", "export_minute", "line_no", "rank", "name",
             "original_price", "sale_price")


def csv_bom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records as BOM-prefixed CSV per dataset, read back unchanged."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    out = new_run_dir(spark, "csv-sink")
    S.write_csv_bom(records.select(*CSV_ORDER, "dataset"), out)
    return S.read_csv_bom(spark, out, _schema(CSV_ORDER)).select(*RECORD_COLUMNS)


def snappy_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records as Snappy Parquet per dataset, read back unchanged."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    out = new_run_dir(spark, "parquet-sink")
    S.write_snappy_parquet(records, out)
    return S.read_parquet(spark, out, _schema(RECORD_COLUMNS)).select(*RECORD_COLUMNS)


SNAPSHOT_FIELDS = ("row_index", "rank", "name", "original_price", "sale_price")


def latest_landed_snapshots(rows: DataFrame) -> DataFrame:
    """Each dataset's latest landed minute: dataset, export_minute, line_no and lake values."""
    lines = E.landed_lines(rows)
    latest = lines.groupBy("dataset").agg(F.max("export_minute").alias("export_minute"))
    picked = lines.join(latest, ["dataset", "export_minute"], "left_semi")
    return picked.select("dataset", "export_minute", "line_no", *E.landed_values())


def export_three_formats(snapshot: DataFrame, out: str) -> None:
    """Write one computation of the rows as JSON, CSV and Parquet, per dataset.

    Layout: ``<out>/json``, ``<out>/csv`` and ``<out>/parquet``, each with one
    ``dataset=<name>`` folder per dataset, created or replaced.  A dataset
    with no rows writes nothing.
    """
    data = snapshot.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        S.write_json_records(data, f"{out}/json")
        S.write_csv_bom(data, f"{out}/csv")
        S.write_snappy_parquet(data, f"{out}/parquet")
    finally:
        data.unpersist()


_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()), T.StructField("export_minute", T.TimestampType()),
    T.StructField("line_no", T.LongType()), T.StructField("rank", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("original_price", T.StringType()),
    T.StructField("sale_price", T.StringType()), T.StructField("dataset", T.StringType())])


def three_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each dataset's latest landed snapshot to JSON, CSV and Parquet; count read-backs."""
    prepare(spark)
    snapshot = latest_landed_snapshots(export_rows(spark, data_dir)).select(
        "row_index", "export_minute", "line_no", "rank", "name", "original_price",
        "sale_price", "dataset")
    out = new_run_dir(spark, "three-format-export")
    export_three_formats(snapshot, out)
    reads = {
        "json": S.read_json_records(spark, f"{out}/json", _SNAPSHOT_SCHEMA),
        "csv": S.read_csv_bom(spark, f"{out}/csv", _SNAPSHOT_SCHEMA),
        "parquet": S.read_parquet(spark, f"{out}/parquet", _SNAPSHOT_SCHEMA),
    }
    counted = None
    for fmt, df in reads.items():
        c = (df.groupBy("dataset").agg(F.max("export_minute").alias("export_minute"),
                                       F.count(F.lit(1)).alias("rows"))
             .select("dataset", F.lit(fmt).alias("format"), "export_minute", "rows"))
        counted = c if counted is None else counted.unionByName(c)
    return counted


LABELLED_COLUMNS = ("export_minute", "line_no", "rank", "name", "original_price",
                    "sale_price", "label")


def label_listing_file(spark: SparkSession, data_dir: str,
                       dataset: str = OVERALL_DATASET) -> DataFrame:
    """Label the landed overall-list files' products by keyword; write JSON per minute."""
    prepare(spark)
    lines = E.landed_lines(export_rows(spark, data_dir)).where(F.col("dataset") == dataset)
    labelled = label_by_keywords(lines, "name", food_keywords(spark, data_dir))
    records = labelled.select(
        "export_minute", "line_no", whole_number("rank").alias("rank"), "name",
        "original_price", "sale_price", "label",
        F.date_format("export_minute", "yyyyMMdd-HHmm").alias("minute"))
    out = new_run_dir(spark, "labelled-listing")
    S.write_json_records(spread_for_write(records, "line_no", ("minute",)), out,
                         partition_by=("minute",))
    schema = T.StructType([
        T.StructField("export_minute", T.TimestampType()), T.StructField("line_no", T.LongType()),
        T.StructField("rank", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("original_price", T.StringType()),
        T.StructField("sale_price", T.StringType()), T.StructField("label", T.IntegerType()),
        T.StructField("minute", T.StringType())])
    return S.read_json_records(spark, out, schema).select(*LABELLED_COLUMNS)


def read_json_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read listing JSON files (one indented array per file) into typed rows.

    The dataset is taken from the file's ``dataset=<name>`` folder, or else
    from the file name's stem; rank becomes an integer when it is 1 to 18
    ASCII digits.  Field order inside the records does not matter.
    """
    schema = ("rank string, name string, original_price string, sale_price string")
    df = (spark.read.schema(schema).option("multiLine", "true")
          .option("recursiveFileLookup", "true").json(folder)
          .withColumn("__path", F.col("_metadata.file_path")))
    from_folder = F.regexp_extract("__path", r"/dataset=([^/]*)/[^/]*$", 1)
    from_name = F.regexp_extract("__path", r"([^/]*?)(\.[^./]*)?$", 1)

    def unescape(text):
        return F.url_decode(F.regexp_replace(text, r"\+", "%2B"))

    # Paths escape the names once, partition folders escape their values before that.
    dataset = F.when(from_folder != "", unescape(unescape(from_folder))).otherwise(
        unescape(from_name))
    return df.select(dataset.alias("dataset"), whole_number("rank").alias("rank"),
                     "name", "original_price", "sale_price")


# Reference SQL (DuckDB, tables registered as views under their names).

def _exports_sql():
    from bestshelf.plans import exports as X
    return X


JSON_RECORDS_SINK_SQL = _exports_sql().READ_CSV_EXPORTS_SQL
CSV_BOM_SINK_SQL = _exports_sql().READ_CSV_EXPORTS_SQL
SNAPPY_PARQUET_SINK_SQL = _exports_sql().READ_CSV_EXPORTS_SQL

THREE_FORMAT_EXPORT_SQL = f"""
WITH l AS ({_exports_sql().LANDED_LINES_SQL}),
latest AS (SELECT dataset, max(export_minute) AS export_minute FROM l GROUP BY dataset),
n AS (SELECT l.dataset, l.export_minute, count(*) AS rows FROM l JOIN latest USING (dataset, export_minute)
      GROUP BY ALL)
SELECT dataset, f.format, export_minute, rows FROM n,
       (SELECT unnest(['json', 'csv', 'parquet']) AS format) f
"""

LABEL_LISTING_FILE_SQL = f"""
SELECT export_minute, line_no,
       CASE WHEN regexp_full_match(rank, '[0-9]{{1,18}}') THEN CAST(rank AS BIGINT) END AS rank,
       name, original_price, sale_price,
       CASE WHEN name IS NOT NULL AND EXISTS (SELECT 1 FROM food_keywords k
                                              WHERE k.active AND contains(name, k.keyword))
            THEN 1 ELSE 0 END AS label
FROM ({_exports_sql().LANDED_LINES_SQL}) WHERE dataset = '{OVERALL_DATASET}'
"""
