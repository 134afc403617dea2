"""File sinks for listing tables: JSON records, BOM-prefixed CSV, Snappy Parquet.

Each writer partitions its output by a key (one output folder per dataset or
export minute) and each has a reader that returns the rows unchanged with a
declared schema.

* JSON: one record per line, null fields written as ``null`` (not left
  out), non-ASCII text written as itself (UTF-8, not ``\\u`` escapes).
* JSON arrays: one array of records per key, for a bounded snapshot (a page
  of at most a few hundred listings); the array is assembled in one task.
* CSV: UTF-8 with a header whose first column name is empty and holds the
  row index; every file starts with the byte order mark EF BB BF, which keeps
  Hangul readable in spreadsheet tools.  Fields with commas, quotes or line
  breaks are quoted with quotes doubled; leading and trailing spaces are
  kept; an empty string is written quoted (``""``) and a null as nothing.
* Parquet: Snappy-compressed column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side null marker: never produced by the writer, so an unquoted empty
# field is null and a quoted empty field is ''.
_CSV_READ_NULL = "\u0001"

# On a local disk Hadoop keeps a checksum file beside every file, and starts a process for each
# of the two.  Parquet pages have checksums of their own, so Parquet files go without; on other
# file systems this changes nothing.
PARQUET_FILES = {
    "compression": "snappy",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _writer(df: DataFrame, partition_by, mode: str):
    w = df.write.mode(mode)
    if mode == "overwrite" and partition_by:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_json_records(df: DataFrame, path: str, partition_by=("dataset",),
                       mode: str = "overwrite") -> None:
    """JSON Lines, one folder per key; nulls written, non-ASCII unescaped."""
    (_writer(df, partition_by, mode).option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_json_records(spark: SparkSession, path: str, schema, arrays: bool = False) -> DataFrame:
    """Read JSON records with a declared schema, or with all their fields if it is None.

    ``arrays`` reads files holding one (possibly indented) array each;
    otherwise files are JSON Lines, which split across tasks.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (reader.option("multiLine", "true" if arrays else "false")
            .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def write_json_arrays(df: DataFrame, path: str, key: str, order_by: str,
                      fields, mode: str = "overwrite") -> None:
    """One indented JSON array of records per ``key`` value, in ``order_by`` order.

    Each key's records are gathered into one row, so this is for bounded
    snapshots (one page of listings), not for unbounded tables.
    """
    records = F.struct(*[F.col(c) for c in fields])
    arrays = (df.groupBy(key)
              .agg(F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("__o"),
                                                        records.alias("r")))).alias("a"))
              .select(key, F.to_json(F.transform("a", lambda x: x["r"]),
                                     {"pretty": "true", "ignoreNullFields": "false"})
                      .alias("value")))
    _writer(arrays, (key,), mode).text(path)


def write_csv_bom(df: DataFrame, path: str, index_col: str = "row_index",
                  partition_by=("dataset",), mode: str = "overwrite") -> None:
    """BOM-prefixed CSV with the row index as an unnamed first column."""
    others = [c for c in df.columns if c != index_col]
    framed = df.select(F.col(index_col).alias(BOM), *others)
    w = _writer(framed, partition_by, mode)
    for k, v in _CSV_COMMON.items():
        w = w.option(k, v)
    w.csv(path)


def read_csv_bom(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read BOM-prefixed CSV written by ``write_csv_bom`` with a declared schema.

    Columns are bound by position, so the BOM-named first header column
    becomes the schema's first field.
    """
    r = spark.read.schema(schema).option("multiLine", "true").option("nullValue", _CSV_READ_NULL)
    for k, v in _CSV_COMMON.items():
        r = r.option(k, v)
    return r.csv(path)


def write_snappy_parquet(df: DataFrame, path: str, partition_by=("dataset",),
                         mode: str = "overwrite") -> None:
    _writer(df, partition_by, mode).options(**PARQUET_FILES).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
