"""The minute-partitioned Parquet lake: write, read back, audit, compare.

Layout: ``<root>/year=YYYY/month=MM/day=DD/hour=HH/minute=mm/dataset=<name>/``
holding Snappy Parquet files with the columns line_no, row_index, rank,
name, original_price, sale_price.  Partition values are zero-padded text and
are read back as text through a declared schema (never inferred as numbers).

A landing replaces exactly the dataset-minutes it produces and leaves every
other partition as it was.  Each partition is put in place whole, so a stopped
landing leaves no partial partition visible, and rerunning it converges to the
same lake.  See ``write_lake`` for how.
"""

from __future__ import annotations

import re
import sys

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bestshelf.operators import lake_files, parquet_footers
from bestshelf.operators.exports import LAKE_COLUMNS, PARTITION_COLUMNS
from bestshelf.operators.sinks import PARQUET_FILES
from bestshelf.session import make_folder, work_dir

cloudpickle.register_pickle_by_value(sys.modules[lake_files.__name__])
cloudpickle.register_pickle_by_value(sys.modules[parquet_footers.__name__])

LAKE_PARTITIONS = (*PARTITION_COLUMNS, "dataset")
_VALUE_TYPES = {
    "line_no": T.LongType(),
    "row_index": T.LongType(),
    "rank": T.LongType(),
    "name": T.StringType(),
    "original_price": T.StringType(),
    "sale_price": T.StringType(),
}
# Lake of landed export files: keyed by line number.
EXPORT_LAKE_COLUMNS = LAKE_COLUMNS
# Lake of extracted captures: keyed by the dense row index.
CAPTURE_LAKE_COLUMNS = ("dataset", *PARTITION_COLUMNS, "row_index", "rank", "name",
                        "original_price", "sale_price")


def lake_schema(columns=EXPORT_LAKE_COLUMNS) -> T.StructType:
    """Declared read schema: value columns, then partition columns as text."""
    values = [c for c in columns if c not in LAKE_PARTITIONS]
    return T.StructType([T.StructField(c, _VALUE_TYPES[c]) for c in values]
                        + [T.StructField(c, T.StringType()) for c in LAKE_PARTITIONS])


LAKE_SCHEMA = lake_schema()


ROWS_PER_FILE = 1_000_000


def line_bucket(order_col: str) -> F.Column:
    """The file of a partition that a line belongs to; 0 unless the partition is huge."""
    return F.coalesce(F.floor(F.col(order_col) / F.lit(ROWS_PER_FILE)), F.lit(0))


def spread_for_write(rows: DataFrame, order_col: str, partitions=LAKE_PARTITIONS) -> DataFrame:
    """Rows dealt so that a small partition is one file and a huge one is split.

    Rows are hash-partitioned on the partition keys plus a bucket of the line number,
    which needs no sampling pass over the rows.  The task count is explicit: lake
    partitions are many and small (a snapshot is one page of listings), and adaptive
    coalescing would otherwise fold them into a single task that writes every file.
    """
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism * 2)
    return rows.repartition(tasks, *partitions, line_bucket(order_col))


def quoted(name: str) -> str:
    """A column name that may hold dots or other marks, as an expression."""
    return "`" + name.replace("`", "``") + "`"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of its Hadoop file system (metadata only)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` (metadata only)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p))


def listed_from(spark: SparkSession, root: str) -> str:
    """The pattern from which readers list a lake: its hour folders, or ``root`` if it has none.

    Below a single root Spark starts a job for every folder with many others in it, so a
    lake with many minutes costs a job for each hour.  Its hours are listed in one job, also
    those of a lake of bare folders.
    """
    two = "[0-9][0-9]"
    for hours in (f"{root}/year=*/month=*/day=*/hour=*", f"{root}/{two}{two}/{two}/{two}/{two}"):
        if any_path_matches(spark, hours):
            return hours
    return root


def decoded(text: F.Column) -> F.Column:
    """Text with its %-escapes resolved; a plus sign stands for itself."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def folder_values(path: F.Column, partitions=LAKE_PARTITIONS) -> list:
    """Partition values, as text, from the folder names at the end of a data file's path.

    Spark's own discovery of partitions takes time that grows with the square of their
    number, which a lake of minutes can't afford.
    """
    folders = F.split(path, "/")

    def value(place: int, name: str) -> F.Column:
        text = F.substring_index(F.element_at(folders, place), "=", -1)
        return F.when(text != "__HIVE_DEFAULT_PARTITION__", decoded(text)).alias(name)

    return [value(place, name) for place, name in enumerate(partitions, start=-len(partitions) - 1)]


def rows_of(table: DataFrame, partitions: DataFrame, keys, how: str = "left_semi") -> DataFrame:
    """The rows of ``table`` in the given partitions (``left_anti``: in others); null keys match."""
    wanted = partitions.select(*[F.col(quoted(k)).alias(f"__{k}") for k in keys])
    return table.join(wanted, [F.col(quoted(k)).eqNullSafe(F.col(quoted(f"__{k}"))) for k in keys], how)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it is on another file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_partitions(data: DataFrame, root: str, new: bool) -> None:
    (data.write.mode("errorifexists" if new else "overwrite")
     .option("partitionOverwriteMode", "static" if new else "dynamic")
     .options(**PARQUET_FILES).partitionBy(*LAKE_PARTITIONS).parquet(root))


def write_lake(rows: DataFrame, root: str, copy_root: str | None = None,
               columns=EXPORT_LAKE_COLUMNS, new: bool = False) -> None:
    """Land lake rows under ``root``, replacing only the partitions written.

    With ``copy_root`` the same rows are also written there as a
    verification copy, from one computation of the rows.  Landings that overlap keep
    each other's partitions.  ``new`` says that the caller alone writes to a lake that
    does not exist yet; an existing one fails.

    On a local disk Spark's writer starts a process for every file and folder, which a lake
    of minutes can't afford.  There, tasks write a partition's one file themselves and swap
    it in.  Spark replaces partitions that need several files or hold other files.  Rows are
    sorted by a hash of their partition first, as the texts of most partitions begin alike.
    """
    spark = rows.sparkSession
    work_dir(spark)
    order_col = "line_no" if "line_no" in columns else "row_index"
    data = (spread_for_write(rows.select(*map(quoted, columns)), order_col)
            .sortWithinPartitions(F.xxhash64(*LAKE_PARTITIONS), *LAKE_PARTITIONS, order_col).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        large = data.where(line_bucket(order_col) != 0).select(*LAKE_PARTITIONS).distinct().checkpoint()
        small = data if large.isEmpty() else (
            rows_of(data, F.broadcast(large), LAKE_PARTITIONS, "left_anti").sortWithinPartitions(*LAKE_PARTITIONS))
        for target in filter(None, (root, copy_root)):
            folder = local_folder(spark, target)
            if folder is None:
                _write_partitions(data, target, new)
                continue
            if new and path_exists(spark, target):
                raise FileExistsError(target)
            make_folder(spark, target)
            left = small.mapInArrow(lake_files.partition_writer(folder, LAKE_PARTITIONS),
                                    ", ".join(f"{c} string" for c in LAKE_PARTITIONS)).checkpoint()
            rest = left.unionByName(large)
            if not rest.isEmpty():
                _write_partitions(rows_of(data, rest, LAKE_PARTITIONS), target, new=False)
    finally:
        data.unpersist()


def _read_folders(spark: SparkSession, folders, columns) -> DataFrame:
    values = T.StructType([f for f in lake_schema(columns) if f.name not in LAKE_PARTITIONS])
    df = (spark.read.schema(values).option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.parquet").parquet(*folders))
    return df.select(*values.names, *folder_values(decoded(F.col("_metadata.file_path"))))


def read_lake_days(spark: SparkSession, root: str, days) -> DataFrame:
    """The rows of some days, each a (year, month, day) that the lake holds; others aren't listed."""
    names = LAKE_PARTITIONS[:3]
    folders = [f"{root}/{lake_files.partition_folder(names, day)}/hour=*" for day in days]
    return _read_folders(spark, folders, EXPORT_LAKE_COLUMNS).select(*EXPORT_LAKE_COLUMNS)


def read_lake(spark: SparkSession, root: str, dataset: str | None = None,
              day: str | None = None, columns=EXPORT_LAKE_COLUMNS) -> DataFrame:
    """Read the lake with its declared schema, optionally one dataset and/or UTC day.

    ``day`` is 'YYYY-MM-DD'; with both restrictions other files are never opened.  Files
    that are not Parquet and folders starting with '_' or '.' are skipped.
    """
    df = _read_folders(spark, [listed_from(spark, root)], columns)
    if dataset is not None:
        df = df.where(F.col("dataset") == F.lit(dataset))
    if day is not None:
        y, m, d = day.split("-")
        df = df.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
    return df.select(*columns)


# The end of a file's path in a lake of bare folders: yyyy/MM/dd/HH/mm/<dataset>.snappy.parquet
_BARE_PATH = r"/(\d{4})/(\d{2})/(\d{2})/(\d{2})/(\d{2})/([^/]+?)(?:\.snappy)?\.parquet$"


def bare_partitions(path: F.Column) -> dict[str, F.Column]:
    return {name: F.regexp_extract(path, _BARE_PATH, group)
            for group, name in enumerate(LAKE_PARTITIONS, start=1)}


def read_bare_lake(spark: SparkSession, root: str, dataset: str | None = None,
                   day: str | None = None) -> DataFrame:
    """Read ``<root>/yyyy/MM/dd/HH/mm/<dataset>.snappy.parquet`` files with their own columns.

    Dataset and time come from the path, as text, and replace columns of the same
    names.  ``dataset`` and ``day`` ('YYYY-MM-DD') leave out other files before any is
    opened.  Columns are merged by name; datasets whose columns disagree in type are
    read one at a time.
    """
    folder = f"{day.replace('-', '/')}/*/*" if day else "*/*/*/*/*"
    stem = "*" if dataset is None else re.sub(r"([\\*?\[\]{}])", r"\\\1", dataset)
    files = (spark.read.option("mergeSchema", "true")
             .option("pathGlobFilter", f"{stem}{{.snappy,}}.parquet")
             .parquet(f"{root}/{folder}"))
    # Paths are given with escapes, in which a plus sign stands for itself.
    path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return files.withColumns(bare_partitions(path))


def footer_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per Parquet data file under ``root``, from its footer only.

    Files are listed by the ``binaryFile`` source without reading their
    content; executors open each file's footer.  Both layouts are understood:
    partition folders and bare folders (see ``read_bare_lake``).  Columns: path,
    dataset, minute_path ('yyyy/MM/dd/HH/mm'), num_rows, num_columns, row_groups,
    codec ('MIXED' when column chunks differ), created_by.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(listed_from(spark, root)).select("path"))
    if any_path_matches(spark, f"{root}/year=*"):
        files = files.select("path", *folder_values(F.col("path")))
    else:
        files = files.withColumns(bare_partitions(F.col("path")))
    audited = files.select("path").mapInArrow(parquet_footers.read_footers,
                                              parquet_footers.FOOTER_SCHEMA)
    meta = files.select(
        "path", "dataset",
        F.concat_ws("/", "year", "month", "day", "hour", "minute").alias("minute_path"))
    return meta.join(audited, "path").select(
        "path", "dataset", "minute_path", "num_rows", "num_columns", "row_groups",
        "codec", "created_by")


def multiset_difference(left: DataFrame, right: DataFrame, columns,
                        left_label: str, right_label: str) -> DataFrame:
    """Rows whose multiplicity differs between two tables, with the excess.

    One row per distinct differing row and side: ``side`` names the table
    holding more copies and ``copies`` is by how many.  Nulls compare equal.
    Both sides are counted with one aggregate each (map-side combined), so
    heavily repeated rows never gather in one task.
    """
    cols = list(columns)
    l = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("__l"))
    r = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("__r")).select(
        *[F.col(c).alias(f"__r_{c}") for c in cols], "__r")
    cond = [F.col(c).eqNullSafe(F.col(f"__r_{c}")) for c in cols]
    j = l.join(r, cond, "full_outer")
    keyed = j.select(*[F.coalesce(F.col(c), F.col(f"__r_{c}")).alias(c) for c in cols],
                     F.coalesce("__l", F.lit(0)).alias("__l"),
                     F.coalesce("__r", F.lit(0)).alias("__r"))
    diff = keyed.where(F.col("__l") != F.col("__r"))
    return diff.select(
        F.when(F.col("__l") > F.col("__r"), F.lit(left_label))
        .otherwise(F.lit(right_label)).alias("side"),
        *cols, F.abs(F.col("__l") - F.col("__r")).alias("copies"))
