"""Merge arriving export lines into a table holding one winning file per group.

Used by the streaming landing (group = dataset and folder minute; the file
written last wins) and by the current-listings table (group = dataset; the
newest snapshot wins, and within a minute the file the landing keeps).

Per micro-batch:

1. the batch's files (with their write time) are combined with the winners
   recorded so far (a small state table, one row per group) and each group's
   winner is recomputed -- an older file arriving late never wins;
2. groups whose winner has lines in this batch are rewritten: the batch's
   lines of the winner plus, when the winner did not change, the lines
   already in the table (a file may arrive over several batches), deduplicated
   by line number;
3. the rows are checkpointed (cutting lineage from the table being
   replaced), written over their groups' partitions, and the new state
   replaces the one before the last, so that two versions exist at most and a
   stop while writing one leaves the other.

Replaying a batch recomputes the same winners and rewrites the same groups,
so reruns and redeliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.operators import exports as E
from bestshelf.operators import lake as L
from bestshelf.operators.sinks import write_snappy_parquet
from bestshelf.session import work_dir


_STATE_SCHEMA = ("dataset string, export_minute timestamp, file_modified_at timestamp, "
                 "file_path string, batch_id long, slot int")


class WinnerMerge:
    """Keeps ``table`` equal to the lines of each group's winning file."""

    def __init__(self, spark: SparkSession, table: str, state: str, group, order,
                 to_rows, read_rows, write_rows, partition_by, row_key):
        self.spark = spark
        self.state = state
        self.group = list(group)
        self.order = list(order)
        self.to_rows = to_rows
        self.read_rows = read_rows
        self.write_rows = write_rows
        self.partition_by = list(partition_by)
        self.row_key = list(row_key)

    def _state(self):
        if not L.path_exists(self.spark, self.state):
            return None
        versions = self.spark.read.schema(_STATE_SCHEMA).parquet(self.state)
        latest = versions.agg(F.max("batch_id")).first()[0]
        return versions.where(F.col("batch_id") == latest).drop("batch_id", "slot")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        work_dir(self.spark)
        files = E.with_file_columns(
            batch.groupBy("file_path").agg(F.max("file_modified_at").alias("file_modified_at"))).checkpoint()
        cols = [*self.group, *[c for c in self.order if c not in self.group], "file_path"]
        cols = list(dict.fromkeys(cols))
        state = self._state()
        candidates = files.select(*cols)
        if state is not None:
            candidates = candidates.unionByName(state.select(*cols))
        ranked = (candidates.groupBy(*self.group)
                  .agg(F.max(F.struct(*[c for c in self.order], "file_path")).alias("w")))
        winners = ranked.select(*self.group, *[F.col(f"w.{c}").alias(c)
                                               for c in self.order if c not in self.group],
                                F.col("w.file_path").alias("file_path"))
        winners = winners.checkpoint(eager=True)
        touched = winners.join(files.select("file_path"), "file_path", "left_semi")
        new_rows = self.to_rows(E.distinct_lines(batch).join(
            touched.select("file_path", "dataset", "export_minute"), "file_path"))
        rows = new_rows
        if state is not None:
            kept = touched.join(state.select(*self.group, "file_path"),
                                [*self.group, "file_path"], "left_semi")
            groups = self.to_group_keys(kept).checkpoint()
            old = self.read_rows(groups)
            if old is not None:
                rows = rows.unionByName(old.join(groups, self.group_keys(), "left_semi"))
        rows = rows.dropDuplicates(self.row_key).checkpoint(eager=True)
        self.write_rows(rows)
        version = winners.withColumns({"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % 2)})
        write_snappy_parquet(version, self.state, partition_by=("slot",))

    def group_keys(self):
        return self.partition_by

    def to_group_keys(self, groups: DataFrame) -> DataFrame:
        if "export_minute" in self.group and "year" in self.partition_by:
            return groups.select("dataset", *E.minute_parts("export_minute"))
        return groups.select(*self.partition_by)


def landing_merge(spark: SparkSession, lake_root: str, state: str) -> WinnerMerge:
    """Lake landing: per (dataset, folder minute) the latest-written file wins."""

    def read_rows(groups):
        # Only days that the batch adds to are listed and read, however large the lake is.
        days = [tuple(row) for row in groups.select("year", "month", "day").distinct().toLocalIterator()]
        return L.read_lake_days(spark, lake_root, days) if days else None

    return WinnerMerge(spark, lake_root, state, group=("dataset", "export_minute"),
                       order=("file_modified_at",), to_rows=E.lake_rows,
                       read_rows=read_rows, write_rows=lambda rows: L.write_lake(rows, lake_root),
                       partition_by=L.LAKE_PARTITIONS,
                       row_key=("dataset", *E.PARTITION_COLUMNS, "line_no"))


CURRENT_COLUMNS = ("dataset", "export_minute", "line_no", "row_index", "rank", "name",
                   "original_price", "sale_price")
CURRENT_SCHEMA = ("export_minute timestamp, line_no long, row_index long, rank long, "
                  "name string, original_price string, sale_price string, dataset string")


def current_rows(lines: DataFrame) -> DataFrame:
    return lines.select("dataset", "export_minute", "line_no", *E.landed_values())


def latest_listings_merge(spark: SparkSession, table: str, state: str) -> WinnerMerge:
    """Current listings: per dataset the newest snapshot, then the landing's file rule."""

    def read_rows(groups):
        return read_current(spark, table) if L.path_exists(spark, table) else None

    def write_rows(rows):
        write_snappy_parquet(L.spread_for_write(rows, "line_no", ("dataset",)), table, partition_by=("dataset",))

    return WinnerMerge(spark, table, state, group=("dataset",),
                       order=("export_minute", "file_modified_at"), to_rows=current_rows,
                       read_rows=read_rows, write_rows=write_rows, partition_by=("dataset",),
                       row_key=("dataset", "line_no"))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(table).select(*CURRENT_COLUMNS)


def merge_stream(rows: DataFrame, merger: WinnerMerge, checkpoint: str,
                 available_now: bool = True):
    """Run ``merger`` on every micro-batch of an export-line stream."""
    writer = (rows.writeStream.foreachBatch(merger.merge)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
