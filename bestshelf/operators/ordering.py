"""Order-based steps within groups that stay balanced when one group is huge.

A window partitioned by the group alone puts a whole group in one task.
Instead, rows are range-partitioned on (group, order): a large group spans
several tasks, each holding a contiguous slice in order.  Work is done per
(slice, group), and a small table with one row per (slice, group) carries
what crosses slice boundaries -- the number of rows in earlier slices, or the
last value of the previous slice.  The range-partitioned rows are
checkpointed first so every branch sees the same slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bestshelf.session import work_dir


def _slices(df: DataFrame, group, order) -> DataFrame:
    spark = df.sparkSession
    work_dir(spark)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism * 2)
    keys = [F.col(g) for g in group] + list(order)
    return (df.repartitionByRange(tasks, *keys).withColumn("__slice", F.spark_partition_id())
            .checkpoint(eager=True))


def _join_small(rows: DataFrame, small: DataFrame, group, value: str) -> DataFrame:
    """Attach ``value`` from the per-(slice, group) table; null groups match too."""
    renamed = small.select(F.col("__slice").alias("__s"),
                           *[F.col(g).alias(f"__k_{g}") for g in group], value)
    cond = [F.col("__slice") == F.col("__s")] + [F.col(g).eqNullSafe(F.col(f"__k_{g}"))
                                                 for g in group]
    return rows.join(renamed, cond).drop("__s", *[f"__k_{g}" for g in group])


def position_within(df: DataFrame, group, order, out: str = "position") -> DataFrame:
    """1-based position of each row within its group, by ``order`` (Columns).

    ``order`` should make rows unique within a group for a stable result.
    """
    group = list(group)
    sliced = _slices(df, group, order)
    local = sliced.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__slice", *group).orderBy(*order)))
    counts = sliced.groupBy("__slice", *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    return (_join_small(local, offsets, group, "__offset")
            .withColumn(out, (F.col("__local") + F.col("__offset")).cast("long"))
            .drop("__slice", "__local", "__offset"))


def previous_within(df: DataFrame, group, order_col: str, out: str) -> DataFrame:
    """The previous ``order_col`` value within the group (null for the first row)."""
    group = list(group)
    order = [F.col(order_col)]
    sliced = _slices(df, group, order)
    local = sliced.withColumn(
        "__prev", F.lag(order_col).over(Window.partitionBy("__slice", *group).orderBy(*order)))
    bounds = sliced.groupBy("__slice", *group).agg(F.max(order_col).alias("__last"))
    carried = bounds.withColumn(
        "__carried", F.lag("__last").over(Window.partitionBy(*group).orderBy("__slice")))
    return (_join_small(local, carried, group, "__carried")
            .withColumn(out, F.coalesce(F.col("__prev"), F.col("__carried")))
            .drop("__slice", "__prev", "__carried"))


def next_within(df: DataFrame, group, order, value: str, out: str) -> DataFrame:
    """The first non-null ``value`` at or after each row of its group, null if none follows.

    ``order`` names the columns to sort by, ascending.
    """
    group = list(group)
    sliced = _slices(df, group, [F.col(c) for c in order])
    backwards = [F.desc(c) for c in order]
    local = sliced.withColumn("__next", F.last(value, ignorenulls=True).over(
        Window.partitionBy("__slice", *group).orderBy(*backwards)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    firsts = sliced.groupBy("__slice", *group).agg(
        F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("__first"))
    later = (Window.partitionBy(*group).orderBy(F.desc("__slice"))
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = firsts.withColumn("__carried", F.last("__first", ignorenulls=True).over(later))
    return (_join_small(local, carried, group, "__carried")
            .withColumn(out, F.coalesce("__next", "__carried"))
            .drop("__slice", "__next", "__carried"))


def order_keys(*specs) -> list[Column]:
    """Columns for ``order``: names, or (name, 'desc') pairs."""
    cols = []
    for spec in specs:
        if isinstance(spec, tuple):
            name, direction = spec
            cols.append(F.desc(name) if direction == "desc" else F.asc(name))
        else:
            cols.append(F.asc(spec))
    return cols
