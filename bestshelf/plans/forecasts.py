"""Forecasts of the ranks that products will hold in coming snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.plans.analytics import landed_snapshot_rows
from bestshelf.session import prepare, work_dir

CUTOFF = "2024-04-15 00:00:00"
#: Days after which a past rank counts 1/e as much; the past itself decides among them.
MEMORIES = (1, 2, 3, 5, 7, 10, 14, 20, 30, 60)
#: The memory if the past is too short to decide.
USUAL_MEMORY = 7
#: The last days before the cutoff, on which the memories are tried.
TRIAL_DAYS = 14


def _faded_means(ranks: DataFrame, moment: Column, memories) -> DataFrame:
    """dataset, name, last_rank and ``means``: a mean for each memory, recent ranks counting more."""
    days = (F.unix_timestamp(moment) - F.unix_timestamp("export_minute")) / 86400

    def mean(memory: int) -> Column:
        weight = F.exp(-days / memory)
        # Where all weights fade to nothing, the last rank outweighs the others.
        return F.when(F.sum(weight) > 1e-290, F.sum(F.col("rank") * weight) / F.sum(weight))

    found = ranks.where(F.col("export_minute") < moment).groupBy("dataset", "name").agg(
        F.max_by("rank", "export_minute").alias("last_rank"), F.array(*map(mean, memories)).alias("means"))
    return found.withColumn("means", F.transform("means", lambda m: F.coalesce(m, F.col("last_rank"))))


def best_memory(ranks: DataFrame, cutoff: Column) -> int:
    """The memory that forecasts the last ``TRIAL_DAYS`` before the cutoff best from what came before."""
    start = cutoff - F.make_dt_interval(F.lit(TRIAL_DAYS))
    tried = (ranks.where((F.col("export_minute") >= start) & (F.col("export_minute") < cutoff))
             .join(_faded_means(ranks, start, MEMORIES), ["dataset", "name"]))
    errors = tried.agg(*[F.avg(F.abs(F.col("rank") - F.col("means")[i])) for i in range(len(MEMORIES))]).first()
    if errors[0] is None:
        return USUAL_MEMORY
    return min(zip(errors, MEMORIES, strict=True))[1]


def expected_ranks(ranks: DataFrame, cutoff: str) -> DataFrame:
    """dataset, name, last_rank and predicted_rank of every name ranked before ``cutoff`` (UTC).

    ``ranks`` has one row for each dataset, export_minute and name.  Ranks jump from one
    snapshot to the next and drift over weeks, so the forecast is a mean in which old ranks
    fade; how fast is learned by forecasting the latest past from the past before it.
    """
    moment = F.lit(cutoff).cast("timestamp")
    means = _faded_means(ranks, moment, [best_memory(ranks, moment)])
    return means.select("dataset", "name", "last_rank",
                        F.greatest(F.round(F.col("means")[0], 3), F.lit(1.0)).alias("predicted_rank"))


def forecast_ranks(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Forecast each product's rank in its dataset's snapshots from ``cutoff`` on.

    Only earlier snapshots are read into the forecast.  A name's rank in a snapshot is its
    smallest there.
    """
    prepare(spark)
    work_dir(spark)
    ranks = (landed_snapshot_rows(spark, data_dir)
             .where((F.col("export_minute") < F.lit(cutoff).cast("timestamp"))
                    & F.col("name").isNotNull() & F.col("rank").isNotNull())
             .groupBy("dataset", "export_minute", "name").agg(F.min("rank").alias("rank")).checkpoint())
    return expected_ranks(ranks, cutoff)
