"""Rank forecasts: quality on later snapshots, and made-up histories with known answers."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from bestshelf.plans import analytics, forecasts
from compare import duck

CUTOFF = datetime.datetime(2024, 4, 15)


def _forecast(spark, history):
    """Forecasts from (dataset, name, days before the cutoff, rank)."""
    rows = [(dataset, CUTOFF - datetime.timedelta(days=days), name, rank)
            for dataset, name, days, rank in history]
    ranks = spark.createDataFrame(rows, "dataset string, export_minute timestamp, name string, rank long")
    return {(r.dataset, r.name): (r.last_rank, r.predicted_rank)
            for r in forecasts.expected_ranks(ranks, forecasts.CUTOFF).collect()}


def test_forecasts_beat_last_and_mean_ranks(spark, sf01):
    found = forecasts.forecast_ranks(spark, sf01).toPandas()
    con = duck(sf01)
    con.register("found", found)
    ranks = f"""SELECT dataset, export_minute, name, min(rank) AS rank
        FROM ({analytics.LANDED_SNAPSHOT_ROWS_SQL}) WHERE name IS NOT NULL AND rank IS NOT NULL GROUP BY ALL"""
    past = f"""SELECT dataset, name, max_by(rank, export_minute) AS last_rank, avg(rank) AS mean_rank
        FROM ({ranks}) WHERE export_minute < TIMESTAMP '{CUTOFF}' GROUP BY ALL"""
    assert con.execute(f"""SELECT count(*) FROM (SELECT dataset, name, last_rank FROM ({past})
        EXCEPT SELECT dataset, name, last_rank FROM found)""").fetchall() == [(0,)]
    assert len(found) == con.execute(f"SELECT count(*) FROM ({past})").fetchall()[0][0]
    assert found.predicted_rank.min() >= 1
    n, ours, last, mean = con.execute(f"""SELECT count(*), avg(abs(r.rank - predicted_rank)),
        avg(abs(r.rank - p.last_rank)), avg(abs(r.rank - mean_rank))
        FROM ({ranks}) r JOIN found USING (dataset, name) JOIN ({past}) p USING (dataset, name)
        WHERE export_minute >= TIMESTAMP '{CUTOFF}'""").fetchall()[0]
    assert n >= 10_000
    assert ours <= 0.9 * last
    assert ours < mean


def test_later_snapshots_play_no_part(spark):
    past = [("a", "tea", 20, 9), ("a", "tea", 3, 5), ("a", "rice", 2, 1), ("b", "tea", 1, 70)]
    later = [("a", "tea", 0, 200), ("a", "rice", -1, 150), ("a", "new", -2, 3)]
    assert _forecast(spark, past + later) == _forecast(spark, past)


def test_short_and_very_old_histories(spark):
    found = _forecast(spark, [("a", "tea", 1, 4), ("b", "rice", 90_000, 8), ("b", "rice", 80_000, 2)])
    assert found == {("a", "tea"): (4, 4.0), ("b", "rice"): (2, 2.0)}
    assert _forecast(spark, []) == {}


@pytest.mark.parametrize("ranks,shortest", [
    ([50, 10, 50, 90] * 10, False),  # ranks that jump about a fixed level
    ([5 * day for day in range(1, 41)], True),  # ranks that drift
])
def test_the_past_decides_how_fast_ranks_fade(spark, ranks, shortest):
    rows = [("a", CUTOFF - datetime.timedelta(days=40 - day), "tea", rank) for day, rank in enumerate(ranks)]
    history = spark.createDataFrame(rows, "dataset string, export_minute timestamp, name string, rank long")
    memory = forecasts.best_memory(history, F.lit(forecasts.CUTOFF).cast("timestamp"))
    assert (memory == forecasts.MEMORIES[0]) == shortest
