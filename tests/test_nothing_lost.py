"""Wide files, foreign columns, long keyword lists and late pages keep all their rows."""

from __future__ import annotations
from bestshelf.operators import lake
from bestshelf.plans import exports


def test_a_second_landing_keeps_the_partitions_of_the_first(spark, tmp_path):
    for name in ("a", "b"):
        source = tmp_path / name
        source.mkdir()
        (source / f"{name}.csv").write_text("rank,name\n1,x\n")
        exports.land_csv_dir(spark, str(source), f"{tmp_path}/lake", "2024-03-01 10:15")
    assert {r.dataset for r in lake.read_lake(spark, f"{tmp_path}/lake").collect()} == {"a", "b"}
