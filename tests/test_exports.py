"""Export-line and lake jobs against reference SQL, plus hand-built cases."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bestshelf.functions import text as T
from bestshelf.plans import exports as P
from compare import assert_same_rows, duck

CASES = [
    (P.read_csv_exports, P.READ_CSV_EXPORTS_SQL),
    (P.project_names, P.PROJECT_NAMES_SQL),
    (P.file_stem_job, P.FILE_STEM_SQL),
    (P.snapshot_path, P.SNAPSHOT_PATH_SQL),
    (P.missing_token_counts, P.MISSING_TOKEN_COUNTS_SQL),
    (P.parse_price_text, P.PARSE_PRICE_TEXT_SQL),
    (P.land_csv_exports, P.LAND_CSV_EXPORTS_SQL),
    (P.read_parquet_table, P.READ_PARQUET_TABLE_SQL),
    (P.lake_partition_inventory, P.LAKE_PARTITION_INVENTORY_SQL),
    (P.lake_as_of, P.LAKE_AS_OF_SQL),
    (P.export_file_inventory, P.EXPORT_FILE_INVENTORY_SQL),
    (P.infer_csv_column_types, P.INFER_CSV_COLUMN_TYPES_SQL),
    (P.validate_export_lines, P.VALIDATE_EXPORT_LINES_SQL),
    (P.reconcile_tables, P.RECONCILE_TABLES_SQL),
    (P.verify_landed_snapshot, P.VERIFY_LANDED_SNAPSHOT_SQL),
    (P.minute_lake_landing, P.MINUTE_LAKE_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_stem_and_amount_rules(spark):
    names = ["a.b.csv", "shop_x.v2 copy+1.csv", ".hidden", "noext", "..a.csv", "a."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    stems = [r[0] for r in df.select(T.file_stem("n")).collect()]
    assert stems == ["a.b", "shop_x.v2 copy+1", ".hidden", "noext", "..a", "a"]
    prices = ["12,900", "12900", "12,900원", " 12,900 ", "N/A", "", "1.5", "12,900원원", None,
              "1234567890123456789", "123\n"]
    pf = spark.createDataFrame([(p,) for p in prices], "p string")
    got = [r[0] for r in pf.select(T.price_amount("p")).collect()]
    assert got == [12900, 12900, 12900, 12900, None, None, None, None, None, None, 123]


def test_missing_tokens_are_exact(spark):
    values = ["N/A", "n/a", " N/A", "N/A ", "NA", "nan", "", "null", "ok"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.null_if_missing("v")).collect()]
    assert got == [None, None, " N/A", "N/A ", None, None, None, None, "ok"]


def test_read_parquet_table_prunes_partitions(spark, sf001):
    full = P.read_parquet_table(spark, sf001)
    some = full.select("dataset", "year", "month", "day").distinct().orderBy("dataset").first()
    day = f"{some['year']}-{some['month']}-{some['day']}"
    part = P.read_parquet_table(spark, sf001, dataset=some["dataset"], day=day)
    expect = full.where((F.col("dataset") == some["dataset"]) & (F.col("year") == some["year"])
                        & (F.col("month") == some["month"]) & (F.col("day") == some["day"]))
    assert sorted(part.collect()) == sorted(expect.collect())
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dataset" in plan


def test_sample_is_layout_independent(spark, sf001):
    a = P.stratified_listing_sample(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = P.stratified_listing_sample(spark, sf001)
        keys_a = sorted((r.file_path, r.line_no) for r in a.collect())
        keys_b = sorted((r.file_path, r.line_no) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert keys_a == keys_b
    population = P.read_csv_exports(spark, sf001)
    per = population.groupBy("dataset").count().collect()
    got = dict(a.groupBy("dataset").count().collect())
    for r in per:
        n = r["count"]
        assert abs(got.get(r["dataset"], 0) - 0.01 * n) <= 3 * (0.01 * 0.99 * n) ** 0.5 + 1


def test_paths_are_read_once_for_each_file(spark):
    """Dataset and minute come with the file that lands; lines don't take them from paths again."""
    from bestshelf.operators import exports as E
    written = datetime(2024, 3, 1, 10, 5)
    rows = spark.createDataFrame(
        [(f"data/c{c}/20240301-1000/shop a.csv", written, n, str(n - 1), str(n), f"name {c}", "1", "1")
         for c in (1, 2) for n in (1, 2, 2)],
        "file_path string, file_modified_at timestamp, line_no long, index_text string, rank string, "
        "name string, original_price string, sale_price string")
    landed = E.landed_lines(rows)
    above_the_join = landed._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "regexp_extract" not in above_the_join
    found = landed.select("dataset", "line_no", "name", "export_minute").collect()
    assert sorted(tuple(r)[:3] for r in found) == [("shop a", 1, "name 2"), ("shop a", 2, "name 2")]
    assert all(r.export_minute is not None for r in found)
