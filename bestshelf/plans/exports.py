"""Jobs over exported CSV records: reading, landing, the lake and its checks.

``export_rows`` holds one row per data line of every export file.  Jobs that
write (the landing, the lake audits) write under a fresh folder in the
shared work folder (``spark.checkpoint.dir``) and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.functions.text import (MISSING_TOKENS, VALUE_KINDS, file_name, file_stem,
                                      price_amount, value_kind)
from bestshelf.operators import exports as E
from bestshelf.operators import lake as L
from bestshelf.operators import lake_upkeep, typed_lake
from bestshelf.operators.digests import differing_rows
from bestshelf.session import new_run_dir, prepare
from bestshelf.sources.tables import export_rows

LATE_SECONDS = 3600
LISTING_TEXT = E.LISTING_TEXT
DEFAULT_AS_OF = "2024-04-01 00:00:00"
DEFAULT_KEEP_FROM = "2024-04-15"
DEFAULT_LAKE_ROOT = "shop_lake"


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as a listing record with dataset, minute and row index."""
    prepare(spark)
    return E.csv_records(export_rows(spark, data_dir))


def project_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name column of every distinct export line, exactly as stored."""
    prepare(spark)
    return E.distinct_lines(export_rows(spark, data_dir)).select("file_path", "line_no", "name")


def file_stem_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's name and stem (its dataset name in the lake)."""
    prepare(spark)
    files = export_rows(spark, data_dir).select("file_path").distinct()
    return files.select("file_path", file_name("file_path").alias("file_name"),
                        file_stem(file_name("file_path")).alias("stem"))


def snapshot_path(spark: SparkSession, data_dir: str, root: str = DEFAULT_LAKE_ROOT) -> DataFrame:
    """Time parts, display string and bare lake path of each file's clock reading."""
    prepare(spark)
    files = (export_rows(spark, data_dir).groupBy("file_path")
             .agg(F.max("file_modified_at").alias("ts")))
    parts = E.minute_parts("ts")
    with_parts = files.select("file_path", "ts", *parts)
    lake_path = F.concat(
        F.lit(f"/{root}/"), F.concat_ws("/", "year", "month", "day", "hour", "minute"),
        F.lit("/"), file_stem(file_name("file_path")), F.lit(".snappy.parquet"))
    return with_parts.select(
        "file_path", "year", "month", "day", "hour", "minute",
        F.date_format("ts", "yyyy.MM.dd - HH:mm:ss").alias("shown"),
        lake_path.alias("lake_path"))


def missing_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported column and missing-value token: how often it occurs."""
    prepare(spark)
    lines = E.distinct_lines(export_rows(spark, data_dir))
    cells = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"))
        for c in LISTING_TEXT])).alias("cell")).select("cell.*")
    return (cells.where(F.col("token").isin(*MISSING_TOKENS))
            .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences")))


def parse_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole won amounts of both prices of every export line, and a discount flag."""
    prepare(spark)
    lines = E.distinct_lines(export_rows(spark, data_dir))
    priced = lines.select("file_path", "line_no",
                          price_amount("original_price").alias("original_amount"),
                          price_amount("sale_price").alias("sale_amount"))
    both = F.col("original_amount").isNotNull() & F.col("sale_amount").isNotNull()
    return priced.withColumn(
        "has_discount", F.when(both, F.col("sale_amount") < F.col("original_amount")))


def land_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every export file into a fresh lake (plus a verification copy); read it back."""
    prepare(spark)
    run = new_run_dir(spark, "land-csv-exports")
    root, copy = f"{run}/lake", f"{run}/verification-copy"
    L.write_lake(E.landed_rows(export_rows(spark, data_dir)), root, copy_root=copy, new=True)
    return L.read_lake(spark, root)


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the lake holds after landing (computed, not written)."""
    return E.landed_rows(export_rows(spark, data_dir))


def read_parquet_table(spark: SparkSession, data_dir: str, dataset: str | None = None,
                       day: str | None = None) -> DataFrame:
    """Land the exports into a fresh lake, then scan it with its declared schema.

    ``dataset`` and ``day`` ('YYYY-MM-DD', UTC) restrict the scan by
    partition pruning; without them the result is the whole lake.
    """
    prepare(spark)
    run = new_run_dir(spark, "lake-scan")
    root = f"{run}/lake"
    L.write_lake(E.landed_rows(export_rows(spark, data_dir)), root, new=True)
    return L.read_lake(spark, root, dataset=dataset, day=day)


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports, then compact the lake's many small files by dataset and month."""
    prepare(spark)
    run = new_run_dir(spark, "compact-lake")
    L.write_lake(E.landed_rows(export_rows(spark, data_dir)), f"{run}/lake", new=True)
    lake_upkeep.compact_lake(spark, f"{run}/lake", f"{run}/compact")
    return lake_upkeep.read_compact_lake(spark, f"{run}/compact")


def thin_old_snapshots(spark: SparkSession, data_dir: str, keep_from: str = DEFAULT_KEEP_FROM) -> DataFrame:
    """Land the exports, then archive all but each day's last snapshot of days before ``keep_from``."""
    prepare(spark)
    run = new_run_dir(spark, "thin-lake")
    L.write_lake(E.landed_rows(export_rows(spark, data_dir)), f"{run}/lake", new=True)
    lake_upkeep.archive_old_snapshots(spark, f"{run}/lake", f"{run}/archive", keep_from)
    return lake_upkeep.read_thinned_lake(spark, f"{run}/lake", f"{run}/archive")


def lake_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake partition: rows and null counts of the listing columns."""
    prepare(spark)
    rows = landed(spark, data_dir)

    def nulls(c):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}")

    return rows.groupBy("dataset", *E.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), *[nulls(c) for c in LISTING_TEXT])


def lake_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each dataset's latest landed snapshot at or before ``as_of`` (UTC)."""
    prepare(spark)
    lines = E.landed_lines(export_rows(spark, data_dir))
    limit = F.to_timestamp(F.lit(as_of))
    chosen = (lines.where(F.col("export_minute") <= limit)
              .groupBy("dataset").agg(F.max("export_minute").alias("export_minute")))
    picked = lines.join(chosen, ["dataset", "export_minute"], "left_semi")
    return picked.select("dataset", "export_minute", "line_no", *E.landed_values())


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: dataset, crawler, minute, lines, redeliveries and lateness."""
    prepare(spark)
    per_line = (export_rows(spark, data_dir).groupBy("file_path", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max("file_modified_at").alias("file_modified_at")))
    per_file = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.max("copies").alias("deliveries"),
        F.max("file_modified_at").alias("file_modified_at"))
    minute = E.folder_minute("file_path")
    delay = F.floor((F.unix_micros("file_modified_at") - F.unix_micros(minute)) / 1_000_000)
    return per_file.select(
        "file_path", file_stem(file_name("file_path")).alias("dataset"),
        E.crawler_of("file_path").alias("crawler"), minute.alias("export_minute"),
        "lines", "deliveries", delay.cast("long").alias("delay_seconds"),
        (delay > LATE_SECONDS).alias("late"))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file and column: the type a per-file CSV inference would pick."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    cells = records.select("file_path", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in LISTING_TEXT])).alias("cell")).select("file_path", "cell.*")
    stats = cells.groupBy("file_path", "column_name").agg(
        F.count("value").alias("non_null"), F.max(value_kind("value")).alias("kind"))
    kind = F.coalesce(F.element_at(F.array(*map(F.lit, VALUE_KINDS)), F.col("kind") + 1), F.lit("null"))
    return stats.select("file_path", "column_name", kind.alias("inferred_type"), "non_null")


def validate_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: export lines breaking the listing format, with the rules broken.

    They are written as a table of the run's folder and read back.
    """
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))

    def unreadable(c):
        return F.col(c).isNotNull() & price_amount(c).isNull()

    rules = [
        ("index_mismatch", ~F.col("row_index").eqNullSafe(F.col("line_no") - 1)),
        ("name_missing", F.col("name").isNull()),
        ("price_unreadable", unreadable("original_price") | unreadable("sale_price")),
        ("rank_not_number", ~F.coalesce(F.col("rank").rlike(r"\A[0-9]{1,9}\z"), F.lit(False))),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    quarantine = f"{new_run_dir(spark, 'export-lines')}/quarantine"
    (records.select("file_path", "line_no", failed.alias("failed"))
     .where(F.size("failed") > 0).write.parquet(quarantine))
    return spark.read.parquet(quarantine)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that differ between files of one dataset and minute (vs the first path)."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    files = records.select("dataset", "export_minute", "file_path").distinct()
    refs = (files.groupBy("dataset", "export_minute")
            .agg(F.min("file_path").alias("ref_path"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2).drop("n"))
    others = (files.join(refs, ["dataset", "export_minute"])
              .where(F.col("file_path") != F.col("ref_path")))
    counts = records.groupBy("file_path", *LISTING_TEXT).agg(F.count(F.lit(1)).alias("n"))
    mine = others.join(counts, "file_path").select(
        "dataset", "export_minute", "file_path", *LISTING_TEXT, F.col("n").alias("n_file"))
    theirs = others.join(counts.withColumnRenamed("file_path", "ref_path"), "ref_path").select(
        *[F.col(k).alias(f"t_{k}") for k in ("dataset", "export_minute", "file_path",
                                              *LISTING_TEXT)],
        F.col("n").alias("n_ref"))
    keys = ["dataset", "export_minute", "file_path", *LISTING_TEXT]
    cond = [F.col(k).eqNullSafe(F.col(f"t_{k}")) for k in keys]
    j = mine.join(theirs, cond, "full_outer").select(
        *[F.coalesce(F.col(k), F.col(f"t_{k}")).alias(k) for k in keys],
        F.coalesce("n_file", F.lit(0)).alias("n_file"), F.coalesce("n_ref", F.lit(0)).alias("n_ref"))
    diff = j.where(F.col("n_file") != F.col("n_ref"))
    return diff.select(
        "dataset", "export_minute", "file_path",
        F.when(F.col("n_ref") > F.col("n_file"), F.lit("reference_only"))
        .otherwise(F.lit("file_only")).alias("side"),
        *LISTING_TEXT, F.abs(F.col("n_ref") - F.col("n_file")).alias("copies"))


def parquet_footer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exports into a fresh lake, then audit every written file's footer."""
    prepare(spark)
    run = new_run_dir(spark, "footer-audit")
    root = f"{run}/lake"
    L.write_lake(E.landed_rows(export_rows(spark, data_dir)), root, new=True)
    return L.footer_audit(spark, root)


def verify_landed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, read the lake back, and report rows differing from the defined landing.

    The footer audit of the written files is kept as a side table in the run
    folder.  A correct landing returns no rows.
    """
    prepare(spark)
    run = new_run_dir(spark, "verify-landing")
    root = f"{run}/lake"
    expected = E.landed_rows(export_rows(spark, data_dir))
    L.write_lake(expected, root, copy_root=f"{run}/verification-copy", new=True)
    L.footer_audit(spark, root).write.mode("overwrite").parquet(f"{run}/footer-audit")
    return differing_rows(L.read_lake(spark, root), expected, L.LAKE_PARTITIONS, E.LAKE_COLUMNS,
                          "lake_only", "source_only")


def minute_lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each file under the minute of its write time; the last landed file wins."""
    prepare(spark)
    rows = export_rows(spark, data_dir)
    lines = E.run_minute_lines(rows)
    run = new_run_dir(spark, "minute-landing")
    root = f"{run}/lake"
    L.write_lake(E.lake_rows(lines, minute_col="run_minute"), root, new=True)
    return L.read_lake(spark, root)


def stratified_listing_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of export lines, independent of layout.

    Each line is kept when a hash of (seed, file_path, line_no) falls below
    ``fraction``, so the same seed gives the same sample on any cluster and
    partitioning, and every dataset is sampled at the same rate.
    """
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir))
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), "file_path", "line_no"), F.lit(scale)) / float(scale)
    return records.where(u < fraction)


# Reference SQL (DuckDB, tables registered as views under their names).

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_STEM_RE = r"^(\.*[^.].*)\.[^.]*$"

EXPORT_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM export_rows),
f AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name FROM d)
SELECT *,
       CASE WHEN regexp_matches(file_name, '{_STEM_RE}')
            THEN regexp_extract(file_name, '{_STEM_RE}', 1) ELSE file_name END AS dataset,
       strptime(regexp_extract(file_path, '([0-9]{{8}}-[0-9]{{4}})/[^/]*$', 1), '%Y%m%d-%H%M')
         AS export_minute
FROM f
"""

READ_CSV_EXPORTS_SQL = f"""
SELECT file_path, dataset, export_minute, line_no, TRY_CAST(index_text AS BIGINT) AS row_index,
       CASE WHEN rank IN ({_TOKENS_SQL}) THEN NULL ELSE rank END AS rank,
       CASE WHEN name IN ({_TOKENS_SQL}) THEN NULL ELSE name END AS name,
       CASE WHEN original_price IN ({_TOKENS_SQL}) THEN NULL ELSE original_price END AS original_price,
       CASE WHEN sale_price IN ({_TOKENS_SQL}) THEN NULL ELSE sale_price END AS sale_price
FROM ({EXPORT_LINES_SQL})
"""

PROJECT_NAMES_SQL = "SELECT DISTINCT file_path, line_no, name FROM export_rows"

FILE_STEM_SQL = f"""
SELECT DISTINCT file_path, file_name, dataset AS stem FROM ({EXPORT_LINES_SQL})
"""

SNAPSHOT_PATH_SQL = f"""
WITH f AS (SELECT file_path, any_value(dataset) AS stem,
                  timezone('UTC', max(file_modified_at)) AS ts
           FROM ({EXPORT_LINES_SQL}) GROUP BY file_path)
SELECT file_path, strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       strftime(ts, '%d') AS day, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute,
       strftime(ts, '%Y.%m.%d - %H:%M:%S') AS shown,
       '/{DEFAULT_LAKE_ROOT}/' || strftime(ts, '%Y/%m/%d/%H/%M') || '/' || stem || '.snappy.parquet'
         AS lake_path
FROM f
"""

MISSING_TOKEN_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT file_path, line_no, rank, name, original_price, sale_price
           FROM export_rows),
c AS (SELECT 'rank' AS column_name, rank AS token FROM d
      UNION ALL SELECT 'name', name FROM d
      UNION ALL SELECT 'original_price', original_price FROM d
      UNION ALL SELECT 'sale_price', sale_price FROM d)
SELECT column_name, token, count(*) AS occurrences FROM c
WHERE token IN ({_TOKENS_SQL}) GROUP BY ALL
"""


def _amount_sql(col: str) -> str:
    text = f"replace(regexp_replace(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), '원$', ''), ',', '')"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN CAST({text} AS BIGINT) END"


PARSE_PRICE_TEXT_SQL = f"""
WITH d AS (SELECT DISTINCT file_path, line_no, original_price, sale_price FROM export_rows),
a AS (SELECT file_path, line_no, {_amount_sql('original_price')} AS original_amount,
             {_amount_sql('sale_price')} AS sale_amount FROM d)
SELECT *, CASE WHEN original_amount IS NOT NULL AND sale_amount IS NOT NULL
               THEN sale_amount < original_amount END AS has_discount
FROM a
"""

LANDED_LINES_SQL = f"""
WITH l AS ({EXPORT_LINES_SQL}),
files AS (SELECT file_path, any_value(dataset) AS dataset, any_value(export_minute) AS export_minute,
                 max(file_modified_at) AS modified FROM l GROUP BY file_path),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, export_minute
                                        ORDER BY modified DESC, file_path DESC) AS rn FROM files)
SELECT l.* FROM l JOIN ranked r ON l.file_path = r.file_path AND r.rn = 1
"""

_LANDED_VALUES_SQL = f"""
       TRY_CAST(index_text AS BIGINT) AS row_index,
       CASE WHEN regexp_full_match(rank, '[0-9]{{1,18}}') THEN CAST(rank AS BIGINT) END AS rank,
       CASE WHEN name IN ({_TOKENS_SQL}) THEN NULL ELSE name END AS name,
       CASE WHEN original_price IN ({_TOKENS_SQL}) THEN NULL ELSE original_price END AS original_price,
       CASE WHEN sale_price IN ({_TOKENS_SQL}) THEN NULL ELSE sale_price END AS sale_price"""

LAND_CSV_EXPORTS_SQL = f"""
SELECT dataset, strftime(export_minute, '%Y') AS year, strftime(export_minute, '%m') AS month,
       strftime(export_minute, '%d') AS day, strftime(export_minute, '%H') AS hour,
       strftime(export_minute, '%M') AS minute, line_no, {_LANDED_VALUES_SQL}
FROM ({LANDED_LINES_SQL})
"""

READ_PARQUET_TABLE_SQL = LAND_CSV_EXPORTS_SQL

THIN_OLD_SNAPSHOTS_SQL = f"""
SELECT *, year || '-' || month || '-' || day < '{DEFAULT_KEEP_FROM}'
          AND hour || minute < max(hour || minute) OVER (PARTITION BY dataset, year, month, day) AS archived
FROM ({LAND_CSV_EXPORTS_SQL})
"""

LAKE_PARTITION_INVENTORY_SQL = f"""
SELECT dataset, year, month, day, hour, minute, count(*) AS rows,
       count(*) - count(rank) AS null_rank, count(*) - count(name) AS null_name,
       count(*) - count(original_price) AS null_original_price,
       count(*) - count(sale_price) AS null_sale_price
FROM ({LAND_CSV_EXPORTS_SQL}) GROUP BY ALL
"""

LAKE_AS_OF_SQL = f"""
WITH l AS ({LANDED_LINES_SQL}),
c AS (SELECT dataset, max(export_minute) AS m FROM l
      WHERE export_minute <= TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY dataset)
SELECT l.dataset, l.export_minute, l.line_no, {_LANDED_VALUES_SQL}
FROM l JOIN c ON l.dataset = c.dataset AND l.export_minute = c.m
"""

EXPORT_FILE_INVENTORY_SQL = f"""
WITH per_line AS (SELECT file_path, line_no, count(*) AS copies,
                         max(file_modified_at) AS modified FROM export_rows GROUP BY ALL),
per_file AS (SELECT file_path, count(*) AS lines, max(copies) AS deliveries,
                    max(modified) AS modified FROM per_line GROUP BY file_path),
names AS (SELECT DISTINCT file_path, dataset, export_minute FROM ({EXPORT_LINES_SQL}))
SELECT p.file_path, n.dataset, split_part(p.file_path, '/', 2) AS crawler, n.export_minute,
       p.lines, p.deliveries,
       CAST(floor((epoch_us(p.modified) - epoch_us(n.export_minute)) / 1000000) AS BIGINT)
         AS delay_seconds,
       floor((epoch_us(p.modified) - epoch_us(n.export_minute)) / 1000000) > {LATE_SECONDS}
         AS late
FROM per_file p JOIN names n USING (file_path)
"""

INFER_CSV_COLUMN_TYPES_SQL = f"""
WITH r AS ({READ_CSV_EXPORTS_SQL}),
c AS (SELECT file_path, 'rank' AS column_name, rank AS v FROM r
      UNION ALL SELECT file_path, 'name', name FROM r
      UNION ALL SELECT file_path, 'original_price', original_price FROM r
      UNION ALL SELECT file_path, 'sale_price', sale_price FROM r),
s AS (SELECT file_path, column_name, count(v) AS non_null,
             bool_and(regexp_full_match(v, '-?[0-9]{{1,18}}')) AS all_int,
             bool_and(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
               AS all_dec
      FROM c GROUP BY ALL)
SELECT file_path, column_name,
       CASE WHEN non_null = 0 THEN 'null' WHEN all_int THEN 'bigint'
            WHEN all_dec THEN 'double' ELSE 'string' END AS inferred_type,
       non_null
FROM s
"""

VALIDATE_EXPORT_LINES_SQL = f"""
WITH r AS ({READ_CSV_EXPORTS_SQL}),
f AS (SELECT file_path, line_no, list_sort(list_filter([
        CASE WHEN row_index IS DISTINCT FROM line_no - 1 THEN 'index_mismatch' END,
        CASE WHEN name IS NULL THEN 'name_missing' END,
        CASE WHEN (original_price IS NOT NULL AND ({_amount_sql('original_price')}) IS NULL)
               OR (sale_price IS NOT NULL AND ({_amount_sql('sale_price')}) IS NULL)
             THEN 'price_unreadable' END,
        CASE WHEN rank IS NULL OR NOT regexp_full_match(rank, '[0-9]{{1,9}}')
             THEN 'rank_not_number' END], lambda x: x IS NOT NULL)) AS failed
      FROM r)
SELECT * FROM f WHERE len(failed) > 0
"""

RECONCILE_TABLES_SQL = f"""
WITH r AS ({READ_CSV_EXPORTS_SQL}),
files AS (SELECT DISTINCT dataset, export_minute, file_path FROM r),
refs AS (SELECT dataset, export_minute, min(file_path) AS ref_path FROM files
         GROUP BY ALL HAVING count(*) >= 2),
others AS (SELECT f.*, refs.ref_path FROM files f JOIN refs USING (dataset, export_minute)
           WHERE f.file_path <> refs.ref_path),
counts AS (SELECT file_path, rank, name, original_price, sale_price, count(*) AS n
           FROM r GROUP BY ALL),
mine AS (SELECT o.dataset, o.export_minute, o.file_path, c.rank, c.name, c.original_price,
                c.sale_price, c.n FROM others o JOIN counts c ON c.file_path = o.file_path),
theirs AS (SELECT o.dataset, o.export_minute, o.file_path, c.rank, c.name, c.original_price,
                  c.sale_price, c.n FROM others o JOIN counts c ON c.file_path = o.ref_path),
j AS (SELECT coalesce(m.dataset, t.dataset) AS dataset,
             coalesce(m.export_minute, t.export_minute) AS export_minute,
             coalesce(m.file_path, t.file_path) AS file_path,
             coalesce(m.rank, t.rank) AS rank, coalesce(m.name, t.name) AS name,
             coalesce(m.original_price, t.original_price) AS original_price,
             coalesce(m.sale_price, t.sale_price) AS sale_price,
             coalesce(m.n, 0) AS n_file, coalesce(t.n, 0) AS n_ref
      FROM mine m FULL OUTER JOIN theirs t
        ON m.file_path = t.file_path AND m.rank IS NOT DISTINCT FROM t.rank
       AND m.name IS NOT DISTINCT FROM t.name
       AND m.original_price IS NOT DISTINCT FROM t.original_price
       AND m.sale_price IS NOT DISTINCT FROM t.sale_price)
SELECT dataset, export_minute, file_path,
       CASE WHEN n_ref > n_file THEN 'reference_only' ELSE 'file_only' END AS side,
       rank, name, original_price, sale_price, abs(n_ref - n_file) AS copies
FROM j WHERE n_ref <> n_file
"""

VERIFY_LANDED_SNAPSHOT_SQL = f"""
SELECT 'lake_only' AS side, *, CAST(0 AS BIGINT) AS copies
FROM ({LAND_CSV_EXPORTS_SQL}) WHERE false
"""

MINUTE_LAKE_LANDING_SQL = f"""
WITH l AS ({EXPORT_LINES_SQL}),
files AS (SELECT file_path, any_value(dataset) AS dataset, max(file_modified_at) AS modified
          FROM l GROUP BY file_path),
ranked AS (SELECT *, date_trunc('minute', timezone('UTC', modified)) AS run_minute,
                  row_number() OVER (PARTITION BY dataset, date_trunc('minute', timezone('UTC', modified))
                                     ORDER BY modified DESC, file_path DESC) AS rn FROM files),
w AS (SELECT l.*, r.run_minute FROM l JOIN ranked r ON l.file_path = r.file_path AND r.rn = 1)
SELECT dataset, strftime(run_minute, '%Y') AS year, strftime(run_minute, '%m') AS month,
       strftime(run_minute, '%d') AS day, strftime(run_minute, '%H') AS hour,
       strftime(run_minute, '%M') AS minute, line_no, {_LANDED_VALUES_SQL}
FROM w
"""


def land_csv_dir(spark: SparkSession, source: str, root: str, run_ts: str,
                 copy_root: str | None = None) -> DataFrame:
    """Land every CSV file directly in ``source`` under the run's minute; list the cells landed.

    Each file's stem is its dataset, with exactly the file's own columns and inferred types.
    ``run_ts`` ('YYYY-MM-DD HH:MM[:SS]', UTC) gives the minute partition.  Only the
    dataset-minutes written are replaced; an empty folder changes nothing.  Returns what the
    lake then holds, one row per record and column (see ``typed_lake.record_cells``).
    """
    prepare(spark)
    cells = None
    for group in typed_lake.land_csv_folder(spark, source, root, run_ts, copy_root):
        found = typed_lake.record_cells(
            typed_lake.landed_records(spark, root, run_ts, group), group)
        cells = found if cells is None else cells.unionByName(found)
    return cells if cells is not None else spark.createDataFrame(
        [], "dataset string, record_id long, ordinal int, column_name string, column_type string, "
            "whole_value long, double_value double, text_value string")


def land_and_verify(spark: SparkSession, source: str, root: str, run_ts: str,
                    audit_path: str | None = None, copy_root: str | None = None) -> DataFrame:
    """Land a CSV folder, read the written datasets back, report those that differ in any column.

    ``copy_root`` gets a verification copy, which is compared too.  With ``audit_path`` the
    footer audit of every file under the lake root (rows, columns, row groups, codec, writer)
    is written there as a side table.
    """
    prepare(spark)
    groups = typed_lake.land_csv_folder(spark, source, root, run_ts, copy_root)
    if audit_path is not None:
        L.footer_audit(spark, root).write.mode("overwrite").parquet(audit_path)
    found = typed_lake.landing_differences(spark, groups, root, run_ts)
    if copy_root is not None:
        found = found.unionByName(typed_lake.landing_differences(spark, groups, copy_root, run_ts))
    return found
