"""Analytics over the landed lake: history, movement, prices, sketches.

All jobs read the rows the lake holds after landing (``land_csv_exports``),
computed from ``export_rows``.  A snapshot is one (dataset, minute) lake
partition.  Per-snapshot ranks are aggregated once (map-side combined) and
consecutive snapshots are paired with a window over the small snapshot
table, never over the rows.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.functions import unicode_forms
from bestshelf.functions.keywords import label_by_keywords
from bestshelf.functions.text import price_amount
from bestshelf.operators import exports as E
from bestshelf.operators.ordering import order_keys, position_within, previous_within
from bestshelf.operators.similarity import near_duplicate_pairs
from bestshelf.session import prepare, work_dir
from bestshelf.sources.tables import export_rows, food_keywords

cloudpickle.register_pickle_by_value(sys.modules[unicode_forms.__name__])

OVERALL_DATASET = "shop_all"


def landed_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with their snapshot minute: dataset, export_minute, line_no and values."""
    lines = E.landed_lines(export_rows(spark, data_dir))
    return lines.select("dataset", "export_minute", "line_no", *E.landed_values())


def _per_name(rows: DataFrame) -> DataFrame:
    """One aggregate per (snapshot, name): the smallest non-null rank.

    Snapshots, current ranks and previous ranks are all derived from it.
    It is checkpointed (written once to the shared checkpoint folder), so
    the export lines are scanned and the winners chosen once per job, not
    once per branch; it is far smaller than the lines it summarises.
    """
    work_dir(rows.sparkSession)
    return (rows.groupBy("dataset", "export_minute", "name").agg(F.min("rank").alias("rank"))
            .checkpoint(eager=True))


def _snapshots(per_name: DataFrame) -> DataFrame:
    """Every snapshot with its predecessor (the dataset's previous minute).

    The predecessor is found on range-partitioned slices, so a dataset with
    a very long history is spread over many tasks.
    """
    snaps = per_name.select("dataset", "export_minute").distinct()
    return previous_within(snaps, ["dataset"], "export_minute", "prev_minute")


def _name_ranks(per_name: DataFrame) -> DataFrame:
    """A name's rank in a snapshot: its smallest rank there (name and rank non-null)."""
    return per_name.where(F.col("name").isNotNull() & F.col("rank").isNotNull())


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank change of each name between consecutive snapshots of a dataset."""
    prepare(spark)
    per_name = _per_name(landed_snapshot_rows(spark, data_dir))
    snaps = _snapshots(per_name).where(F.col("prev_minute").isNotNull())
    ranks = _name_ranks(per_name)
    current = ranks.join(snaps, ["dataset", "export_minute"])
    previous = ranks.select("dataset", F.col("export_minute").alias("prev_minute"), "name",
                            F.col("rank").alias("prev_rank"))
    moved = current.join(previous, ["dataset", "prev_minute", "name"])
    return moved.select("dataset", "export_minute", "prev_minute", "name", "prev_rank", "rank",
                        (F.col("prev_rank") - F.col("rank")).alias("rank_change"))


def new_and_dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names entering or leaving a dataset's listing between consecutive snapshots."""
    prepare(spark)
    per_name = _per_name(landed_snapshot_rows(spark, data_dir))
    snaps = _snapshots(per_name).where(F.col("prev_minute").isNotNull())
    ranks = _name_ranks(per_name)
    current = ranks.join(snaps, ["dataset", "export_minute"])
    prev_names = ranks.select("dataset", F.col("export_minute").alias("prev_minute"), "name")
    entered = (current.join(prev_names, ["dataset", "prev_minute", "name"], "left_anti")
               .select("dataset", "export_minute", "name", F.lit("entered").alias("change"),
                       "rank"))
    prior = ranks.select("dataset", F.col("export_minute").alias("prev_minute"), "name", "rank")
    prior = prior.join(snaps, ["dataset", "prev_minute"])
    now_names = ranks.select("dataset", "export_minute", "name")
    dropped = (prior.join(now_names, ["dataset", "export_minute", "name"], "left_anti")
               .select("dataset", "export_minute", "name", F.lit("dropped").alias("change"),
                       "rank"))
    return entered.unionByName(dropped)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and UTC day: sale price range, closing price and snapshots."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    priced = (rows.withColumn("amount", price_amount("sale_price"))
              .where(F.col("name").isNotNull() & F.col("amount").isNotNull())
              .withColumn("day", F.to_date("export_minute")))
    # The closing price: the latest minute with a priced row that day, and
    # the smallest amount in it -- one max over (minute, -amount).
    closing = F.max(F.struct("export_minute", (-F.col("amount")).alias("neg")))
    return priced.groupBy("name", "day").agg(
        F.min("amount").alias("min_sale"), F.max("amount").alias("max_sale"),
        (-closing["neg"]).alias("last_sale"),
        F.countDistinct("dataset", "export_minute").alias("snapshots"))


CHECKED_DAYS = 30


def check_discounts(spark: SparkSession, data_dir: str, days: int = CHECKED_DAYS) -> DataFrame:
    """Advertised discounts beside what the product really cost in the ``days`` before.

    One row per name and day with an advertised discount: the smallest sale amount, the
    largest discount claimed, the lowest sale price of the days before, and the discount
    against that price, negative when the product was cheaper then.
    """
    prepare(spark)
    work_dir(spark)
    rows = landed_snapshot_rows(spark, data_dir).where("name IS NOT NULL").select(
        "name", F.to_date("export_minute").alias("day"), price_amount("original_price").alias("original"),
        price_amount("sale_price").alias("sale"))
    advertised = F.col("sale") < F.col("original")
    claimed = 100 * (F.col("original") - F.col("sale")) / F.col("original")
    daily = rows.groupBy("name", "day").agg(
        F.min("sale").alias("min_sale"), F.min(F.when(advertised, F.col("sale"))).alias("sale_amount"),
        F.max(F.when(advertised, claimed)).alias("claimed_pct")).where("min_sale IS NOT NULL").checkpoint()
    # A name has one row a day at most, so the days before are a bounded frame of its window.
    before = Window.partitionBy("name").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    found = daily.withColumn("prior_sale", F.min("min_sale").over(before)).where("sale_amount IS NOT NULL")
    real = 100 * (F.col("prior_sale") - F.col("sale_amount")) / F.nullif("prior_sale", F.lit(0))
    return found.select("name", "day", "sale_amount", "claimed_pct", "prior_sale", real.alias("real_pct"))


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and day: rows, priced rows, discounted rows and mean discount."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    o, s = price_amount("original_price"), price_amount("sale_price")
    priced = o.isNotNull() & s.isNotNull()
    discounted = priced & (s < o) & (o > 0)
    pct = F.when(discounted, 100.0 * (o - s) / o)
    return rows.groupBy("dataset", F.to_date("export_minute").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(priced, 1).otherwise(0)).cast("long").alias("priced_rows"),
        F.sum(F.when(discounted, 1).otherwise(0)).cast("long").alias("discounted_rows"),
        F.avg(pct).alias("avg_discount_pct"))


def cross_category_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names listed in two or more datasets, with their best overall-list rank."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir).where(F.col("name").isNotNull())
    per_name = rows.groupBy("name").agg(
        F.array_sort(F.collect_set("dataset")).alias("datasets"),
        F.min(F.when(F.col("dataset") == OVERALL_DATASET, F.col("rank")))
        .alias("best_overall_rank"))
    return (per_name.withColumn("dataset_count", F.size("datasets").cast("int"))
            .where(F.col("dataset_count") >= 2)
            .select("name", "datasets", "dataset_count", "best_overall_rank"))


def top10_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each name sat in its dataset's top ten across snapshots."""
    prepare(spark)
    per_name = _per_name(landed_snapshot_rows(spark, data_dir))
    per_dataset = (per_name.select("dataset", "export_minute").distinct()
                   .groupBy("dataset").agg(F.count(F.lit(1)).alias("snapshots")))
    top = _name_ranks(per_name).where(F.col("rank") <= 10)
    dwell = top.groupBy("dataset", "name").agg(
        F.count(F.lit(1)).alias("top10_snapshots"),
        F.min("export_minute").alias("first_top10"), F.max("export_minute").alias("last_top10"))
    return dwell.join(per_dataset, "dataset").select(
        "dataset", "name", "top10_snapshots", "snapshots",
        (F.col("top10_snapshots") / F.col("snapshots")).alias("share"),
        "first_top10", "last_top10")


def food_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and UTC day: landed rows, rows labelled food, and the share."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    labelled = label_by_keywords(rows, "name", food_keywords(spark, data_dir))
    return (labelled.groupBy("dataset", F.to_date("export_minute").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("food_rows"))
            .withColumn("share", F.col("food_rows") / F.col("rows")))


DROP_SHARE = 0.2


def price_drop_alerts(spark: SparkSession, data_dir: str,
                      drop_share: float = DROP_SHARE) -> DataFrame:
    """Products whose sale price fell by at least ``drop_share`` between consecutive snapshots.

    A name's price in a snapshot is its smallest sale amount there (rows with
    a name and a readable amount).  For each snapshot with a predecessor,
    one row per name priced in both whose price fell by at least the share:
    dataset, export_minute, prev_minute, name, prev_sale, sale, drop_pct.
    """
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    work_dir(spark)
    prices = (rows.withColumn("amount", price_amount("sale_price"))
              .groupBy("dataset", "export_minute", "name")
              .agg(F.min("amount").alias("sale")).checkpoint(eager=True))
    snaps = _snapshots(prices).where(F.col("prev_minute").isNotNull())
    priced = prices.where(F.col("name").isNotNull() & F.col("sale").isNotNull())
    current = priced.join(snaps, ["dataset", "export_minute"])
    previous = priced.select("dataset", F.col("export_minute").alias("prev_minute"), "name",
                             F.col("sale").alias("prev_sale"))
    both = current.join(previous, ["dataset", "prev_minute", "name"])
    fell = both.where((F.col("prev_sale") > 0)
                      & (F.col("sale") <= F.col("prev_sale") * (1 - drop_share)))
    return fell.select("dataset", "export_minute", "prev_minute", "name", "prev_sale", "sale",
                       (100.0 * (F.col("prev_sale") - F.col("sale")) / F.col("prev_sale"))
                       .alias("drop_pct"))


def listing_churn_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and UTC day: how much of the day's closing listing is new.

    A day's closing snapshot is its latest landed minute; its names are the
    distinct non-null names there.  The previous closing snapshot is that of
    the dataset's latest earlier day with snapshots.  Columns: dataset, day,
    names, new_names (not in the previous closing snapshot; all names on a
    dataset's first day), churn = new_names / names (null when no names).
    """
    prepare(spark)
    per_name = _per_name(landed_snapshot_rows(spark, data_dir))
    snaps = per_name.select("dataset", "export_minute").distinct().withColumn(
        "day", F.to_date("export_minute"))
    closing = snaps.groupBy("dataset", "day").agg(F.max("export_minute").alias("export_minute"))
    closing = previous_within(closing, ["dataset"], "day", "prev_day")
    prev_close = closing.select("dataset", F.col("day").alias("prev_day"),
                                F.col("export_minute").alias("prev_minute"))
    closing = closing.join(prev_close, ["dataset", "prev_day"], "left")
    names = per_name.where(F.col("name").isNotNull()).select("dataset", "export_minute", "name")
    today = names.join(closing.select("dataset", "export_minute", "day", "prev_minute"),
                       ["dataset", "export_minute"])
    before = names.select("dataset", F.col("export_minute").alias("prev_minute"), "name",
                          F.lit(True).alias("seen"))
    marked = today.join(before, ["dataset", "prev_minute", "name"], "left")
    counts = marked.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("names"),
        F.sum(F.when(F.col("seen").isNull(), 1).otherwise(0)).cast("long").alias("new_names"))
    return (closing.select("dataset", "day").join(counts, ["dataset", "day"], "left")
            .select("dataset", "day", F.coalesce("names", F.lit(0)).alias("names"),
                    F.coalesce("new_names", F.lit(0)).alias("new_names"),
                    F.when(F.col("names") > 0, F.col("new_names") / F.col("names"))
                    .alias("churn")))


EXACT_BELOW = 2000


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: named rows and an estimate of distinct names.

    A HyperLogLog++ sketch (1% standard error) gives the estimate; datasets
    whose estimate is below ``EXACT_BELOW`` are then counted exactly, which
    only touches those small datasets' rows.
    """
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir).where(F.col("name").isNotNull())
    sketch = rows.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("name", 0.01).alias("estimate"))
    small = sketch.where(F.col("estimate") < EXACT_BELOW).select("dataset")
    exact = (rows.join(small, "dataset", "left_semi").groupBy("dataset")
             .agg(F.countDistinct("name").alias("exact")))
    return (sketch.join(exact, "dataset", "left")
            .select("dataset", "rows",
                    F.coalesce("exact", "estimate").cast("double").alias("approx_names")))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: priced rows and approximate median and 90th-percentile sale amount."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir).withColumn("amount", price_amount("sale_price"))
    q = F.percentile_approx("amount", [0.5, 0.9], 10000)
    return (rows.where(F.col("amount").isNotNull()).groupBy("dataset")
            .agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("q"))
            .select("dataset", "priced_rows", F.col("q")[0].cast("double").alias("p50_sale"),
                    F.col("q")[1].cast("double").alias("p90_sale")))


HEAVY_SHARE = 0.0075


def frequent_names_approx(spark: SparkSession, data_dir: str,
                          dataset: str = OVERALL_DATASET) -> DataFrame:
    """Names holding a large share of the overall list's landed rows.

    Counts are exact (a map-side combined aggregate), so every reported
    count is exact; names at or above ``HEAVY_SHARE`` of the rows are
    reported, which includes every name at 1% and none under 0.5%.
    """
    prepare(spark)
    rows = (landed_snapshot_rows(spark, data_dir)
            .where((F.col("dataset") == dataset) & F.col("name").isNotNull()))
    total = rows.select(F.count(F.lit(1))).first()[0]
    counts = rows.groupBy("name").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(HEAVY_SHARE * total))


def name_normal_form_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only in Unicode form or white space, grouped by normal form."""
    prepare(spark)
    records = E.csv_records(export_rows(spark, data_dir)).where(F.col("name").isNotNull())
    names = records.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = names.withColumn("normal_form", unicode_forms.normal_form("name"))
    return (normal.groupBy("normal_form")
            .agg(F.array_sort(F.collect_list("name")).alias("variants"),
                 F.sum("n").alias("rows"))
            .where(F.size("variants") >= 2))


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of landed names with character 3-gram Jaccard at least 0.8."""
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    return near_duplicate_pairs(rows, "name", threshold=0.8)


def consensus_ranking(spark: SparkSession, data_dir: str, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """One consensus order of each dataset's products over its snapshots (Borda count).

    In every snapshot of the period a present name scores
    ``snapshot_size + 1 - rank`` points (snapshot_size = names ranked in that
    snapshot); absent names score 0.  Names are ordered by total points, then
    by more appearances, better mean rank and name.  Columns: dataset,
    consensus_rank, name, points, appearances, snapshots, mean_rank,
    best_rank.
    """
    prepare(spark)
    rows = landed_snapshot_rows(spark, data_dir)
    if start is not None:
        rows = rows.where(F.col("export_minute") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("export_minute") < F.to_timestamp(F.lit(end)))
    # Scraped ranks have gaps and may exceed the number of names, so points follow
    # the order of the names within a snapshot, which is one page of listings.
    order_within = Window.partitionBy("dataset", "export_minute").orderBy("rank")
    ranks = _name_ranks(_per_name(rows)).withColumn("place", F.rank().over(order_within))
    sizes = ranks.groupBy("dataset", "export_minute").agg(F.count(F.lit(1)).alias("size"))
    per_dataset = sizes.groupBy("dataset").agg(F.count(F.lit(1)).alias("snapshots"))
    scored = ranks.join(sizes, ["dataset", "export_minute"]).withColumn(
        "points", F.col("size") + 1 - F.col("place"))
    totals = scored.groupBy("dataset", "name").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("appearances"),
        F.avg("rank").alias("mean_rank"), F.min("rank").alias("best_rank"))
    order = order_keys(("points", "desc"), ("appearances", "desc"), "mean_rank", "name")
    return (position_within(totals.join(per_dataset, "dataset"), ["dataset"], order,
                            "consensus_rank")
            .select("dataset", "consensus_rank", "name", "points", "appearances", "snapshots",
                    "mean_rank", "best_rank"))


# Reference SQL (DuckDB, tables registered as views under their names).

def _landed_sql():
    from bestshelf.plans.exports import LANDED_LINES_SQL, _LANDED_VALUES_SQL
    return f"SELECT dataset, export_minute, line_no, {_LANDED_VALUES_SQL} FROM ({LANDED_LINES_SQL})"


def _amount_sql(col):
    from bestshelf.plans.exports import _amount_sql as amount
    return amount(col)


LANDED_SNAPSHOT_ROWS_SQL = _landed_sql()

_SNAPSHOT_CTES = f"""
r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
snaps AS (SELECT DISTINCT dataset, export_minute FROM r),
p AS (SELECT dataset, export_minute,
             lag(export_minute) OVER (PARTITION BY dataset ORDER BY export_minute) AS prev_minute
      FROM snaps),
nr AS (SELECT dataset, export_minute, name, min(rank) AS rank FROM r
       WHERE name IS NOT NULL AND rank IS NOT NULL GROUP BY ALL)"""

RANK_MOVEMENT_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT c.dataset, c.export_minute, p.prev_minute, c.name, q.rank AS prev_rank, c.rank,
       q.rank - c.rank AS rank_change
FROM nr c JOIN p USING (dataset, export_minute)
JOIN nr q ON q.dataset = c.dataset AND q.export_minute = p.prev_minute AND q.name = c.name
"""

NEW_AND_DROPPED_ITEMS_SQL = f"""
WITH {_SNAPSHOT_CTES}
SELECT c.dataset, c.export_minute, c.name, 'entered' AS change, c.rank
FROM nr c JOIN p USING (dataset, export_minute)
WHERE p.prev_minute IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM nr q WHERE q.dataset = c.dataset AND q.export_minute = p.prev_minute
                       AND q.name = c.name)
UNION ALL
SELECT p.dataset, p.export_minute, q.name, 'dropped', q.rank
FROM p JOIN nr q ON q.dataset = p.dataset AND q.export_minute = p.prev_minute
WHERE NOT EXISTS (SELECT 1 FROM nr c WHERE c.dataset = p.dataset
                  AND c.export_minute = p.export_minute AND c.name = q.name)
"""

PRICE_HISTORY_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
a AS (SELECT name, dataset, export_minute, CAST(export_minute AS DATE) AS day,
             {_amount_sql('sale_price')} AS amount FROM r),
s AS (SELECT * FROM a WHERE name IS NOT NULL AND amount IS NOT NULL),
last_minute AS (SELECT name, day, max(export_minute) AS m FROM s GROUP BY ALL),
closing AS (SELECT s.name, s.day, min(s.amount) AS last_sale
            FROM s JOIN last_minute l ON s.name = l.name AND s.day = l.day AND s.export_minute = l.m
            GROUP BY ALL)
SELECT s.name, s.day, min(amount) AS min_sale, max(amount) AS max_sale,
       any_value(c.last_sale) AS last_sale, count(DISTINCT (s.dataset, s.export_minute)) AS snapshots
FROM s JOIN closing c ON s.name = c.name AND s.day = c.day GROUP BY s.name, s.day
"""

CHECK_DISCOUNTS_SQL = f"""
WITH r AS (SELECT name, CAST(export_minute AS DATE) AS day, {_amount_sql('original_price')} AS original,
                  {_amount_sql('sale_price')} AS sale
           FROM ({LANDED_SNAPSHOT_ROWS_SQL}) WHERE name IS NOT NULL),
h AS (SELECT name, day, min(sale) AS min_sale FROM r WHERE sale IS NOT NULL GROUP BY ALL),
d AS (SELECT name, day, min(sale) AS sale_amount, max(100 * (original - sale) / original) AS claimed_pct
      FROM r WHERE sale < original GROUP BY ALL),
p AS (SELECT d.*, (SELECT min(min_sale) FROM h WHERE h.name = d.name AND h.day < d.day
                   AND h.day >= d.day - 30) AS prior_sale FROM d)
SELECT name, day, sale_amount, claimed_pct, prior_sale,
       100 * (prior_sale - sale_amount) / nullif(prior_sale, 0) AS real_pct
FROM p
"""

DISCOUNT_DEPTH_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
a AS (SELECT dataset, CAST(export_minute AS DATE) AS day, {_amount_sql('original_price')} AS o,
             {_amount_sql('sale_price')} AS s FROM r)
SELECT dataset, day, count(*) AS rows,
       count(*) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL) AS priced_rows,
       count(*) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL AND s < o AND o > 0) AS discounted_rows,
       avg(100.0 * (o - s) / o) FILTER (WHERE o IS NOT NULL AND s IS NOT NULL AND s < o AND o > 0)
         AS avg_discount_pct
FROM a GROUP BY ALL
"""

CROSS_CATEGORY_ITEMS_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL})
SELECT name, list_sort(list(DISTINCT dataset)) AS datasets,
       CAST(count(DISTINCT dataset) AS INTEGER) AS dataset_count,
       min(rank) FILTER (WHERE dataset = '{OVERALL_DATASET}') AS best_overall_rank
FROM r WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT dataset) >= 2
"""

TOP10_DWELL_SQL = f"""
WITH {_SNAPSHOT_CTES},
n AS (SELECT dataset, count(*) AS snapshots FROM snaps GROUP BY dataset),
t AS (SELECT dataset, name, count(*) AS top10_snapshots, min(export_minute) AS first_top10,
             max(export_minute) AS last_top10 FROM nr WHERE rank <= 10 GROUP BY ALL)
SELECT t.dataset, t.name, t.top10_snapshots, n.snapshots,
       t.top10_snapshots / n.snapshots AS share, t.first_top10, t.last_top10
FROM t JOIN n USING (dataset)
"""

_KEYWORD_HIT = """(name IS NOT NULL AND EXISTS (
  SELECT 1 FROM food_keywords k WHERE k.active AND contains(name, k.keyword)))"""

FOOD_SHARE_BY_DAY_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL})
SELECT dataset, CAST(export_minute AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE {_KEYWORD_HIT}) AS food_rows,
       count(*) FILTER (WHERE {_KEYWORD_HIT}) / count(*) AS share
FROM r GROUP BY ALL
"""

NAME_NORMAL_FORM_GROUPS_SQL = """
WITH d AS (SELECT DISTINCT file_path, line_no, name FROM export_rows),
r AS (SELECT name FROM d WHERE name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
      '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
      'nan', 'null')),
n AS (SELECT name, trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g')) AS normal_form FROM r)
SELECT normal_form, list_sort(list(DISTINCT name)) AS variants, count(*) AS rows
FROM n GROUP BY normal_form HAVING count(DISTINCT name) >= 2
"""

NEAR_DUPLICATE_PAIRS_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
n AS (SELECT DISTINCT name FROM r WHERE name IS NOT NULL),
g AS (SELECT name, CASE WHEN length(name) < 3 THEN [name]
                        ELSE list_distinct([substring(name, i, 3) FOR i IN range(1, length(name) - 1)])
                   END AS grams FROM n)
SELECT a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(list_concat(a.grams, b.grams)))
         AS jaccard
FROM g a JOIN g b ON a.name < b.name
WHERE len(list_intersect(a.grams, b.grams))
      >= 0.8 * len(list_distinct(list_concat(a.grams, b.grams)))
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
pr AS (SELECT dataset, export_minute, name, min({_amount_sql('sale_price')}) AS sale
       FROM r GROUP BY ALL),
snaps AS (SELECT DISTINCT dataset, export_minute FROM pr),
p AS (SELECT dataset, export_minute,
             lag(export_minute) OVER (PARTITION BY dataset ORDER BY export_minute) AS prev_minute
      FROM snaps),
q AS (SELECT * FROM pr WHERE name IS NOT NULL AND sale IS NOT NULL)
SELECT c.dataset, c.export_minute, p.prev_minute, c.name, o.sale AS prev_sale, c.sale,
       100.0 * (o.sale - c.sale) / o.sale AS drop_pct
FROM q c JOIN p USING (dataset, export_minute)
JOIN q o ON o.dataset = c.dataset AND o.export_minute = p.prev_minute AND o.name = c.name
WHERE o.sale > 0 AND c.sale <= o.sale * (1 - {DROP_SHARE})
"""

LISTING_CHURN_BY_DAY_SQL = f"""
WITH r AS ({LANDED_SNAPSHOT_ROWS_SQL}),
snaps AS (SELECT DISTINCT dataset, export_minute, CAST(export_minute AS DATE) AS day FROM r),
closing AS (SELECT dataset, day, max(export_minute) AS export_minute FROM snaps GROUP BY ALL),
c AS (SELECT *, lag(export_minute) OVER (PARTITION BY dataset ORDER BY day) AS prev_minute
      FROM closing),
n AS (SELECT DISTINCT dataset, export_minute, name FROM r WHERE name IS NOT NULL),
t AS (SELECT c.dataset, c.day, n.name,
             EXISTS (SELECT 1 FROM n p WHERE p.dataset = c.dataset
                     AND p.export_minute = c.prev_minute AND p.name = n.name) AS seen
      FROM c JOIN n ON n.dataset = c.dataset AND n.export_minute = c.export_minute),
k AS (SELECT dataset, day, count(*) AS names, count(*) FILTER (WHERE NOT seen) AS new_names
      FROM t GROUP BY ALL)
SELECT c.dataset, c.day, coalesce(k.names, 0) AS names, coalesce(k.new_names, 0) AS new_names,
       CASE WHEN k.names > 0 THEN k.new_names / k.names END AS churn
FROM c LEFT JOIN k USING (dataset, day)
"""
