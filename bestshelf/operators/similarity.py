"""Near-duplicate names by character 3-gram Jaccard, with MinHash banding.

Each distinct name becomes its set of character 3-grams (a name shorter than
three characters is the one-element set of itself).  Candidate pairs come
from MinHash signatures cut into bands: two names become candidates when all
minhashes of at least one band agree.  With ``rows_per_band`` r and ``bands``
b a pair of similarity s is found with probability 1 - (1 - s^r)^b; the
defaults (r=8, b=30) find pairs at s = 0.8 with probability above 0.99 while
pairs below 0.5 rarely become candidates.  Every candidate's exact Jaccard is
computed from the gram sets, so returned pairs carry exact values.

Signatures are computed with numpy in one ``mapInArrow`` pass over the
distinct names (see ``minhash_bands``); candidates come from an equi-join
on (band, band key), and the exact Jaccard is computed with Spark's array
functions on the candidate pairs only.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestshelf.operators import minhash_bands

cloudpickle.register_pickle_by_value(sys.modules[minhash_bands.__name__])


def gram_set(name, n: int = 3) -> F.Column:
    """Distinct character n-grams of a name; short names give [name]."""
    name = F.col(name) if isinstance(name, str) else name
    grams = F.transform(F.sequence(F.lit(1), F.length(name) - n + 1),
                        lambda i: F.substring(name, i, n))
    return F.when(F.length(name) < n, F.array(name)).otherwise(F.array_distinct(grams))


def jaccard(a, b) -> F.Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(names: DataFrame, name_col: str = "name", threshold: float = 0.8,
                         rows_per_band: int = 8, bands: int = 30, seed: int = 11) -> DataFrame:
    """Pairs (name_a < name_b) of distinct names with gram Jaccard >= threshold."""
    distinct = (names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull())
                .distinct())
    banded = distinct.mapInArrow(minhash_bands.make_band_keys(rows_per_band, bands, seed),
                                 minhash_bands.BAND_SCHEMA)
    left = banded.select(F.col("name").alias("name_a"), "band", "key")
    right = banded.select(F.col("name").alias("name_b"), "band", "key")
    candidates = (left.join(right, ["band", "key"])
                  .where(F.col("name_a") < F.col("name_b"))
                  .select("name_a", "name_b").distinct())
    grams = distinct.withColumn("grams", gram_set("name"))
    grams_a = grams.select(F.col("name").alias("name_a"), F.col("grams").alias("ga"))
    grams_b = grams.select(F.col("name").alias("name_b"), F.col("grams").alias("gb"))
    scored = (candidates.join(grams_a, "name_a").join(grams_b, "name_b")
              .select("name_a", "name_b", jaccard("ga", "gb").alias("jaccard")))
    return scored.where(F.col("jaccard") >= threshold)
