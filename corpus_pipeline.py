"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before kept and is written as Parquet in the
shared folder, so that a failure costs one stage at most.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.llm import exact_dedup, language_id, ngram_join, packing, secret_links
from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without any letter and write the language found for the others into ``lang``.

    If no text has a language to learn from, ``lang`` stays as it is.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language_id.fit(docs, language_id.vocabulary())
    if not model.languages:
        return docs
    return language_id.write_languages(docs, model)


def unique_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def unlike_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return ngram_join.without_near_copies(docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document and mask the secrets in its text."""
    return secret_links.mask_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, placed in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", unique_texts),
    ("near copies", unlike_texts),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed sequences."""
    root = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{root}/{number}")
        docs = spark.read.parquet(path)
    return docs
