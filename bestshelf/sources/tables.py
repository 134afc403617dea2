"""Readers for the raw input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; callers select columns so the scan is pruned."""
    return spark.read.parquet(table_path(data_dir, name))


def shop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_pages")


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_rows")


def crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_requests")


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_tree")


def food_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_keywords")


def food_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_labels")
