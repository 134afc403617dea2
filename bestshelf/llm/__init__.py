"""Preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a
job ``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
Nothing outside this package imports it.
"""
