"""Exact token counts for every context limit, from a histogram of encoded lengths.

Documents are counted by encoded length.  Sums over all longer documents then
answer, for any limit, how many documents are cut, how many tokens remain and how
many are lost, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.llm.encoding import encoded_rows, tokenizer_json
from bestshelf.session import work_dir
from bestshelf.sources.tables import read_table

#: Lengths summed in one window; the sums of whole blocks are added afterwards.
BLOCK = 4096


def token_lengths(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every row; null and empty texts have 0 tokens."""
    spec = tokenizer_json(tokenizer)

    def count(batches):
        import pyarrow as pa
        for batch in batches:
            rows = list(encoded_rows([batch], spec))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(ids) // 4 for _, ids in rows], pa.int64())],
                ["doc_id", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {kind}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    n_docs and n_tokens: documents of exactly this length and their tokens;
    docs_up_to: documents no longer than this, so ``docs_up_to / total_docs`` gives
    quantiles; docs_longer: documents that the limit cuts; tokens_kept and
    tokens_cut: tokens left and lost if every document is cut to the limit;
    total_docs and total_tokens: over all documents.  No rows for an empty table.
    """
    work_dir(lengths.sparkSession)
    counts = (lengths.groupBy(F.col("n_tokens").alias("length"))
              .agg(F.count(F.lit(1)).alias("n_docs"))
              .withColumn("n_tokens", F.col("length") * F.col("n_docs"))
              .withColumn("block", F.floor(F.col("length") / BLOCK)))
    counts = counts.checkpoint(eager=True)
    everything = Window.partitionBy()
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("n_tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("total_docs"),
                      F.sum("t").over(everything).alias("total_tokens")))
    longer = (Window.partitionBy("block").orderBy(F.desc("length"))
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = (counts.join(blocks, "block")
            .withColumn("docs_longer", F.col("later_docs")
                        + F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("later_tokens")
                        + F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)))
            .withColumn("tokens_cut", F.col("tokens_longer")
                        - F.col("length") * F.col("docs_longer")))
    return sums.select("length", "n_docs", "n_tokens",
                       (F.col("total_docs") - F.col("docs_longer")).alias("docs_up_to"),
                       "docs_longer", (F.col("total_tokens") - F.col("tokens_cut"))
                       .alias("tokens_kept"), "tokens_cut", "total_docs", "total_tokens")


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length histogram of the whole ``documents`` table."""
    return length_histogram(token_lengths(read_table(spark, data_dir, "documents")))
