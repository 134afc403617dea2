"""Ranked lexical search: every query text against every document, best matches first.

Documents are read once into an index of the terms that queries use.  Each task then
keeps posting lists of its own documents, cut into blocks of similar documents.  A block
carries the largest value of every term among its documents, so the sum of a query's
weights times these values bounds every score in the block.  Blocks that cannot beat the
matches found so far are skipped; all others are scored, so the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table

TOP = 20
#: Queries that one pass over the documents answers; more take further passes.
QUERIES_PER_PASS = 1000
#: Documents of a cluster; a posting list has one block for each cluster it meets.
CLUSTER = 64
#: Values of one table of documents and terms (8 bytes each) held by a task.
CELLS = 1 << 22
#: Length normalisation in hundredths, and saturation in thousandths.
LENGTH_SHARE, SATURATION = 25, 12

# Terms are runs of digits, letters and characters beyond ASCII; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))
# Stands for a missing id inside a task; equal scores put it first.
_NO_ID = -(1 << 63)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _index_documents(vocabulary: dict[bytes, int]):
    """``mapInArrow``: id, text in; id, number of terms, vocabulary terms and their counts out."""
    known = vocabulary.get

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                lengths.append(len(words))
                tally = Counter(map(known, words))
                tally.pop(None, None)
                found.append(list(tally))
                counts.append(list(tally.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"])

    return index


class Matches:
    """The best documents of every query so far."""

    def __init__(self, n_queries: int, top: int):
        self.top = top
        self.scores = np.zeros((n_queries, top), np.int64)
        self.ids = np.full((n_queries, top), np.iinfo(np.int64).max)

    def floor(self) -> np.ndarray:
        """The score that a document must reach, for each query."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate((self.scores[query], scores))
        ids = np.concatenate((self.ids[query], ids))
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores[query], self.ids[query] = scores[best], ids[best]


def _similarity_order(values: np.ndarray) -> np.ndarray:
    """Row numbers with similar rows together: each row goes to the nearest of some rows."""
    if len(values) <= CLUSTER:
        return np.arange(len(values))
    centres = values[::CLUSTER]
    sizes = np.sqrt((centres * centres).sum(axis=1)) + 1
    return np.argsort((values @ (centres / sizes[:, None]).T).argmax(axis=1), kind="stable")


def search_block(values: np.ndarray, ids: np.ndarray, weights: np.ndarray, best: Matches) -> None:
    """Add the best of some documents to ``best``.

    ``values`` holds a row for each document, ``weights`` a row for each term and a column
    for each query.  All numbers are whole and far below 2**53, so sums are exact.
    """
    order = _similarity_order(values)
    clusters = []
    for start in range(0, len(order), CLUSTER):
        rows = order[start:start + CLUSTER]
        here = np.flatnonzero(values[rows].any(axis=0))
        if len(here):
            inside = values[np.ix_(rows, here)]
            clusters.append((rows, here, inside, inside.max(axis=0) @ weights[here]))
    # Most promising clusters first, so that the floor rises early.
    for rows, here, inside, reach in sorted(clusters, key=lambda c: -c[3].max(initial=0)):
        for query in np.flatnonzero(reach >= best.floor()):
            asked = np.flatnonzero(weights[here, query])
            part, weight = inside[:, asked], weights[here[asked], query]
            # A block is the part of one term's posting list in this cluster; its summary is
            # the largest value of every term among the documents with the block's term.
            holds = part > 0
            summaries = np.where(holds[:, :, None], part[:, None, :], 0).max(axis=0)
            open_blocks = summaries @ weight >= best.floor()[query]
            picked = np.flatnonzero(holds[:, open_blocks].any(axis=1))
            if len(picked):
                scores = (part[picked] @ weight).astype(np.int64)
                best.add(query, scores, ids[rows[picked]])


def _search_documents(weights: np.ndarray, n_documents: int, n_terms: int, top: int):
    """``mapInArrow``: indexed documents in, the best matches among them out."""
    step = max(CELLS // max(len(weights), 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Matches(weights.shape[1], top)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                length = part.column("n_terms").to_numpy()
                size = 100 - LENGTH_SHARE + (LENGTH_SHARE * length * n_documents) // n_terms
                found = part.column("terms")
                rows = np.repeat(np.arange(len(part)), found.value_lengths().to_numpy())
                times = part.column("counts").flatten().to_numpy().astype(np.int64)
                values = np.zeros((len(part), len(weights)))
                values[rows, found.flatten().to_numpy()] = (
                    (1_000_000_000 * times) // (1000 * times + SATURATION * size[rows]))
                ids = part.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
                search_block(values, ids, weights, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(best.ids[query, place]),
             pa.array(best.scores[query, place])], names=["query", "doc_id", "score"])

    return search


def _search_pass(docs: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """query (its place in ``queries``), rank, doc_id and score of the best documents."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for q in queries for t in q}))}
    path = f"{new_run_dir(spark, 'lexical-index')}/documents"
    (docs.mapInArrow(_index_documents(vocabulary),
                     "doc_id long, n_terms long, terms array<int>, counts array<int>")
     .where("n_terms > 0").write.parquet(path))
    index = spark.read.parquet(path)
    n_documents, n_terms = index.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term")
                   .agg(F.count(F.lit(1))).collect())
    weights = np.zeros((len(vocabulary), len(queries)))
    for number, query in enumerate(queries):
        for term, repeats in Counter(map(vocabulary.get, query)).items():
            rarity = (2 * n_documents + 2) / (2 * holders.get(term, 0) + 1)
            weights[term, number] = repeats * math.floor(1000 * math.log(rarity))
    found = index.where(F.size("terms") > 0).mapInArrow(
        _search_documents(weights, n_documents, n_terms or 1, top),
        "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id",
                   query_text_col: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` documents of every query.

    A document scores a sum over the query's terms, repeats included: the term's rarity
    times its frequency in the document, damped for frequent terms and long documents.
    Only scores above 0 count; equal ones go by ascending id.  Every query row is ranked on
    its own, also when ids are missing or repeated, and so is every document row; one without
    an id comes first among equals.  Null and empty texts match nothing, other columns are
    ignored, and empty tables give no rows.  Queries are read in blocks of
    ``QUERIES_PER_PASS``, each with its own pass over the documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col), F.col(query_text_col))
    schema = asked.select(F.col(query_id_col).alias("item_id")).schema.add("query", "integer")
    spark, found = docs.sparkSession, None
    for block in batched(asked.toLocalIterator(), QUERIES_PER_PASS):
        names = spark.createDataFrame([(q[0], i) for i, q in enumerate(block)], schema)
        part = (_search_pass(rows, [terms(q[1]) for q in block], top)
                .join(F.broadcast(names), "query")
                .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], schema).select(
            "item_id", F.col("query").alias("rank"), F.lit(0).cast("long").alias("doc_id"),
            F.lit(0).cast("long").alias("score"))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each text of the ``benchmark`` table."""
    return rank_documents(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
