"""Token ids in directly addressable codes, written in document order.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
token; a bitmap marks the tokens that go on, and level 1 holds the next chunk of
those alone, and so on.  A rank directory counts the marks before every 64 tokens,
so any token is read with one look-up per level and nothing else is decoded.

A store is a Parquet table of segments.  Each holds whole documents in ascending
order of their ids; a document of any length fits one segment.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.llm.encoding import encoded_rows, tokenizer_json
from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table

END_ID = 2
SEGMENT_TOKENS = 1 << 18


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """chunks, marks and ranks of every level, the lowest first."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        goes_on = rest > 0xFF
        marks = np.packbits(np.pad(goes_on, (0, -len(rest) % 64)), bitorder="little")
        counts = np.bitwise_count(marks.view("<u8")).astype(np.int64)
        ranks = np.cumsum(counts) - counts
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "marks": marks.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        if not goes_on.any():
            return levels
        rest = rest[goes_on] >> 8


def tokens_at(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at any places of a segment, in the order asked for."""
    at = np.asarray(places, np.int64)
    ids, who = np.zeros(len(at), np.uint32), np.arange(len(at))
    for number, level in enumerate(levels):
        ids[who] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << 8 * number
        words = np.frombuffer(level["marks"], "<u8")[at >> 6]
        bit = np.uint64(1) << (at & 63).astype(np.uint64)
        goes_on = (words & bit) != 0
        before = np.bitwise_count(words & (bit - np.uint64(1)))
        at = (np.frombuffer(level["ranks"], "<u4")[at >> 6] + before)[goes_on].astype(np.int64)
        who = who[goes_on]
    return ids


def write_store(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Encode every row and write the store at ``path``, which must not exist yet.

    Each document ends with ``end_id``; null and empty texts are that id alone.
    Rows without an id come first; rows repeated with one id stand side by side.
    """
    import pyarrow as pa
    spark = docs.sparkSession
    spec = tokenizer_json(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()
    level = pa.struct([("chunks", pa.binary()), ("marks", pa.binary()), ("ranks", pa.binary())])

    def segments(batches):
        from pyspark import TaskContext
        shard, number = TaskContext.get().partitionId(), 0
        keys, parts, size = [], [], 0

        def segment():
            lengths = [len(ids) // 4 for ids in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([sum(lengths)], pa.int64()), pa.array([keys], pa.list_(key_type)),
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([to_levels(np.frombuffer(b"".join(parts), "<u4"))], pa.list_(level))],
                ["shard", "segment", "n_tokens", "doc_ids", "lengths", "levels"])

        for batch in batches:
            key_type = batch.schema.types[0]
            for key, ids in encoded_rows([batch], spec):
                keys.append(key)
                parts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield segment()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(id_col, text_col).repartitionByRange(shards, F.col(id_col))
     .sortWithinPartitions(id_col)
     .mapInArrow(segments, f"shard int, segment int, n_tokens long, doc_ids array<{kind}>, "
                 "lengths array<long>, levels array<struct<chunks: binary, marks: binary, "
                 "ranks: binary>>")
     .write.option("compression", "zstd").parquet(path))


def segment_starts(store: DataFrame) -> DataFrame:
    """shard, segment and the number of tokens before the segment in the whole store."""
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (store.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")))
    own = (Window.partitionBy("shard").orderBy("segment")
           .rowsBetween(Window.unboundedPreceding, -1))
    return (store.select("shard", "segment", "n_tokens").join(shards, "shard")
            .select("shard", "segment", (F.col("before") + F.coalesce(
                F.sum("n_tokens").over(own), F.lit(0))).alias("start")))


def read_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and the ids of every document in a store."""
    import pyarrow as pa
    store = spark.read.parquet(path)
    kind = store.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                ids = tokens_at(row["levels"], np.arange(ends[-1])).astype("<u4", copy=False)
                texts = np.split(ids, ends[:-1])
                arrays = [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                          pa.array(ends - row["lengths"] + row["start"]),
                          pa.array(row["lengths"], pa.int64()),
                          pa.array([zlib.crc32(own) for own in texts], pa.int64()),
                          pa.array([own.view("<i4") if with_ids else None for own in texts],
                                   pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(
                    arrays, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return (store.drop("n_tokens").join(F.broadcast(segment_starts(store))
                                        if _few_segments(store) else segment_starts(store),
                                        ["shard", "segment"])
            .mapInArrow(documents, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, "
                        "ids array<int>"))


def _few_segments(store: DataFrame) -> bool:
    """Whether the table of segment starts, 16 bytes a row, is small enough to broadcast."""
    return store.select("shard").count() <= 1_000_000


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table to a token store and describe it as read back."""
    path = f"{new_run_dir(spark, 'tokens')}/store"
    write_store(read_table(spark, data_dir, "documents"), path)
    return read_store(spark, path, with_ids=False).drop("ids")
