"""Packing documents into sequences of fixed length, best two fit.

Documents longer than a sequence are cut; no other is.  A sequence is filled
greedily with the longest piece that still fits, then its shortest piece gives
way to two unpacked pieces if together they leave a smaller gap.  Pieces are
dealt evenly into groups that are packed independently, so no task sees more
than ``GROUP_PIECES`` lengths or so, and a group wastes one sequence at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.llm.encoding import encoded_rows, tokenizer_json
from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0
GROUP_PIECES = 20_000


def piece_bounds(n_tokens: int, limit: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = (n_tokens - 1) % limit + 1
    return [(0, first), *((start, limit) for start in range(first, n_tokens, limit))]


def document_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    limit: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                    tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if asked for, the ids of every piece.

    Null and empty texts consist of the end id alone.
    """
    spec = tokenizer_json(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        import pyarrow as pa
        for batch in batches:
            rows = []
            for key, ids in encoded_rows([batch], spec):
                ids += end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, limit)):
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((key, piece, start, length, zlib.crc32(own),
                                 np.frombuffer(own, "<i4") if with_ids else None))
            columns = list(zip(*rows, strict=True))
            types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            if columns:
                n = 6 if with_ids else 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns[:n], types[:n], strict=True)],
                    names[:n])

    return docs.select(id_col, text_col).mapInArrow(
        cut, fields + (", ids array<int>" if with_ids else ""))


class _Lengths:
    """Row numbers by length, with the lengths in stock as the bits of an integer."""

    def __init__(self, lengths: np.ndarray, limit: int):
        order = np.argsort(lengths, kind="stable")
        cuts = np.searchsorted(lengths[order], np.arange(limit + 2))
        self.rows = [order[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.limit = limit
        self.present = sum(1 << n for n, rows in enumerate(self.rows) if rows)
        self.mirrored = sum(1 << (limit - n) for n, rows in enumerate(self.rows) if rows)

    def take(self, length: int) -> int:
        row = self.rows[length].pop()
        if not self.rows[length]:
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.limit - length)
        return row

    def put_back(self, length: int, row: int) -> None:
        if not self.rows[length]:
            self.present ^= 1 << length
            self.mirrored ^= 1 << (self.limit - length)
        self.rows[length].append(row)

    def longest_within(self, room: int) -> int:
        """The greatest length in stock of at most ``room``, else 0."""
        return max((self.present & ((2 << room) - 1)).bit_length() - 1, 0)

    def two_within(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths in stock whose sum is greatest, within ``room`` and over ``above``."""
        for total in range(room, above, -1):
            pairs = self.present & (self.mirrored >> (self.limit - total))
            if total % 2 == 0 and len(self.rows[total // 2]) < 2:
                pairs &= ~(1 << (total // 2))
            if pairs:
                one = pairs.bit_length() - 1
                return one, total - one
        return None


def best_two_fit(lengths: np.ndarray, limit: int) -> Iterator[list[int]]:
    """The row numbers of each sequence, for lengths from 1 to ``limit``."""
    stock = _Lengths(np.asarray(lengths), limit)
    while stock.present:
        packed, room = [], limit
        while room and (length := stock.longest_within(room)):
            packed.append((length, stock.take(length)))
            room -= length
        if room and len(packed) > 1:
            smallest, row = packed[-1]  # they were taken in falling order
            if two := stock.two_within(room + smallest, smallest):
                packed[-1:] = [(length, stock.take(length)) for length in two]
                stock.put_back(smallest, row)
        yield [row for _, row in packed]


def pack(pieces: DataFrame, n_pieces: int, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences are gapless from offset 0.

    Needs a ``length`` from 1 to ``limit``; other columns pass through.  Equal and
    repeated rows are separate pieces.  An empty table gives no rows.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fields = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")
    schema = to_arrow_schema(fields)

    def place(batches):
        from pyspark import TaskContext
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        lengths = table.column("length").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 40
        for number, rows in enumerate(best_two_fit(lengths, limit)):
            ends = np.cumsum(lengths[rows])
            sequence[rows], offset[rows] = first + number, ends - lengths[rows]
        table = table.append_column("sequence_id", pa.array(sequence))
        yield from table.append_column("offset", pa.array(offset)).cast(schema).to_batches(10_000)

    spread = pieces.select(*columns).repartition(groups, F.xxhash64(
        *[c for c in columns if c != "ids"]))
    return spread.mapInArrow(place, fields)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: see ``document_pieces`` and ``pack``.

    The pieces are written once, to the shared folder, so that texts are encoded once.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'packing')}/pieces"
    document_pieces(docs, id_col, text_col, with_ids=with_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    return pack(pieces, pieces.count())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of the whole ``documents`` table."""
    return pack_documents(read_table(spark, data_dir, "documents"))
