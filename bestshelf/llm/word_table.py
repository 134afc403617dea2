"""Encoding and decoding through a table of distinct words.

Texts are cut in blocks.  A block is stored as numbers into its own word list,
and only the word lists travel: they meet in a table of distinct words, where each
word is encoded once, and its ids go back to every block that holds it.  Texts are
then put together by position.  Decoding joins each id to its piece of text.

Word lists travel packed, one row for each block and part of the table, which costs
a few bytes a word.  A block is known by a digest of its words, so one that is cut
differently after a lost executor finds no ids and encodes its own words.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.llm.encoding import load_tokenizer, split_pieces, tokenizer_json
from bestshelf.sources.tables import read_table

#: Text gathered in one block, in characters; a longer text is a block by itself.
BLOCK_CHARS = 16_000_000
#: Documents put together or decoded at once, so that a worker holds few texts.
DOCUMENTS = 250
#: Words encoded at once: what the tokenizer returns for a word takes far more room than its ids.
WORDS = 5_000


def _pack_numbers(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses small numbers well."""
    planes = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_words(words: list[str]) -> bytes:
    return zstandard.compress(json.dumps(words, ensure_ascii=False).encode(), 1)


def _unpack_words(packed: bytes) -> list[str]:
    return json.loads(zstandard.decompress(packed))


def _encode_words(words: list[str], spec: str) -> list[list[int]]:
    encode = load_tokenizer(spec).encode_batch_fast
    return [e.ids for start in range(0, len(words), WORDS)
            for e in encode(words[start:start + WORDS], add_special_tokens=False)]


def _pack_ids(ids: list[list[int]]) -> bytes:
    """The number of lists, the length of each, then all ids."""
    flat = [token for own in ids for token in own]
    return _pack_numbers(np.array([len(ids), *map(len, ids), *flat], "<u4"))


def _unpack_ids(packed: bytes) -> list[bytes]:
    numbers = _unpack_numbers(packed)
    n = int(numbers[0])
    ends = (np.cumsum(numbers[1:n + 1], dtype=np.int64) * 4).tolist()
    flat = numbers[n + 1:].tobytes()
    return [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


class _Block:
    """Texts as numbers into a growing list of distinct words."""

    def __init__(self):
        self.keys, self.texts, self.numbers, self.chars = [], [], {}, 0

    def add(self, key, text: str) -> None:
        first, *rest = split_pieces(text)
        words = [first, *[" " + piece for piece in rest]] if text else []
        numbers = self.numbers
        self.keys.append(key)
        self.texts.append(np.array([numbers.setdefault(w, len(numbers)) for w in words], "<u4"))
        self.chars += len(text)

    def row(self, parts: int) -> tuple:
        """block, doc_ids, lengths, places and words, the words by part of the table."""
        words = list(self.numbers)
        part = np.array([zlib.crc32(w.encode()) % parts for w in words], np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), "<u4")
        place[order] = np.arange(len(words))
        cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
        lists = [_pack_words([words[i] for i in order[a:b].tolist()])
                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        flat = np.concatenate(self.texts)
        return (hashlib.md5(b"".join(lists)).hexdigest(), self.keys,
                [len(t) for t in self.texts], _pack_numbers(place[flat]), lists)


def _blocks(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        def row(block):
            values = block.row(parts)
            types = [pa.string(), pa.list_(key_type), pa.list_(pa.int32()), pa.binary(),
                     pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, types, strict=True)],
                ["block", "doc_ids", "lengths", "places", "words"])

        block = _Block()
        for batch in batches:
            key_type = batch.schema.types[0]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block.add(key, text.as_py() or "")
                if block.chars >= BLOCK_CHARS:
                    yield row(block)
                    block = _Block()
        if block.keys:
            yield row(block)

    return docs.select(id_col, text_col).mapInArrow(
        cut, f"block string, doc_ids array<{kind}>, lengths array<int>, places binary, "
             "words array<binary>")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer: str | None = None) -> DataFrame:
    """doc_id and ids of every row, the ids as little-endian 32-bit integers.

    The ids are those of the tokenizers library without added special tokens.  Null
    and empty texts have none.  Rows repeated with the same id stay separate rows.
    """
    spec = tokenizer_json(tokenizer)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(docs, id_col, text_col, parts)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode_part(rows):
        import pandas as pd
        lists = [_unpack_words(packed) for packed in rows["words"]]
        distinct = list(dict.fromkeys(word for words in lists for word in words))
        table = dict(zip(distinct, _encode_words(distinct, spec), strict=True))
        return pd.DataFrame({"block": rows["block"], "part": rows["part"],
                             "ids": [_pack_ids([table[w] for w in words]) for words in lists]})

    def put_together(batches):
        for batch in batches:
            key_type = batch.schema.field("doc_ids").type.value_type
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                packed = ({part["part"]: part["ids"] for part in row["table"]} if row["table"]
                          else {part: _pack_ids(_encode_words(_unpack_words(words), spec))
                                for part, words in enumerate(row["words"])})
                table = [ids for part in range(parts) for ids in _unpack_ids(packed[part])]
                places = _unpack_numbers(row["places"])
                ends = np.cumsum(row["lengths"], dtype=np.int64).tolist()
                bounds = list(zip([0, *ends[:-1]], ends, strict=True))
                for a in range(0, len(ends), DOCUMENTS):
                    texts = [b"".join(map(table.__getitem__, places[s:e].tolist()))
                             for s, e in bounds[a:a + DOCUMENTS]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][a:a + DOCUMENTS], key_type),
                         pa.array(texts, pa.binary())], ["doc_id", "ids"])

    tables = (blocks.select("block", F.posexplode("words").alias("part", "words"))
              .groupBy("part").applyInPandas(encode_part, "block string, part int, ids binary")
              .groupBy("block").agg(F.collect_list(F.struct("part", "ids")).alias("table")))
    return blocks.join(tables, "block", "left").mapInArrow(
        put_together, f"doc_id {kind}, ids binary")


@lru_cache(maxsize=2)
def _pieces(spec: str) -> pa.Array:
    """The bytes of every id.

    Byte-level vocabularies spell a byte as the character of the same number if that
    one is printable, and the others, in order, as the characters from 256 on.
    """
    tokenizer = load_tokenizer(spec)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return pa.array([bytes(byte_of[c] for c in token) if all(c in byte_of for c in token)
                     else token.encode() for token in tokens], pa.large_binary())


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, ids and text of every row of ``encode_documents``; special tokens are kept."""
    spec = tokenizer_json(tokenizer)

    def decode(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(a, DOCUMENTS)
                ids = [np.frombuffer(v or b"", "<u4") for v in part.column("ids").to_pylist()]
                found = _pieces(spec).take(pa.array(np.concatenate(ids)))
                starts = np.concatenate(([0], np.cumsum(pc.binary_length(found))))
                ends = starts[np.cumsum([len(v) for v in ids])].astype(np.int64).tolist()
                data = b"".join(found.to_pylist()) if len(found) else b""
                texts = [data[s:e].decode("utf-8", "replace")
                         for s, e in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                    ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {kind}, ids binary, text string")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; digests of the ids and of the texts."""
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
