"""Byte-pair encoding of whole texts with a public tokenizer file.

A token never crosses the boundary in front of a space that begins a word, so a
text is cut there and each different piece is encoded once per worker.  The ids
are those that the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces remembered by one worker, about 200 bytes each.
REMEMBERED_PIECES = 500_000

# A space inside a run of white space, and the spaces that begin a word.
_SPACE_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
# A word of Latin letters, the marks behind it, and a next line that begins with a letter.
# An apostrophe may begin a contraction and "<" a special token, so they are no marks here.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
_MARK = r"[!-&(-/:;=-@\[-`{-~]"
_PLAIN_WORD = re.compile(rf"({_LETTER}+)(?:({_MARK}+\n?)((?<=\n){_LETTER}.*)?)?", re.DOTALL)
_PLAIN_LINE = re.compile(rf"({_LETTER}+)({_MARK}+\n)(?={_LETTER})")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_pieces(text: str) -> list[str]:
    """The text cut before each word's space, which is left out of all pieces but the first."""
    return (_WORD_START.split(text) if _SPACE_RUN.search(text) else text.split(" "))


class _Spelling(dict):
    """Code points as the vocabulary spells them, filled on demand."""

    def __init__(self, tokenizer):
        super().__init__()
        self.spell = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self.spell(chr(code))[0][0]
        return spelt


class _PieceIds(dict):
    """Ids of ``before + piece`` as little-endian 32-bit integers, filled on demand.

    Most new pieces are a plain word with marks and perhaps more lines behind it.
    The tokenizer never joins those parts, so the word goes straight to its merge
    step and the rest is looked up.  Any other piece is encoded as a text.
    """

    def __init__(self, tokenizer, before: str = " "):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.spelling, self.marks = _Spelling(tokenizer), {}
        self.line_starts = _PieceIds(tokenizer, "") if before else self

    def __missing__(self, piece: str) -> bytes:
        parts = _PLAIN_WORD.fullmatch(piece)
        if not parts:
            ids = self.encode(self.before + piece)
        elif (word := parts[1]) == piece:
            spelt = (self.before + piece).translate(self.spelling)
            ids = array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()
        else:
            ids = self[word] + self.encode_marks(parts[2])
            if parts[3]:
                ids += self.line_starts.encode_lines(parts[3])
        self[piece] = ids
        return ids

    def encode_marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self.encode(marks)
        return self.marks[marks]

    def encode_lines(self, lines: str) -> bytes:
        """Ids of any number of lines, cut behind each that is a plain word with marks."""
        ids, start = [], 0
        while line := _PLAIN_LINE.match(lines, start):
            ids += self[line[1]], self.encode_marks(line[2])
            start = line.end()
        return b"".join([*ids, self[lines[start:]]])

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode_whole(self, text: str | None) -> bytes:
        """Ids of a whole text, from those of its pieces."""
        if not text:
            return b""
        self.forget()
        first, *rest = split_pieces(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))

    def forget(self) -> None:
        """Drop everything once more than ``REMEMBERED_PIECES`` are held."""
        if len(self) + len(self.line_starts) > REMEMBERED_PIECES:
            for known in (self, self.marks, self.line_starts, self.line_starts.marks):
                known.clear()


@lru_cache(maxsize=2)
def _piece_ids(spec: str) -> _PieceIds:
    return _PieceIds(load_tokenizer(spec))


def encode_text(text: str | None, spec: str) -> bytes:
    """Ids of a whole text as little-endian 32-bit integers; a null text has none."""
    return _piece_ids(spec).encode_whole(text)


def encoded_rows(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[tuple[object, bytes]]:
    """(first column, ids of the second column's text) of every row."""
    encode = _piece_ids(spec).encode_whole  # looked up once: it compares the whole file's content
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            yield key, encode(text.as_py())
