"""Language identification with unigram models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, which a forward
pass over its characters gives; the probability of a text is the product over its
words.  Different words of a batch are scored once, all in step.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.session import work_dir
from bestshelf.sources.tables import read_table

UNDETERMINED = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
#: Letters of the longest piece, and the stretches in which longer runs of letters are scored.
MAX_PIECE, MAX_RUN = 16, 32
#: Documents of each language that a model is fitted on, about as many.
FIT_DOCUMENTS = 2000
FIT_ROUNDS = 4
#: Probability of a letter that no piece of a language holds.
UNSEEN = 1e-7
#: Runs scored in step; the numbers of all their pieces are held at once.
TOGETHER = 4000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Runs of letters in lower case, at most ``MAX_RUN`` long, and the word of each."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(words), r"\P{L}+", " ")
    who, runs = [], []
    for i, text in enumerate(spaced.to_pylist()):
        for run in text.split():
            for a in range(0, len(run), MAX_RUN):
                who.append(i)
                runs.append(run[a:a + MAX_RUN])
    return np.array(who, np.int64), runs


def _letters(runs: list[str]) -> np.ndarray:
    """Code points, one row for each run, padded with zeros."""
    width = max(map(len, runs))
    return np.array(runs, f"<U{width}").view("<u4").reshape(len(runs), width).astype(np.uint64)


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ letters) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class PieceModel:
    """Sorted hashes of the pieces and, for every language, their probabilities."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray  # pieces + 1 rows, the last one for unknown pieces

    def _steps(self, letters: np.ndarray):
        """(start, length, piece numbers) of all pieces in order of their end."""
        n, width = letters.shape
        found = {}
        for start in range(width):
            hashes = np.zeros(n, np.uint64)
            for length in range(1, min(MAX_PIECE, width - start) + 1):
                hashes = _extend(hashes, letters[:, start + length - 1])
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                known = (self.hashes[at] == hashes) & (letters[:, start + length - 1] > 0)
                found[start, length] = np.where(known, at, len(self.hashes)).astype(np.int32)
        for end in range(1, width + 1):
            for length in range(min(MAX_PIECE, end), 0, -1):
                yield end - length, length, found[end - length, length]

    def _step_probability(self, pieces: np.ndarray, length: int) -> np.ndarray:
        p = self.probabilities[pieces]
        return np.maximum(p, UNSEEN) if length == 1 else p

    def forward(self, letters: np.ndarray, steps=None) -> np.ndarray:
        """Probability of every beginning of every run: runs, places, languages."""
        n, width = letters.shape
        sums = np.zeros((n, width + 1, len(self.languages)))
        sums[:, 0] = 1
        for start, length, pieces in steps or self._steps(letters):
            sums[:, start + length] += sums[:, start] * self._step_probability(pieces, length)
        return sums

    def log_probability(self, runs: list[str]) -> np.ndarray:
        """Log-probability of every run in every language."""
        out = np.empty((len(runs), len(self.languages)))
        lengths = np.array([len(run) for run in runs])
        for low, high in ((0, 4), (4, 8), (8, 12), (12, 20), (20, MAX_RUN)):
            own = np.flatnonzero((lengths > low) & (lengths <= high))
            for some in np.array_split(own, -(-len(own) // TOGETHER)) if len(own) else []:
                sums = self.forward(_letters([runs[i] for i in some.tolist()]))
                out[some] = np.log(sums[np.arange(len(some)), lengths[some]])
        return out

    def refit(self, runs: list[str], counts: np.ndarray) -> PieceModel:
        """One round of expectation maximisation; ``counts`` has a column per language."""
        expected = np.full(self.probabilities.shape, 1e-3)
        lengths = np.array([len(run) for run in runs])
        for length in np.unique(lengths).tolist():
            same = np.flatnonzero(lengths == length)
            for own in np.array_split(same, -(-len(same) // TOGETHER)):
                letters = _letters([runs[i] for i in own.tolist()])
                steps = list(self._steps(letters))
                before = self.forward(letters, steps)
                after = np.zeros_like(before)
                after[:, length] = counts[own] / before[:, length]
                for start, size, pieces in reversed(steps):
                    p = self._step_probability(pieces, size)
                    uses = before[:, start] * p * after[:, start + size]
                    for lang in range(uses.shape[1]):
                        expected[:, lang] += np.bincount(pieces, uses[:, lang], len(expected))
                    after[:, start] += p * after[:, start + size]
        expected[-1] = 0
        return PieceModel(self.languages, self.hashes, expected / expected.sum(axis=0))


def vocabulary(path: str | None = None) -> list[str]:
    """The pieces of a public vocabulary that consist of letters, in lower case."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.isalpha() and len(p) <= MAX_PIECE})


def fit(labelled: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang",
        id_col: str = "doc_id", documents: int = FIT_DOCUMENTS) -> PieceModel:
    """Fit on about ``documents`` texts of each language, chosen by a hash of their ids.

    Rows without a language or a text are left out.  If none remain, the model knows no
    language and finds every text undetermined.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return PieceModel([], np.empty(0, np.uint64), np.empty((1, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, documents / n))])[F.col(lang_col)]
    chosen = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    languages = sorted(sizes)
    words = (chosen.select(F.col(lang_col).alias("lang"), F.explode(F.regexp_extract_all(
                F.lower(text_col), F.lit(rf"\p{{L}}{{1,{MAX_RUN}}}"), F.lit(0))).alias("run"))
             .groupBy("run").agg(*[F.count_if(F.col("lang") == lang).alias(str(i))
                                   for i, lang in enumerate(languages)]).toArrow())
    runs = words.column("run").to_pylist()
    counts = np.stack([words.column(str(i)).to_numpy() for i in range(len(languages))], axis=1)
    hashed = {}
    for piece in pieces:
        value = np.zeros(1, np.uint64)
        for letter in piece:
            value = _extend(value, np.array([ord(letter)], np.uint64))
        hashed[int(value[0])] = piece
    even = np.full((len(hashed) + 1, len(languages)), 1 / len(hashed))
    even[-1] = 0
    model = PieceModel(languages, np.array(sorted(hashed), np.uint64), even)
    for _ in range(FIT_ROUNDS if runs else 0):
        model = model.refit(runs, counts)
    return model


def predict(docs: DataFrame, model: PieceModel, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score, the chosen language's share of the probability.

    A text that is null or has no letters is ``und`` with score 0.  Of equally likely
    languages the first by name is chosen.
    """
    if not model.languages:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches):
        for part in _parts(batches):
            found, share = _languages(part.column(1), model)
            yield pa.RecordBatch.from_arrays([part.column(0), found, share],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(
        score, f"doc_id {kind}, lang_pred string, score double")


def write_languages(docs: DataFrame, model: PieceModel, text_col: str = "text",
                    lang_col: str = "lang") -> DataFrame:
    """The same rows with the language of each text, as ``predict`` finds it, in ``lang_col``."""
    text, lang = docs.columns.index(text_col), docs.columns.index(lang_col)

    def write(batches):
        for part in _parts(batches):
            columns = part.columns
            columns[lang], _ = _languages(columns[text], model)
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return docs.mapInArrow(write, docs.schema)


def _parts(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 4000):
            yield batch.slice(start, 4000)


def _languages(text: pa.Array, model: PieceModel) -> tuple[pa.Array, pa.Array]:
    """The likeliest language of every text and its share of the probability."""
    n = len(text)
    names = np.array([*model.languages, UNDETERMINED], object)
    text = pc.fill_null(text, "")
    text = text if pa.types.is_string(text.type) else text.cast(pa.string())
    words = pc.utf8_split_whitespace(text)
    coded = words.flatten().dictionary_encode()
    who, runs = _runs(coded.dictionary)
    known = np.zeros((len(coded.dictionary) + 1, len(model.languages) + 1))
    if runs:
        np.add.at(known[:, :-1], who, model.log_probability(runs))
        np.add.at(known[:, -1], who, 1)
    sums = np.zeros((n, known.shape[1]))
    owner = np.repeat(np.arange(n), pc.list_value_length(words))
    for i in range(known.shape[1]):
        sums[:, i] = np.bincount(owner, known[coded.indices, i], n)
    logs, has_letters = sums[:, :-1], sums[:, -1] > 0
    best = logs.argmax(axis=1)
    share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    return (pa.array(names[np.where(has_letters, best, -1)], pa.string()),
            pa.array(np.where(has_letters, share, 0.0)))


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that models are never fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table, learned from three quarters of it."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out()), vocabulary())
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
