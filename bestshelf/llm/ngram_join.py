"""Similarity join of texts by the Jaccard index of their word shingles, with PartEnum.

Sets of about equal size whose index reaches the threshold differ in few shingles.
The shingles' domain is dealt into more parts than that, so such sets agree in whole
parts, and a signature for each part brings them together.  Of its parts a set signs
the fullest, one more than may differ: parts order alike in both sets, so one that
they share is among them, and signatures of a stray shingle or two are left out.

Sets that share a signature meet in the group of that signature's smallest member and
are compared there exactly, large groups in pairs of blocks.  A block gives back the
links that connect it, never all pairs.  Equal sets count as one until the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.llm.shingles import mix, shingle_set
from bestshelf.operators.graph import connected_components
from bestshelf.session import work_dir
from bestshelf.sources.tables import read_table

#: Texts link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Sets of fewer than 2 ** SMALL_BAND shingles have a part for every shingle, since with so few
#: the parts might be too unevenly filled; from there on the chance of a miss is below 1e-9.
SMALL_BAND = 5
#: Members of a group that are compared at once, and features held as a matrix.
BLOCK, FEATURES = 512, 8192
#: Sets to compare whose ids are sent to every executor, 100 bytes or so each.
BROADCAST_ROWS = 500_000


def _set_id(features: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(features.tobytes(), digest_size=8).digest(),
                          "little", signed=True)


def signatures(features: np.ndarray) -> np.ndarray:
    """The signatures of a set; two different sets that link have one in common.

    A size band doubles from its lower bound.  A set signs in its own band and, if a
    smaller partner may stand in the one below, there as well.
    """
    size = len(features)
    # |A| + |B| - 2 |A & B| <= (100 - p) / (100 + p) * (|A| + |B|), and B is at most A * 100 / p.
    differing = (100 - PERCENT) * (size + size * 100 // PERCENT) // (100 + PERCENT)
    if not differing:
        return np.empty(0, np.uint64)
    band, found = size.bit_length() - 1, []
    for lower in {band, band - 1 if -(-size * PERCENT // 100) < 1 << band else band}:
        own = mix(features ^ np.uint64(lower + 1))
        part = own % np.uint64((5 << lower) // 8 + 1) if lower >= SMALL_BAND else own
        order = np.argsort(part, kind="stable")
        part, own = part[order], own[order]
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        filled = np.diff(np.append(starts, size))
        content = mix(np.add.reduceat(own, starts) ^ mix(part[starts] + np.uint64(lower << 40)))
        found.append(content[np.lexsort((content, -filled))[:differing + 1]])
    return np.concatenate(found)


def _sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles and set_id of every row; set_id is null without shingles."""
    kind = docs.schema[id_col].dataType.simpleString()

    def describe(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    return docs.select(id_col, text_col).mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_id long")


def _signed(docs: DataFrame, text_col: str) -> DataFrame:
    """signature and set_id, once for each set and task."""

    def sign(batches):
        seen = set()
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                signed, ids = [], []
                for text in batch.column(0).slice(a, 1000):
                    features = shingle_set(text.as_py())
                    if (set_id := _set_id(features)) not in seen:
                        seen.add(set_id)
                        signed.append(signatures(features))
                        ids.append(np.full(len(signed[-1]), set_id, np.int64))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(signed).view(np.int64)),
                         pa.array(np.concatenate(ids))], ["signature", "set_id"])

    return docs.select(text_col).mapInArrow(sign, "signature long, set_id long")


def _meetings(signed: DataFrame) -> DataFrame:
    """set_id and the block pairs (first, one, other) in which it is compared."""
    same = Window.partitionBy("signature")
    members = (signed.select("set_id", F.min("set_id").over(same).alias("first"),
                             F.max("set_id").over(same).alias("last"))
               .where("first < last").select("first", "set_id").distinct()
               .checkpoint(eager=True))
    blocks = (members.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
              .select("first", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "first")
            .select("set_id", "first", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
            .select("set_id", F.struct("first", F.least("own", "with").alias("one"),
                                       F.greatest("own", "with").alias("other")).alias("meeting")))


def linked_within(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the position of the first one that it reaches by links."""
    sizes = np.array([len(s) for s in sets])
    features, place, times = np.unique(np.concatenate(sets), return_inverse=True,
                                       return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(times > 1) - 1
    shared = times[place] > 1
    owner, column = owner[shared], column[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FEATURES):
        a, b = np.searchsorted(column, (start, start + FEATURES))
        holds = np.zeros((len(sets), FEATURES), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - common
    links = 100 * common.astype(np.int64) >= PERCENT * union.astype(np.int64)
    np.fill_diagonal(links, True)
    reached = np.arange(len(sets))
    while True:
        nearer = np.where(links, reached[None, :], len(sets)).min(axis=1)
        nearer = nearer[nearer]
        if (nearer == reached).all():
            return reached
        reached = nearer


def _links(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(one, other) set ids that connect all sets that link."""
    meetings = (_meetings(_signed(docs, text_col)).groupBy("set_id")
                .agg(F.collect_list("meeting").alias("meetings")))
    holders = sets.groupBy("set_id").agg(F.min("doc_id").alias("__id"))
    wanted = (meetings.join(holders, "set_id").select("__id", "set_id", "meetings")
              .checkpoint(eager=True))
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def features(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                found = [shingle_set(text.as_py()) for text in part.column("text")]
                # Rows repeated with the same id may hold another text.
                right = pa.array([_set_id(own) == set_id for own, set_id in
                                  zip(found, part.column("set_id").to_pylist(), strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("meetings"),
                     pa.array([own.tobytes() for own in found], pa.binary())],
                    ["set_id", "meetings", "features"]).filter(right)

    def compare(table):
        ids = table.column("set_id").to_numpy()
        sets = [np.frombuffer(v, np.uint64) for v in table.column("features").to_pylist()]
        reached = ids[linked_within(sets)]
        linked = reached != ids
        return pa.table({"one": ids[linked], "other": reached[linked]})

    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    meeting = wanted.schema["meetings"].dataType.simpleString()
    return (texts.join(wanted, "__id").select("set_id", "meetings", "text")
            .mapInArrow(features, f"set_id long, meetings {meeting}, features binary")
            .select("set_id", "features", F.explode("meetings").alias("meeting"))
            .select("set_id", "features", "meeting.*")
            .groupBy("first", "one", "other")
            .applyInArrow(compare, "one long, other long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    component_id is the smallest id that a text reaches by links, its own included.
    Null, empty and blank texts have no shingles and link with nothing.  Rows repeated
    with the same id have the results of their own texts.  A text that only rows without
    an id hold links with nothing.
    """
    work_dir(docs.sparkSession)
    sets = _sets(docs, id_col, text_col).checkpoint(eager=True)
    components = connected_components(_links(docs, sets, id_col, text_col), "one", "other")
    groups = (sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
              .join(components, F.col("set_id") == F.col("node"), "left")
              .select("set_id", "least", F.coalesce("component", "set_id").alias("component")))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = groups.join(least, "component").select("set_id", "component_id")
    return (sets.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id")
                    .alias("component_id")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """One row of each group of similar texts, the one with the smallest id, and all others.

    Rows are told apart by id and text, so ids may be missing or repeated; a row without an
    id stays only if no similar text has one.  Rows equal in both share their decision.
    """
    digest = F.xxhash64(text_col)
    named = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("__id"), digest.alias("__text"))
    groups = (similar_groups(docs.select(digest.alias("doc_id"), F.col(text_col).alias("text")))
              .where("n_shingles > 0").select(F.col("doc_id").alias("__text"), "component_id").distinct())
    place = F.struct(F.col("__id").isNull().alias("unnamed"), "__id", "__text")
    members = named.join(groups, "__text").select("__id", "__text", "component_id").checkpoint(eager=True)
    winners = members.groupBy("component_id").agg(F.min(place).alias("first"))
    dropped = (members.join(winners, "component_id").where(place != F.col("first"))
               .select("__id", "__text").distinct())
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("__id")) & (digest == F.col("__text")),
                     "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in the whole ``documents`` table."""
    return similar_groups(read_table(spark, data_dir, "documents"))
