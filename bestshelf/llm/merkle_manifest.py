"""A Merkle tree over a dataset: one digest vouches for all rows, a short proof for each.

Rows of a group are leaves in ascending order of id.  Their places are found without
sorting: ids become bits of 64-bit words, directories hold the number of bits before each
word, and a row's place is the number of bits before its own.  Places are then keys: blocks
of ``2 ** STEP`` neighbouring nodes are folded by one task each, level by level, and the
nodes they leave are folded the same way until one remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bestshelf.operators.categories import broadcast_if_small
from bestshelf.operators.ordering import position_within
from bestshelf.session import new_run_dir
from bestshelf.sources.tables import read_table

#: Levels folded at once: a block holds up to 2 ** STEP digests.
STEP = 10
_WORD = 6
#: Each directory entry counts the bits of up to 2 ** 16 entries below it.
_DIRECTORY_STEP = 16


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes; null differs from all of them."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _group_key(column: Column) -> Column:
    """Text that sorts like the group bytewise, null first, and is never null itself."""
    return F.coalesce(F.concat(F.lit("1"), column.cast("string")), F.lit("0"))


def _at_id(bits: int) -> Column:
    """``bits`` moved up to the place of the row's id in its word."""
    return F.call_function("shiftleft", F.lit(bits).cast("long"),
                           F.col("id").bitwiseAND(63).cast("int"))


def id_places(ids: DataFrame) -> DataFrame:
    """group, word, bits, before: the ids of every group as a bitmap with a rank directory.

    ``ids`` has the columns group and id.  ``before`` is the number of different ids of the
    group in earlier words.
    """
    words = ids.groupBy("group", F.shiftright("id", _WORD).alias("word")).agg(
        F.bit_or(_at_id(1)).alias("bits"))
    run = new_run_dir(ids.sparkSession, "id-bitmap")
    words.write.parquet(f"{run}/words")
    words = ids.sparkSession.read.parquet(f"{run}/words")
    entries = words.select("group", F.col("word").alias("entry"), F.bit_count("bits").alias("n"))
    levels = []
    for shift in range(_WORD, 64, _DIRECTORY_STEP):
        highest = shift + _DIRECTORY_STEP >= 64
        above = F.lit(0).cast("long") if highest else F.shiftright("entry", _DIRECTORY_STEP)
        earlier = (Window.partitionBy("group", "above").orderBy("entry")
                   .rowsBetween(Window.unboundedPreceding, -1))
        levels.append(entries.withColumn("above", above)
                      .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
        entries = entries.groupBy("group", above.alias("entry")).agg(F.sum("n").alias("n"))
    total = levels.pop().select("group", "entry", "before")
    while levels:
        level = levels.pop()
        total = (level.join(total.select("group", F.col("entry").alias("above"),
                                         F.col("before").alias("outer")), ["group", "above"])
                 .select("group", "entry", (F.col("before") + F.col("outer")).alias("before")))
    return words.join(total.withColumnRenamed("entry", "word"), ["group", "word"])


def _fold_blocks(step: int):
    """``mapInArrow``: group, block, levels, digests in; every digest's place and path out.

    A path is the sibling of each level, marked L or R for its side, or A for none.  The
    digest that remains is given with every row.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("group", "place", "path", "top")}
            for row in batch.to_pylist():
                nodes = row["digests"]
                paths = [[] for _ in nodes]
                for level in range(row["levels"]):
                    for leaf, path in enumerate(paths):
                        node = leaf >> level
                        if node & 1:
                            path.append("L" + nodes[node - 1])
                        elif node + 1 < len(nodes):
                            path.append("R" + nodes[node + 1])
                        else:
                            path.append("A")
                    nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest()
                             for i in range(0, len(nodes), 2)]
                first = row["block"] << step
                out["group"] += [row["group"]] * len(paths)
                out["place"] += range(first, first + len(paths))
                out["path"] += map("".join, paths)
                out["top"] += [nodes[0]] * len(paths)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("group", pa.string()), ("place", pa.int64()), ("path", pa.string()),
                 ("top", pa.string())]))

    return fold


def fold_tree(nodes: DataFrame) -> DataFrame:
    """group, place, path and top of every node; ``nodes`` has group, place and digest.

    Places of a group count from 0 without a gap.  Two neighbours become one node, as does
    a last one alone, until one remains: ``top``.
    """
    spark = nodes.sparkSession
    run, paths, number = new_run_dir(spark, "merkle-levels"), [], 0
    while True:
        sizes = nodes.groupBy("group").agg((F.max("place") + 1).alias("n"))
        height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
        blocks = (nodes.groupBy("group", F.shiftright("place", STEP).alias("block"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
                  .join(broadcast_if_small(sizes), "group")
                  .select("group", "block", F.least(height, F.lit(STEP)).alias("levels"),
                          F.col("nodes.digest").alias("digests")))
        (blocks.mapInArrow(_fold_blocks(STEP), "group string, place long, path string, top string")
         .write.parquet(f"{run}/{number}"))
        paths.append(spark.read.parquet(f"{run}/{number}"))
        nodes = (paths[-1].where(F.col("place").bitwiseAND((1 << STEP) - 1) == 0)
                 .select("group", F.shiftright("place", STEP).alias("place"),
                         F.col("top").alias("digest")))
        if nodes.where("place > 0").isEmpty():
            break
        number += 1
    whole = paths.pop()
    while paths:
        above = whole.select("group", F.col("place").alias("block"), F.col("path").alias("rest"), "top")
        whole = (paths.pop().drop("top").withColumn("block", F.shiftright("place", STEP))
                 .join(above, ["group", "block"])
                 .select("group", "place", F.concat("path", "rest").alias("path"), "top"))
    return whole


def folded(leaf: Column, path: Column) -> Column:
    """The top of the tree as it follows from a leaf and the siblings of its path."""
    siblings = F.regexp_extract_all(path, F.lit("(A|[LR][0-9a-f]{64})"))

    def parent(node: Column, sibling: Column) -> Column:
        digest = F.substr(sibling, F.lit(2))
        return F.sha2(F.when(sibling.startswith("L"), F.concat(digest, node))
                      .otherwise(F.concat(node, digest)), 256)

    return F.aggregate(siblings, leaf, parent)


def manifest(leaves: DataFrame) -> DataFrame:
    """Add path, subroot and root to rows with the columns id, group and leaf.

    Leaves of a group go by ascending id, groups bytewise, null first.  Equal rows with one
    id share a leaf.  Of different rows with one id, the smallest digest is in the tree; the
    others get its path, which does not fit them.  Rows without an id are not in the tree:
    their path and subroot are null.
    """
    spark = leaves.sparkSession
    rows = leaves.withColumn("key", _group_key(F.col("group")))
    known = rows.where("id IS NOT NULL")
    places = id_places(known.select(F.col("key").alias("group"), "id"))
    word, below = F.shiftright("id", _WORD), F.col("bits").bitwiseAND(F.bitwise_not(_at_id(-1)))
    placed = (rows.withColumn("word", word)
              .join(places.withColumnRenamed("group", "key"), ["key", "word"], "left")
              .withColumn("place", F.col("before") + F.bit_count(below)).drop("word", "bits", "before"))
    run = new_run_dir(spark, "merkle-leaves")
    placed.write.parquet(f"{run}/placed")
    placed = spark.read.parquet(f"{run}/placed")
    trees = fold_tree(placed.where("place IS NOT NULL").groupBy(F.col("key").alias("group"), "place")
                      .agg(F.min("leaf").alias("digest")))
    subroots = trees.where("place = 0").select("group", F.col("top").alias("digest"))
    ordered = position_within(subroots, (), [F.col("group")], out="place").select(
        F.col("group").alias("key"), (F.col("place") - 1).alias("place"), "digest")
    ordered = ordered.checkpoint()
    whole = fold_tree(ordered.select(F.lit("").alias("group"), "place", "digest"))
    tops = (ordered.join(whole.drop("group"), "place")
            .select("key", F.col("digest").alias("subroot"), F.col("path").alias("rest"),
                    F.col("top").alias("root")))
    return (placed.join(trees.select(F.col("group").alias("key"), "place", "path"), ["key", "place"], "left")
            .join(broadcast_if_small(tops), "key", "left")
            .withColumn("path", F.concat("path", "rest"))
            .withColumn("subroot", F.when(F.col("path").isNotNull(), F.col("subroot")))
            .drop("key", "place", "rest"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of ``documents`` and check it against a copy with altered rows.

    In the copy, about every seventh document has a wrong length.  Its proof must fail, and
    those of all other documents must hold.
    """
    docs = read_table(spark, data_dir, "documents")

    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("lang").alias("group"),
                         digest(F.col("n_chars")).alias("leaf"),
                         F.when(altered, digest(F.col("n_chars") + 1)).alias("altered_leaf"))
    run = new_run_dir(spark, "manifest")
    leaves.write.parquet(f"{run}/leaves")
    checked = manifest(spark.read.parquet(f"{run}/leaves")).withColumn(
        "folded_root", folded(F.coalesce("altered_leaf", "leaf"), F.col("path")))
    return checked.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.translate("path", "ALR", ""), 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
