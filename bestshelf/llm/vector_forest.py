"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again at the median of a random direction.
Vectors near a split go to both sides, so close ones are rarely parted, and other
trees find the pairs that one has parted.  Vectors are compared only within leaves,
every pair in the first leaf that it shares, so links are counted once and pairs are
never written out.  A leaf that random splits cannot part, such as a large group of
near copies, is compared in pairs of blocks.

Trees are fitted on a bounded sample; every vector is routed through all of them.  In a large
table the leaves of so small a sample hold many vectors.  Executors split those again, each by
a tree fitted on vectors of that leaf, until leaves are small whatever the table's size.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.operators.graph import connected_components
from bestshelf.session import work_dir
from bestshelf.sources.tables import read_table

MIN_COSINE = 0.9
TREES, LEAF_VECTORS = 8, 1000
#: Vectors that the splits are fitted on, at most about as many.
FIT_VECTORS = 20_000
#: Half the width of the strip around a split whose vectors go to both sides, for vectors of
#: one component.  Random directions see wider vectors smaller, by the root of their length.
SPILL = 0.12
BLOCK = 2048
#: A leaf of more vectors than this is split again, on about this many of its own.
LARGE_LEAF = 5000
#: Vectors of a large leaf that one task sends on.
PART = 10_000
#: A node that random splits cannot part on so many vectors or more is a group of near copies.
SURE_VECTORS = 100


@dataclass
class Forest:
    """Nodes of all trees: a direction, a threshold and children, which leaves lack.

    ``groups`` are leaves that cannot be split.
    """

    directions: list = field(default_factory=list)
    thresholds: list = field(default_factory=list)
    children: list = field(default_factory=list)
    roots: list = field(default_factory=list)
    groups: set = field(default_factory=set)

    def _sides(self, node: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        height = vectors @ self.directions[node] - self.thresholds[node]
        spill = SPILL / np.sqrt(vectors.shape[1])
        return height <= spill, height >= -spill

    def grow(self, vectors: np.ndarray, leaf: float, random: np.random.Generator) -> int:
        """Add a node for these vectors with all below it."""
        node = len(self.children)
        self.children.append(None)
        self.directions.append(None)
        self.thresholds.append(0.0)
        for _ in range(3 if len(vectors) > leaf else 0):
            direction = random.standard_normal(vectors.shape[1])
            self.directions[node] = direction / np.linalg.norm(direction)
            self.thresholds[node] = float(np.median(vectors @ self.directions[node]))
            left, right = self._sides(node, vectors)
            if max(left.sum(), right.sum()) < 0.9 * len(vectors):
                self.children[node] = (self.grow(vectors[left], leaf, random),
                                       self.grow(vectors[right], leaf, random))
                break
        else:
            if len(vectors) > max(leaf, SURE_VECTORS):
                self.groups.add(node)
        return node

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of every vector in all trees; those that cannot be split are negative."""
        found = [[] for _ in vectors]
        waiting = [(root, np.arange(len(vectors))) for root in self.roots]
        while waiting:
            node, rows = waiting.pop()
            if self.children[node] is None:
                leaf = ~node if node in self.groups else node
                for row in rows.tolist():
                    found[row].append(leaf)
            elif len(rows):
                for child, side in zip(self.children[node], self._sides(node, vectors[rows]),
                                       strict=True):
                    waiting.append((child, rows[side]))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    """In double precision, scaled first so that no square over- or underflows."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpacked(table: pa.Table, kind: str) -> np.ndarray:
    """The unit vectors of a table that holds them as bytes."""
    return _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), kind)
                 .reshape(table.num_rows, -1))


def fit(vectors: DataFrame, total: int) -> Forest:
    """Trees for ``total`` vectors, split on a sample chosen by a hash of their ids."""
    share = min(1.0, FIT_VECTORS / max(total, 1))
    chosen = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = chosen.select("vector").toArrow().column("vector").combine_chunks()
    forest, random = Forest(), np.random.default_rng(0)
    if len(sample):
        sample = _unit(sample.flatten().to_numpy().reshape(len(sample), -1))
        for _ in range(TREES):
            forest.roots.append(forest.grow(sample, max(8.0, LEAF_VECTORS * share), random))
    return forest


def _split_again(routed: DataFrame, kind: str) -> DataFrame | None:
    """The same vectors with all large leaves split once more; None if there are none."""
    leaf_vectors = LEAF_VECTORS
    placed = routed.select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    large = (placed.where("leaf >= 0").groupBy("leaf").agg(F.count(F.lit(1)).alias("total"))
             .where(F.col("total") > LARGE_LEAF)
             .withColumn("parts", F.ceil(F.col("total") / PART).cast("int")).checkpoint(eager=True))
    if large.isEmpty():
        return None

    def grow(key, table):
        leaf, total = (k.as_py() for k in key)
        tree, least = Forest(), max(8.0, leaf_vectors * table.num_rows / total)
        tree.roots.append(tree.grow(_unpacked(table, kind), least, np.random.default_rng(leaf)))
        return pa.table({"leaf": [leaf], "tree": [pickle.dumps(tree)]})

    def route(key, table, trees):
        within = pickle.loads(trees.column("tree")[0].as_py()).leaves(_unpacked(table, kind))
        names = {node: hash((key[0].as_py(), node)) & (1 << 62) - 1 for own in within for node in own}
        return pa.table({
            "vec_id": np.repeat(table.column("vec_id").to_numpy(), [len(own) for own in within]),
            "leaf": pa.array([~names[node] if node < 0 else names[node] for own in within for node in own],
                             pa.int64())})

    rows = placed.join(large, "leaf")
    chosen = F.pmod(F.xxhash64("leaf", "vec_id"), F.lit(1_000_000)) < F.lit(1e6 * LARGE_LEAF) / F.col("total")
    trees = (rows.where(chosen).select("leaf", "total", "vector").groupBy("leaf", "total")
             .applyInArrow(grow, "leaf long, tree binary").checkpoint(eager=True))
    trees = trees.join(large, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "tree")
    finer = (rows.select("leaf", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
                         "vec_id", "vector")
             .groupBy("leaf", "part").cogroup(trees.groupBy("leaf", "part"))
             .applyInArrow(route, "vec_id long, leaf long"))
    leaves = (placed.join(large, "leaf", "left_anti").select("vec_id", "leaf").unionByName(finer)
              .groupBy("vec_id").agg(F.collect_set("leaf").alias("leaves")))
    return routed.drop("leaves").join(leaves, "vec_id").checkpoint(eager=True)


def _met_before(leaves: list[list[int]], leaf: int) -> np.ndarray:
    """Which pairs share a leaf that comes before this one."""
    rows = np.repeat(np.arange(len(leaves)), [len(own) for own in leaves])
    flat = np.concatenate([np.asarray(own, np.int64) for own in leaves])
    earlier = flat < leaf
    rows, (names, column) = rows[earlier], np.unique(flat[earlier], return_inverse=True)
    met = np.zeros((len(leaves), len(leaves)), bool)
    for start in range(0, len(names), 4096):
        own = (column >= start) & (column < start + 4096)
        holds = np.zeros((len(leaves), min(4096, len(names) - start)), np.float32)
        holds[rows[own], column[own] - start] = 1
        met |= holds @ holds.T > 0
    return met


def _reached(links: np.ndarray) -> np.ndarray:
    """For each row the position of the first one that it reaches by links."""
    reached = np.arange(len(links))
    while True:
        nearer = np.minimum(reached, np.where(links, reached[None, :], len(links)).min(axis=1))
        nearer = nearer[nearer]
        if (nearer == reached).all():
            return reached
        reached = nearer


def _compare(forest: Forest, usable: DataFrame) -> DataFrame:
    """vec_id, other, n: links counted for vec_id in one leaf, and one that connects it."""
    element = usable.schema["vector"].dataType.elementType.simpleString()
    kind = "<f4" if element == "float" else "<f8"

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                values = np.array(batch.column("vector").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("copies"),
                     pa.array([v.tobytes() for v in values.astype(kind)], pa.binary()),
                     pa.array(forest.leaves(_unit(values)), pa.list_(pa.int64()))],
                    ["vec_id", "copies", "vector", "leaves"])

    def compare(key, table):
        leaf, one, other = (int(k.as_py()) for k in key)
        ids, own = table.column("vec_id").to_numpy(), table.column("own").to_numpy()
        unit = _unpacked(table, kind)
        links = unit @ unit.T >= MIN_COSINE
        np.fill_diagonal(links, False)
        if one != other:
            links &= own[:, None] != own[None, :]
        links &= ~_met_before(table.column("leaves").to_pylist(), leaf)
        n = links @ table.column("copies").to_numpy()
        return pa.table({"vec_id": ids[n > 0], "other": ids[_reached(links)][n > 0], "n": n[n > 0]})

    routed = (usable.mapInArrow(route, "vec_id long, copies long, vector binary, leaves array<long>")
              .checkpoint(eager=True))
    while (finer := _split_again(routed, kind)) is not None:
        routed = finer
    sizes = (routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
             .select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    placed = (routed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf")
              .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.withColumn("one", F.least("own", "with"))
            .withColumn("other", F.greatest("own", "with"))
            .select("leaf", "one", "other", "own", "vec_id", "copies", "vector", "leaves")
            .groupBy("leaf", "one", "other")
            .applyInArrow(compare, "vec_id long, other long, n long"))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept for every row.

    Vectors of the same length link when their cosine is ``MIN_COSINE`` or more.  Null and
    zero vectors and those with null or non-finite components link with nothing.  Each
    length has a forest of its own.  Equal vectors are compared once and all link with each other.
    Ids must be whole numbers and unique; a row without an id links with nothing.
    """
    work_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.when(usable, vector).alias("vector"))
    distinct = (rows.where("vector IS NOT NULL").groupBy("vector")
                .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
                .checkpoint(eager=True))
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where("count > 1").collect()
    found = vectors.sparkSession.createDataFrame([], "vec_id long, other long, n long")
    for length, total in lengths:
        alike = distinct.where(F.size("vector") == length)
        found = found.unionByName(_compare(fit(alike, total), alike))
    found = found.checkpoint(eager=True)
    components = connected_components(found, "vec_id", "other")
    results = (distinct.join(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
               .join(components, F.col("vec_id") == F.col("node"), "left")
               .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(results, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups in the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
