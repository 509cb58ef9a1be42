"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors are compared within their label by cosine. On unit vectors that is a
distance, so covering radii bound how near the members of two nodes can be.
Top nodes, fitted on a bounded sample, spread the vectors over tasks; pairs of
nodes too far apart are never brought together. Each task builds cover trees
(nested levels whose radii halve) over its two blocks and descends both at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.common import bound_batches
from comeback.llm.components import connected_components, local_roots
from comeback.sources.store import write_scratch

LEVELS = (0.25, 0.5, 1.0)
SLACK = 1e-9
PAIR_CHUNK = 1 << 16


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, "float64")
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _net(points: np.ndarray, radius: float, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart that cover all points, and the centre (by place) of each point."""
    centres, home = [], np.full(len(points), -1)
    reach = 1 - radius * radius / 2  # cosine at that distance
    while len(left := np.flatnonzero(home < 0)):
        near = points[left[:step]] @ points[left].T >= reach
        covered = np.zeros(len(left), bool)
        for i in range(len(near)):
            if not covered[i]:
                fresh = near[i] & ~covered
                fresh[i] = True
                home[left[fresh]] = len(centres)
                covered |= fresh
                centres.append(left[i])
    return np.array(centres), home


class CoverTree:
    """Levels from coarse to fine: the nodes' centres, covering radii and parents; ``leaf`` is each point's finest node.

    Coarse levels that would merge nothing are left out, so trees differ in depth.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.levels = points, []
        centres, below = np.arange(len(points)), np.arange(len(points))
        for radius in LEVELS:
            chosen, home = _net(points[centres], radius)
            if self.levels and len(chosen) > 0.9 * len(centres):
                break  # nothing left to merge: coarser levels would only repeat this one
            if self.levels:
                self.levels[-1][2] = home
            else:
                self.leaf = home
            centres, below = centres[chosen], home[below]
            reach = np.zeros(len(centres))
            np.maximum.at(reach, below, np.linalg.norm(points - points[centres[below]], axis=1))
            self.levels.append([centres, reach, np.zeros(len(centres), "int64")])
        self.levels.reverse()


def close_pairs(one: CoverTree, other: CoverTree, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points with a cosine of at least ``least_cosine``, found by descending both trees at once."""
    threshold = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + SLACK
    alive, depth = np.ones((1, 1), bool), max(len(one.levels), len(other.levels))
    root = [np.array([0]), np.array([2.0]), np.array([0])]  # covers all; the shallower tree waits there
    tops = ([root] * (depth - len(tree.levels)) + tree.levels for tree in (one, other))
    for (a, a_reach, a_parent), (b, b_reach, b_parent) in zip(*tops):
        reach = a_reach[:, None] + b_reach + threshold  # members are no nearer than this lets their centres be
        alive = _at_least(one.points[a], other.points[b], 1 - reach * reach / 2, alive[np.ix_(a_parent, b_parent)])
    return np.nonzero(_at_least(one.points, other.points, least_cosine, alive[np.ix_(one.leaf, other.leaf)]))


def _at_least(a: np.ndarray, b: np.ndarray, cosine: np.ndarray | float, alive: np.ndarray) -> np.ndarray:
    """Which of the ``alive`` pairs of unit vectors reach ``cosine``; a single matrix product if most are alive."""
    if 16 * np.count_nonzero(alive) > alive.size:
        return alive & (a @ b.T >= cosine)
    i, j = np.nonzero(alive)
    for k in range(0, len(i), PAIR_CHUNK):
        m, n = i[k : k + PAIR_CHUNK], j[k : k + PAIR_CHUNK]
        alive[m, n] = np.einsum("nd,nd->n", a[m], b[n]) >= (cosine[m, n] if isinstance(cosine, np.ndarray) else cosine)
    return alive


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.93, block_rows: int = 2048, sample_rows: int = 8192) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked when their labels are equal and not null and the cosine
    of their vectors is at least ``least_cosine``, in double precision. Vectors
    that are null, empty or zero, or hold a null or non-finite component, are
    linked with nothing, as are vectors of different lengths. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest vec_id
    reachable, and a row is kept if that is its own.

    Equal vectors are compared once. Rows that repeat a vec_id count one by one.
    Top nodes are fitted on about ``sample_rows`` vectors chosen by hash, and
    every vector is compared with all others that the bounds don't rule out.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = write_scratch(spark, classes, "vector-classes")

    links = write_scratch(spark, _links(classes, least_cosine, block_rows, sample_rows), "vector-links")
    found = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = classes.join(found, "node", "left").join(components, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    component = F.coalesce(F.when(usable, F.col("component")), F.col("vec_id"))
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.when(usable, F.col("links")), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _links(classes: DataFrame, least_cosine: float, block_rows: int, sample_rows: int) -> DataFrame:
    """For each linked ``node``: the rows linked with it in one block pair (``links``) and a node it is connected to (``root``)."""
    spark = classes.sparkSession
    threshold = float(np.sqrt(max(0.0, 2 - 2 * least_cosine))) + SLACK
    centres = _top_nodes(classes, block_rows, sample_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, far = np.full(len(batch), -1), np.zeros(len(batch))
            spaces: dict[tuple, list[int]] = {}
            embeddings = batch.column("embedding")
            for i, space in enumerate(zip(batch.column("label").to_pylist(), embeddings.value_lengths().to_pylist())):
                spaces.setdefault(space, []).append(i)
            for space, members in spaces.items():
                if space in centres:
                    names, points = centres[space]
                    own = unit(np.array(embeddings.take(pa.array(members)).to_pylist()))
                    cosine = own @ points.T
                    best = cosine.argmax(axis=1)
                    tops[members] = names[best]
                    far[members] = np.linalg.norm(own - points[best], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops), pa.array(far)], names=[*batch.schema.names, "top", "far"])

    placed = write_scratch(
        spark, classes.mapInArrow(place, f"label {classes.schema['label'].dataType.simpleString()}, embedding array<double>, node long, copies long, top long, far double"), "placed-vectors"
    )
    # The few spaces that the sample missed: one top node each, named by a hash below -1.
    top = F.when(F.col("top") >= 0, F.col("top")).otherwise(-2 - F.pmod(F.xxhash64("label", F.size("embedding")), F.lit(1 << 60)))
    placed = placed.withColumn("top", top)
    sizes = {r.top: r for r in placed.where("top >= 0").groupBy("top").agg(F.count("*").alias("rows"), F.max("far").alias("reach")).collect()}
    pairs = []
    for names, points in centres.values():
        for k, a in enumerate(names.tolist()):
            apart = np.linalg.norm(points - points[k], axis=1)
            pairs += [(a, b) for b, d in zip(names.tolist(), apart) if a in sizes and b in sizes and d <= sizes[a].reach + sizes[b].reach + threshold]
    near = spark.createDataFrame(pairs, "top long, partner long")
    near = near.unionByName(placed.where("top < 0").select("top", F.col("top").alias("partner")).distinct())
    blocks = placed.groupBy("top").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    near = near.join(blocks, "top").join(blocks.toDF("partner", "partner_blocks"), "partner")

    own, other = F.struct("top", "block"), F.struct(F.col("partner").alias("top"), F.col("partner_block").alias("block"))
    member = F.struct("node", "copies", "embedding")
    units = (
        placed.join(near, "top")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("partner_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partner_blocks") - 1)))
        .groupBy(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
        .agg(F.collect_list(F.when(own <= other, member)).alias("left"), F.collect_list(F.when(own > other, member)).alias("right"))
        .select((F.col("low") < F.col("high")).alias("cross"), "left", "right")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = [_members(batch.column(name)[row].values) for name in ("left", "right")]
                cross = batch.column("cross")[row].as_py()
                if not len(sides[0][0]) or cross and not len(sides[1][0]):
                    continue
                one = CoverTree(unit(sides[0][2]))
                i, j = close_pairs(one, CoverTree(unit(sides[1][2])) if cross else one, least_cosine)
                node, copies = (np.concatenate([side[k] for side in sides[: 1 + cross]]) for k in (0, 1))
                if cross:
                    j = j + len(sides[0][0])
                    i, j = np.concatenate([i, j]), np.concatenate([j, i])
                i, j = i[i != j], j[i != j]
                links, roots = np.bincount(i, copies[j], len(node)).astype("int64"), local_roots(len(node), i, j)
                joined = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[joined]), pa.array(links[joined]), pa.array(node[roots[joined]])], names=["node", "links", "root"]
                )

    return units.mapInArrow(compare, "node long, links long, root long")


def _members(values: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(values):
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros((0, 0))
    embeddings = values.field("embedding")
    return values.field("node").to_numpy(), values.field("copies").to_numpy(), embeddings.flatten().to_numpy().reshape(len(values), -1)


def _top_nodes(classes: DataFrame, block_rows: int, sample_rows: int) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """Names and centres of the top nodes of each (label, vector length), about one for every ``block_rows`` vectors.

    Each further centre is the sampled vector farthest from those before it, so
    the radius that covers the sample shrinks with every node.
    """
    total = max(1, classes.count())
    share = F.pmod(F.xxhash64("node", F.lit("top nodes")), F.lit(1_000_000)) < round(1e6 * min(1, sample_rows / total))
    spaces: dict[tuple, list] = {}
    for row in classes.where(share).select("label", "node", "embedding").orderBy("node").collect():
        spaces.setdefault((row.label, len(row.embedding)), []).append(row.embedding)
    tops, named = {}, 0
    for space, sample in spaces.items():
        points = unit(np.array(sample))
        wanted = min(len(points), -(-len(points) * max(1, total // sample_rows) // block_rows))
        chosen, apart = [0], np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < wanted and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, np.linalg.norm(points - points[chosen[-1]], axis=1))
        tops[space] = (np.arange(named, named + len(chosen)), points[chosen])
        named += len(chosen)
    return tops
