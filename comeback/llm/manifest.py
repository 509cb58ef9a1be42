"""A Merkle manifest of a corpus: one hash that fixes every row, and proofs that a row belongs to it.

The rows of a source, in the order of their ids, are the leaves of a tree in
which every three neighbours make a node of the next level. The tops of these
trees are the leaves of one more tree, whose top is the root.

Trees are built and proved in blocks of neighbouring leaves. For proofs, each
block works out the fewest nodes that it can't make from its own leaves, fetches
them in one join and makes the rest itself, so that its leaves share all the
nodes their proofs have in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.sources.store import write_scratch

FAN = 3
BLOCK_LEVELS = 8  # a block has up to 3 ** 8 = 6561 leaves
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
CORPUS = ""  # the tree over the sources; those of the sources have other names

Node = tuple[int, int]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its number of bytes, a colon and itself, a null as a minus sign."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def numbered(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their ``position`` in their group, from 0, and the group's ``size``.

    Rows are sorted over all tasks and stored; each stored part then needs only
    the number of rows that its groups have in earlier parts.
    """
    spark = rows.sparkSession
    placed = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    # The lower 33 bits count the rows of a part.
    place = F.monotonically_increasing_id()
    placed = write_scratch(spark, placed.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), name)
    runs = placed.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    whole = Window.partitionBy(group)
    before = F.sum("count").over(whole.orderBy("part")) - F.col("count")
    runs = runs.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("count").over(whole).alias("size"))
    return placed.join(runs, [group, "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def widths(size: int) -> list[int]:
    """Number of nodes on each level of a tree with ``size`` leaves, up to its top."""
    found = [size]
    while found[-1] > 1:
        found.append(-(-found[-1] // FAN))
    return found


def parents(nodes: dict[int, str]) -> dict[int, str]:
    """The next level's nodes; all nodes under them must be given."""
    runs: dict[int, list[str]] = {}
    for place in sorted(nodes):
        runs.setdefault(place // FAN, []).append(nodes[place])
    return {place: digest(run) for place, run in runs.items()}


def missing_nodes(leaves: set[int], size: int) -> Iterator[Node]:
    """The fewest nodes (level, place) that, with the given leaves of a tree, make the proofs of all of them."""
    for level, width in enumerate(widths(size)[:-1]):
        above = {place // FAN for place in leaves}
        yield from ((level, place) for up in above for place in range(up * FAN, min(up * FAN + FAN, width)) if place not in leaves)
        leaves = above


def siblings(place: int, width: int) -> tuple[range, range]:
    """Places before and after ``place`` that share its parent."""
    first = place - place % FAN
    return range(first, place), range(place + 1, min(first + FAN, width))


def grow(leaves: DataFrame, name: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """All nodes of the trees with the given leaves: ``tree``, ``level``, ``place``, ``hash``; leaves are level 0.

    ``leaves`` has ``tree``, ``position``, ``size`` and ``hash``. A round of
    shuffling adds ``block_levels`` levels.
    """
    spark = leaves.sparkSession
    step = FAN**block_levels

    def build(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        level, width = block.column("level")[0].as_py(), block.column("width")[0].as_py()
        nodes, found = dict(zip(block.column("place").to_pylist(), block.column("hash").to_pylist())), []
        for up in range(1, block_levels + 1):
            if width == 1:
                break
            nodes, width = parents(nodes), -(-width // FAN)
            found += [(level + up, place, width, node) for place, node in nodes.items()]
        columns = list(zip(*found)) or [[]] * 4
        types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array([key[0].as_py()] * len(found), "string"), *map(pa.array, columns, types)], names=["tree", "level", "place", "width", "hash"])

    made = [leaves.select("tree", F.lit(0).alias("level"), F.col("position").alias("place"), F.col("size").alias("width"), "hash")]
    widest, level = leaves.agg(F.max("size")).first()[0] or 1, 0
    while widest > 1:
        base = made[-1].where((F.col("level") == level) & (F.col("width") > 1))
        blocks = base.groupBy("tree", F.floor(F.col("place") / step).alias("block"))
        made.append(write_scratch(spark, blocks.applyInArrow(build, "tree string, level int, place long, width long, hash string"), f"{name}-{level}"))
        widest, level = -(-widest // step), level + block_levels
    nodes = made[0]
    for more in made[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def corpus_manifest(docs: DataFrame, carried: Sequence[Column] = (), block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """The leaves of ``docs`` and all nodes of their trees.

    Leaves have ``doc_id``, ``tree``, ``position`` and ``size`` (the leaf's place
    among the rows of its source), ``source_position`` and ``sources`` (the same
    for its source), ``hash`` and the ``carried`` columns. Nodes are as ``grow`` returns them; the root
    is the top of tree CORPUS.

    Rows without an id come first in their source; rows that repeat an id are
    leaves of their own, ordered by hash. A null source comes first and is not
    the empty one. Columns beyond LEAF_COLUMNS change nothing.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree")  # sorts like the source, null first
    hashed = write_scratch(spark, docs.select(F.col("doc_id").cast("long"), tree, row_digest(*map(F.col, LEAF_COLUMNS)).alias("hash"), *carried), "manifest-rows")
    leaves = numbered(hashed, "tree", [F.col("doc_id").asc_nulls_first(), F.col("hash")], "manifest-leaves")
    nodes = grow(leaves, "manifest-nodes", block_levels)
    tops = nodes.where("width = 1").select(F.lit(CORPUS).alias("corpus"), F.col("tree").alias("source_tree"), "hash")
    tops = numbered(tops, "corpus", [F.col("source_tree")], "manifest-tops")
    over = grow(tops.select(F.col("corpus").alias("tree"), "position", "size", "hash"), "manifest-top-nodes", block_levels)
    places = tops.select(F.col("source_tree").alias("tree"), F.col("position").alias("source_position"), F.col("size").alias("sources"))
    return leaves.join(places, "tree"), nodes.unionByName(over)


def prove(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves``, all of a manifest's or any part of them, with the ``subroot`` of their source, the ``root`` and their ``proof``.

    A proof has the hashes of the leaf's siblings, then of its parent's, and so
    on up to the root, left to right, joined without a separator.
    """
    placed = leaves.withColumn("block", F.floor(F.col("position") / FAN**block_levels))
    keys, columns = ["tree", "block"], leaves.columns

    def ask(key: tuple[pa.Scalar, ...], held: pa.Table) -> pa.Table:
        tree, number = key[0].as_py(), key[1].as_py()
        size, source, sources = (held.column(name)[0].as_py() for name in ("size", "source_position", "sources"))
        wanted = [(tree, *node) for node in missing_nodes(set(held.column("position").to_pylist()), size)]
        wanted += [(CORPUS, *node) for node in missing_nodes({source}, sources)]
        nodes = [pa.array(column, kind) for column, kind in zip(list(zip(*wanted)) or [[]] * 3, (pa.string(), pa.int32(), pa.int64()))]
        block = [pa.array([tree] * len(wanted), "string"), pa.array([number] * len(wanted), "int64")]
        return pa.table(block + nodes, names=["for_tree", "for_block", "tree", "level", "place"])

    def expand(key: tuple[pa.Scalar, ...], held: pa.Table, fetched: pa.Table) -> pa.Table:
        size, source, sources = (held.column(name)[0].as_py() for name in ("size", "source_position", "sources"))
        given: dict[tuple[bool, int], dict[int, str]] = {}
        for tree, level, place, node in zip(*(fetched.column(name).to_pylist() for name in ("tree", "level", "place", "hash"))):
            given.setdefault((tree == CORPUS, level), {})[place] = node

        def climb(nodes: dict[int, str], width: int, over: bool) -> tuple[list[dict[int, str]], str]:
            levels = []
            for level, _ in enumerate(widths(width)[:-1]):
                levels.append(nodes | given.get((over, level), {}))
                nodes = parents(levels[-1])
            return levels, next(iter(nodes.values()))

        inner, subroot = climb(dict(zip(held.column("position").to_pylist(), held.column("hash").to_pylist())), size, False)
        outer, root = climb({source: subroot}, sources, True)

        def ending(place: int, level: int, levels: list[dict[int, str]], width: int, after: str, known: dict[Node, str]) -> str:
            """The proof of a node, from its own siblings up; nodes above are shared."""
            if level == len(levels):
                return after
            if (level, place) not in known:
                near = "".join(levels[level][other] for side in siblings(place, width) for other in side)
                known[level, place] = near + ending(place // FAN, level + 1, levels, -(-width // FAN), after, known)
            return known[level, place]

        shared, known = ending(source, 0, outer, sources, "", {}), {}
        positions = held.column("position").to_pylist()
        proofs = [ending(place, 0, inner, size, shared, known) for place in positions]
        same = [held.column(name) for name in columns]
        return pa.table([*same, pa.array([subroot] * len(proofs)), pa.array([root] * len(proofs)), pa.array(proofs, "string")], names=[*columns, "subroot", "root", "proof"])

    asked = placed.groupBy(*keys).applyInArrow(ask, "for_tree string, for_block long, tree string, level int, place long")
    fetched = asked.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema) + ", subroot string, root string, proof string"
    return placed.groupBy(*keys).cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(expand, schema)


def fold(leaf: str, proof: str, place: int, size: int, source_position: int, sources: int) -> str:
    """The root that follows from a leaf and its proof."""
    at, width = 0, len(leaf)
    for place, size in ((place, size), (source_position, sources)):
        for count in widths(size)[:-1]:
            left, right = siblings(place, count)
            middle, end = at + width * len(left), at + width * (len(left) + len(right))
            leaf = digest([proof[at:middle], leaf, proof[middle:end]])
            at, place = end, place // FAN
    return leaf


def folded_roots(proved: DataFrame, claimed: str = "hash") -> DataFrame:
    """``proved`` with ``folded_root``, the root that follows from the leaf hash in column ``claimed`` and the proof.

    The row that the hash was made from is unchanged if this is the manifest's root.
    """
    columns = [claimed, "proof", "position", "size", "source_position", "sources"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [fold(*row) for row in zip(*(batch.column(name).to_pylist() for name in columns))]
            yield batch.append_column("folded_root", pa.array(roots, "string"))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in proved.schema) + ", folded_root string"
    return proved.mapInArrow(check, schema)
