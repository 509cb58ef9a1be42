"""Gradient-boosted regression trees for tables of any length.

The rules are those of MLlib's boosted trees: at most 32 value ranges per
feature, variance as impurity, and each tree fits the negative slope of the
loss. Here the table is cut into value ranges once and kept as small integers.
Each level of a tree then takes one pass that adds up weights and slopes per
node and range, and the losses on training and validation rows come from the
same passes, so that boosting can stop at any round.

Features with few ranges share a code, their cells being added up together;
a feature's own sums are taken from the cells afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
# Borders between ranges come from about this many random rows, as in MLlib.
BORDER_ROWS = 10_000
# Features share a code while their ranges make at most this many cells.
MAX_CELLS = 1024
BLOCK_ROWS = 1 << 17
PARTITION_ROWS = 1 << 22  # about 160 MB
SLICE_ROWS = 1 << 13
# Beyond this many partitions, sums are merged by tasks before they reach the driver.
DIRECT_SUMS = 64


@dataclass
class Block:
    """Some rows: shared codes (one line per group of features), target, weight (None: all 1) and prediction so far."""

    held_out: bool
    codes: np.ndarray
    target: np.ndarray
    weight: np.ndarray | None
    predicted: np.ndarray


@dataclass
class Tree:
    """Nodes by level from the root, left to right; ``feature`` is -1 where a node isn't split."""

    feature: list[np.ndarray]
    border: list[np.ndarray]
    gain: list[np.ndarray]
    weight: list[np.ndarray]
    mean: list[np.ndarray]

    def leaf_means(self) -> np.ndarray:
        """The prediction at each place of the last level; rows of an earlier leaf always go left."""
        means = self.mean[0]
        for feature, below in zip(self.feature, self.mean[1:]):
            means = np.column_stack([np.where(feature < 0, means, below[::2]), below[1::2]]).ravel()
        return means


def value_borders(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Borders between at most ``MAX_RANGES`` ranges of about equal weight; between all values if they are few."""
    distinct, place = np.unique(values, return_inverse=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= MAX_RANGES:
        return middles
    reached = np.cumsum(np.bincount(place, weights))
    stride = reached[-1] / MAX_RANGES
    found, target = [], stride
    for i, middle in enumerate(middles):
        if abs(reached[i] - target) < abs(reached[i + 1] - target):
            found.append(middle)
            target += stride
    return np.array(found)


class Codes:
    """Which features share a code, and how a code is made from their ranges."""

    def __init__(self, borders: list[np.ndarray]):
        self.borders, self.cells = borders, []
        self.group, self.stride = np.zeros(len(borders), int), np.ones(len(borders), int)
        for feature in sorted(range(len(borders)), key=lambda f: -len(borders[f])):
            ranges = len(borders[feature]) + 1
            fitting = [g for g, cells in enumerate(self.cells) if cells * ranges <= MAX_CELLS]
            if not fitting:
                self.cells.append(1)
            group = fitting[0] if fitting else len(self.cells) - 1
            self.group[feature], self.stride[feature] = group, self.cells[group]
            self.cells[group] *= ranges

    def encode(self, values: np.ndarray) -> np.ndarray:
        codes = np.zeros((len(self.cells), len(values)), "uint16")
        for feature, borders in enumerate(self.borders):
            if len(borders):
                column = np.ascontiguousarray(values[:, feature])
                ranges = column > borders[0] if len(borders) == 1 else np.searchsorted(borders, column)
                codes[self.group[feature]] += ranges.astype("uint16") * np.uint16(self.stride[feature])
        return codes

    def places(self, codes: np.ndarray, tree: Tree) -> np.ndarray:
        """Each row's place at the level below the last split one."""
        place, cell, lookups = np.zeros(codes.shape[1], int), np.arange(MAX_CELLS), []
        for feature, border in zip(tree.feature, tree.border):
            ranges = np.array([len(self.borders[f]) + 1 for f in feature])
            right = cell // self.stride[feature][:, None] % ranges[:, None] > border[:, None]
            lookups.append((self.group[feature], (right & (feature >= 0)[:, None]).ravel().astype(int)))
        # Few rows at a time stay in the processor's cache for all levels.
        for start in range(0, len(place), SLICE_ROWS):
            part, at = np.ascontiguousarray(codes[:, start : start + SLICE_ROWS]), place[start : start + SLICE_ROWS]
            row, flat = np.arange(len(at)), part.ravel()
            for group, right in lookups:
                found = flat.take((group * len(at)).take(at) + row)
                at[:] = 2 * at + right.take(at * MAX_CELLS + found)
        return place

    def per_range(self, sums: list[np.ndarray], feature: int) -> np.ndarray:
        """Sums by kind, node and range of one feature, from the sums of its group's cells."""
        ranges, stride = len(self.borders[feature]) + 1, self.stride[feature]
        cells = sums[self.group[feature]]
        return cells.reshape(*cells.shape[:2], -1, ranges, stride).sum(axis=(2, 4))


def _slope(kind: str, target: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """What the next tree fits: the negative slope of the loss."""
    if kind == "classifier":
        return 4 * target / (1 + np.exp(np.clip(2 * target * predicted, -700, 700)))
    return 2 * (target - predicted)


def _loss(kind: str, target: np.ndarray, predicted: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, -2 * target * predicted) if kind == "classifier" else (target - predicted) ** 2))


def _packed(rows: DataFrame, codes: Codes, held_out: bool) -> DataFrame:
    """The rows of ``_numbers`` as codes, targets and weights of some thousand rows each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values, target, weight = _arrays(batch)
                columns = [pa.array([column.tobytes()], "binary") for column in (codes.encode(values), target, weight)]
                yield pa.RecordBatch.from_arrays(columns, names=["codes", "target", "weight"])

    return rows.mapInArrow(pack, "codes binary, target binary, weight binary").withColumn("held_out", F.lit(held_out))


def _blocks(packed: DataFrame, codes: Codes, kind: str, weighted: bool, parts: int) -> RDD:
    """The rows of ``_packed`` as blocks, dealt evenly over ``parts`` partitions.

    Every level of every tree reads all partitions, and starting a task takes as
    long as reading very many rows; so there are few, whatever the files.
    """

    def block(held_out: bool, rows: list) -> Block:
        target = np.concatenate([np.frombuffer(row.target) for row in rows])
        shared = np.concatenate([np.frombuffer(row.codes, "uint16").reshape(len(codes.cells), -1) for row in rows], axis=1)
        weight = np.concatenate([np.frombuffer(row.weight) for row in rows]) if weighted and not held_out else None
        target = 2 * target - 1 if kind == "classifier" else target
        return Block(held_out, shared, target, weight, np.zeros(len(target)))

    def join(rows: Iterator) -> Iterator[Block]:
        waiting, sizes = {False: [], True: []}, {False: 0, True: 0}
        for row in rows:
            waiting[row.held_out].append(row)
            sizes[row.held_out] += len(row.target) // 8
            if sizes[row.held_out] >= BLOCK_ROWS:
                yield block(row.held_out, waiting[row.held_out])
                waiting[row.held_out], sizes[row.held_out] = [], 0
        for held_out, left in waiting.items():
            if left:
                yield block(held_out, left)

    return packed.repartition(parts).rdd.mapPartitions(join)


def _partitions(rows: int, cores: int) -> int:
    """As few partitions as keep all cores busy with at most ``PARTITION_ROWS`` rows each."""
    return cores * max(1, math.ceil(rows / (cores * PARTITION_ROWS)))


def _arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature values (one line per row), targets and weights of some rows of ``_numbers``."""
    columns = [column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column for column in batch.columns]
    *values, target, weight = columns
    if pa.types.is_list(values[0].type):
        found = values[0].flatten().to_numpy(zero_copy_only=False).reshape(len(target), -1)
    else:
        found = np.stack([value.to_numpy(zero_copy_only=False) for value in values]).T
    if np.isnan(found).any():
        raise ValueError("a feature is null or not a number")
    return found, target.to_numpy(zero_copy_only=False), weight.to_numpy(zero_copy_only=False)


def _merged(parts: RDD) -> tuple[np.ndarray, list[np.ndarray]]:
    def add(a, b):
        return a[0] + b[0], [x + y for x, y in zip(a[1], b[1])]

    return parts.treeReduce(add, depth=1 if parts.getNumPartitions() <= DIRECT_SUMS else 2)


def _root_sums(blocks: RDD, codes: Codes, kind: str, first: bool) -> tuple[np.ndarray, list[np.ndarray]]:
    """Losses and row counts of training and held-out rows; weights and slopes of all training rows per cell."""
    return _add_up(blocks, codes, Tree([], [], [], [], []), np.array([True]), kind, first)


def _level_sums(blocks: RDD, codes: Codes, tree: Tree, above: list[np.ndarray], kind: str, first: bool) -> list[np.ndarray]:
    """Weights and slopes per node of the next level and cell.

    Only rows of the lighter child of each split node are added up; what they
    leave of their parent's sums, ``above``, is the other child's.
    """
    left, right = tree.weight[-1].reshape(-1, 2).T
    counted = np.column_stack([left <= right, left > right]) & (tree.feature[-1] >= 0)[:, None]
    lighter = _add_up(blocks, codes, tree, counted.ravel(), kind, first)[1]
    sums = []
    for whole, part in zip(above, lighter):
        both = np.where(counted[None, :, :, None], part[:, :, None], (whole - part)[:, :, None])
        sums.append(both.reshape(2, len(tree.weight[-1]), -1))
    return sums


def _add_up(blocks: RDD, codes: Codes, tree: Tree, counted: np.ndarray, kind: str, first: bool) -> tuple[np.ndarray, list[np.ndarray]]:
    """Losses if the tree is still empty, and sums over the rows at ``counted`` places, one line for each pair of places."""
    nodes = (len(counted) + 1) // 2

    def add_up(part: Iterator[Block]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        losses, sums = np.zeros((2, 2)), [np.zeros((2, nodes * cells)) for cells in codes.cells]
        for block in part:
            if not tree.feature:
                losses[int(block.held_out)] += _loss(kind, block.target, block.predicted), len(block.target)
            if block.held_out:
                continue
            block_codes, target, weight, predicted, node = block.codes, block.target, block.weight, block.predicted, 0
            if tree.feature:
                place = codes.places(block_codes, tree)
                rows = np.flatnonzero(counted.take(place))
                node, target, predicted = place.take(rows) // 2, target.take(rows), predicted.take(rows)
                block_codes, weight = block_codes.take(rows, axis=1), None if weight is None else weight.take(rows)
            slope = target if first else _slope(kind, target, predicted)
            slope = slope if weight is None else slope * weight
            for cells, code, total in zip(codes.cells, block_codes, sums):
                index = node * cells + code
                total[0] += np.bincount(index, weight, len(total[0]))
                total[1] += np.bincount(index, slope, len(total[1]))
        yield losses, [total.reshape(2, nodes, -1) for total in sums]

    return _merged(blocks.mapPartitions(add_up))


def _split_nodes(codes: Codes, sums: list[np.ndarray], open_nodes: np.ndarray, tree: Tree) -> np.ndarray:
    """Add a level to the tree: the border with the highest gain for each open node; returns which children are open."""
    weight, slope = sums[0].sum(axis=2)
    nodes = len(weight)
    best = {name: np.zeros(nodes) for name in ("gain", "left_weight", "left_slope")}
    feature, border = np.full(nodes, -1), np.zeros(nodes, int)
    with np.errstate(divide="ignore", invalid="ignore"):
        own = slope**2 / weight
        for candidate, borders in enumerate(codes.borders):
            if not len(borders):
                continue
            left_weight, left_slope = np.cumsum(codes.per_range(sums, candidate), axis=2)[:, :, :-1]
            right_weight, right_slope = weight[:, None] - left_weight, slope[:, None] - left_slope
            explained = left_slope**2 / left_weight + right_slope**2 / right_weight
            # Rounding alone is no gain, nor is a side without rows.
            least = 1e-12 * np.maximum(weight[:, None], explained)
            filled = (left_weight > 1e-9 * weight[:, None]) & (right_weight > 1e-9 * weight[:, None])
            gain = np.where(filled & (explained - own[:, None] > least), explained - own[:, None], 0)
            at = np.argmax(gain, axis=1)
            node = np.arange(nodes)
            better = open_nodes & (gain[node, at] > best["gain"] * (1 + 1e-12))
            feature[better], border[better] = candidate, at[better]
            for name, found in (("gain", gain), ("left_weight", left_weight), ("left_slope", left_slope)):
                best[name][better] = found[node, at][better]
        split = feature >= 0
        weights = np.column_stack([best["left_weight"], weight - best["left_weight"]]).ravel()
        slopes = np.column_stack([best["left_slope"], slope - best["left_slope"]]).ravel()
        if not tree.mean:
            tree.mean.append(slope / weight)
            tree.weight.append(weight)
        tree.gain.append(np.where(split, best["gain"] / weight, 0))
        tree.mean.append(np.where(np.repeat(split, 2), slopes / weights, 0))
    tree.feature.append(feature)
    tree.border.append(border)
    tree.weight.append(weights)
    return np.repeat(split, 2)


def _numbers(rows: DataFrame, features: str | list[str], label: str, weight: str | None) -> DataFrame:
    """Features, target and weight as numbers. Plain columns reach the tasks several times faster than vectors."""
    weights = F.col(weight).cast("double") if weight else F.lit(1.0)
    if isinstance(features, str):
        values = [vector_to_array(features).alias("values")]
    else:
        values = [F.col(name).cast("double").alias(f"value_{i}") for i, name in enumerate(features)]
    return rows.select(*values, F.col(label).cast("double").alias("target"), weights.alias("weight"))


def boost(
    train: DataFrame,
    valid: DataFrame | None,
    kind: str,
    rounds: int,
    depth: int,
    step: float,
    seed: int,
    enough: Callable[[list[float]], bool] = lambda losses: False,
    features: str | list[str] = "features",
    label: str = "label",
    weight: str | None = None,
) -> tuple[list[Tree], Codes, list[tuple[float, float]]]:
    """Grow up to ``rounds`` trees on ``train``; the first counts whole, each other one ``step``.

    ``features`` names a column of vectors or the columns of numbers themselves.
    Also returns the mean loss on both parts after each round, rows unweighted:
    log-loss for a classifier, squared error for a regressor. Boosting ends
    early once ``enough`` says so of the validation losses.
    """
    known = _numbers(train, features, label, weight)
    rows = known.count()
    if not rows:
        raise ValueError("no rows to fit on")
    sampled = known.sample(BORDER_ROWS / rows, seed) if rows > BORDER_ROWS else known
    values, _, weights = _arrays(sampled.toArrow())
    codes = Codes([value_borders(column, weights) for column in values.T])
    packed, watched = _packed(known, codes, False), 0
    if valid is not None:
        others = _numbers(valid, features, label, None)
        packed, watched = packed.union(_packed(others, codes, True)), others.count()
    parts = _partitions(rows + watched, SparkContext._active_spark_context.defaultParallelism)
    state = _blocks(packed, codes, kind, weight is not None, parts)
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    losses: list[tuple[float, float]] = []
    while True:
        tree = Tree([], [], [], [], [])
        found, sums = _root_sums(state, codes, kind, not trees)
        if trees:
            former.unpersist()
            scale = 2 if kind == "classifier" else 1
            losses.append(tuple(float(loss / count) if count else math.nan for loss, count in found))
            if len(trees) == rounds or enough([loss for _, loss in losses]):
                break
        open_nodes = _split_nodes(codes, sums, np.array([True]), tree)
        while open_nodes.any() and len(tree.feature) < depth:
            sums = _level_sums(state, codes, tree, sums, kind, not trees)
            open_nodes = _split_nodes(codes, sums, open_nodes, tree)
        former, state = state, state.map(_advance(codes, tree, step if trees else 1.0)).persist(StorageLevel.MEMORY_AND_DISK)
        trees.append(tree)
    state.unpersist()
    return trees, codes, losses


def _advance(codes: Codes, tree: Tree, share: float) -> Callable[[Block], Block]:
    means = share * tree.leaf_means()

    def advance(block: Block) -> Block:
        return Block(block.held_out, block.codes, block.target, block.weight, block.predicted + means.take(codes.places(block.codes, tree)))

    return advance


def mllib_tree(tree: Tree, codes: Codes):
    """The tree as MLlib's regression tree. Sums of squares and plain row counts aren't kept."""
    gateway = SparkContext._active_spark_context._gateway
    ml, impurity = gateway.jvm.org.apache.spark.ml, gateway.jvm.org.apache.spark.mllib.tree.impurity

    def node(level: int, place: int):
        mean, weight = float(tree.mean[level][place]), float(tree.weight[level][place])
        stats = gateway.new_array(gateway.jvm.double, 3)
        stats[0], stats[1], stats[2] = weight, mean * weight, math.nan
        kept = impurity.VarianceCalculator(stats, -1)
        if level == len(tree.feature) or tree.feature[level][place] < 0:
            return ml.tree.LeafNode(mean, math.nan, kept)
        feature = int(tree.feature[level][place])
        split = ml.tree.ContinuousSplit(feature, float(codes.borders[feature][tree.border[level][place]]))
        children = node(level + 1, 2 * place), node(level + 1, 2 * place + 1)
        return ml.tree.InternalNode(mean, math.nan, float(tree.gain[level][place]), *children, split, kept)

    uid = gateway.jvm.org.apache.spark.ml.util.Identifiable.randomUID("dtr")
    return ml.regression.DecisionTreeRegressionModel(uid, node(0, 0), len(codes.borders))
