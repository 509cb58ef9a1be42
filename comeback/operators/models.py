"""Models on the feature table with Spark MLlib.

* Logistic regression (L2, no scaling) tuned over the inverse strength C by
  stratified 5-fold cross-validation on all feature rows; the kept fit uses all rows.
* Boosted trees (a classifier on the order-level label, a regressor on hours to
  the next order) fitted on the training part of a split; the number
  of rounds is chosen from the validation loss curve with a patience rule, and
  the kept model has exactly that many of the fitted trees.

Features are fixed by name before any helper column (split flag, weight, fold)
is added, and every fitted model is a ``PipelineModel`` whose first stage
assembles those names, so it can be stored and reloaded with its feature list.
"""

from __future__ import annotations

import math
import re
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark import SparkContext, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators import boosting
from comeback.operators.logistic import newton_fits, pack_rows

FEATURES_VEC = "features"
LABEL = "is_returning_customer"
# Tree models receive this in place of a missing previous gap, so one split isolates it.
TREE_MISSING_GAP = -1.0
DEFAULT_GAP_SENTINEL = 20000.0
# Boosting settings: at most 100 rounds of depth-6 trees with step 0.3.
MAX_ROUNDS = 100
TREE_DEPTH = 6
STEP_SIZE = 0.3
PATIENCE = 20
# Inverse regularisation strengths: ten values log-spaced from 1e-4 to 1e4.
C_GRID = [10.0 ** (-4 + 8 * i / 9) for i in range(10)]


def fill_gap(df: DataFrame, value: float, column: str = "time_since_last_order") -> DataFrame:
    """Replace a missing gap with ``value`` so models receive numbers."""
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), F.lit(float(value))))


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol=FEATURES_VEC, handleInvalid="error")


def positive_score(predictions: DataFrame) -> DataFrame:
    """Positive-class probability as ``score`` and the class as ``prediction`` (score > 0.5)."""
    score = vector_to_array(F.col("probability"))[1]
    return predictions.withColumn("score", score).withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0).cast("int")
    )


@dataclass
class BoostedFit:
    model: PipelineModel
    features: list[str]
    rounds: int
    curve: list[tuple[int, float, float]]


def patience_rounds(validation_loss: list[float], patience: int = PATIENCE) -> tuple[int, int]:
    """Best round b (earliest minimum, 1-based) and last evaluated round R.

    Rounds are examined in order; evaluation stops once ``patience`` rounds pass
    without beating the best, so R = min(len, b + patience).
    """
    best, best_loss, last = 1, math.inf, 0
    for r, loss in enumerate(validation_loss, start=1):
        last = r
        if loss < best_loss:
            best, best_loss = r, loss
        if r - best >= patience:
            break
    return best, last


@dataclass
class BoostedTrees:
    """Settings of a boosted model of depth-6 trees; ``weight`` names the column of row weights, if any."""

    kind: str
    rounds: int
    weight: str | None
    seed: int
    label: str

    def fit(self, train: DataFrame) -> GBTClassificationModel | GBTRegressionModel:
        """All rounds on rows with a feature vector, as an MLlib model."""
        return self.fit_watched(train, None, self.rounds)[0]

    def fit_watched(
        self, train: DataFrame, valid: DataFrame | None, patience: int, features: str | list[str] = FEATURES_VEC
    ) -> tuple[GBTClassificationModel | GBTRegressionModel, list[tuple[float, float]]]:
        """As ``fit``, up to the round at which the patience rule stops on ``valid``; also the mean losses per round."""

        def enough(losses: list[float]) -> bool:
            best, last = patience_rounds(losses, patience)
            return valid is not None and last - best >= patience

        trees, codes, losses = boosting.boost(
            train, valid, self.kind, self.rounds, TREE_DEPTH, STEP_SIZE, self.seed, enough, features, self.label, self.weight
        )
        fitted = [boosting.mllib_tree(tree, codes) for tree in trees]
        return boosted_model(self.kind, fitted, [1.0] + [STEP_SIZE] * (len(trees) - 1), len(codes.borders)), losses


def _boosted(kind: str, rounds: int, weighted: bool, seed: int, label: str) -> BoostedTrees:
    return BoostedTrees(kind, rounds, "weight" if weighted else None, seed, label)


def fit_boosted(
    train: DataFrame,
    valid: DataFrame,
    features: list[str],
    kind: str = "classifier",
    label: str = LABEL,
    weighted: bool = False,
    seed: int = 42,
    max_rounds: int = MAX_ROUNDS,
    patience: int = PATIENCE,
) -> BoostedFit:
    """Fit boosted trees on ``train`` with rounds chosen on ``valid`` by the patience rule.

    The losses on both parts are known after every round (mean log-loss for the
    classifier, mean squared error for the regressor, rows unweighted), so the
    fit ends as soon as the rule stops. The kept model has the first trees, as
    many as the best round says.
    """
    asm = assembler(features)
    learner = _boosted(kind, max_rounds, weighted, seed, label)
    full, losses = learner.fit_watched(train, valid, patience, features)
    best, _ = patience_rounds([loss for _, loss in losses], patience)
    curve = [(r, *pair) for r, pair in enumerate(losses, start=1)]
    return BoostedFit(PipelineModel(stages=[asm, first_trees(full, best)]), features, best, curve)


def first_trees(model: GBTClassificationModel | GBTRegressionModel, rounds: int) -> GBTClassificationModel | GBTRegressionModel:
    """The boosted model as it was after ``rounds`` rounds."""
    kind = "classifier" if isinstance(model, GBTClassificationModel) else "regressor"
    cut = boosted_model(kind, model._java_obj.trees()[:rounds], model.treeWeights[:rounds], model.numFeatures)
    return model._copyValues(cut)


def boosted_model(kind: str, trees: list, weights: list[float], features: int) -> GBTClassificationModel | GBTRegressionModel:
    """The MLlib model that adds up these regression trees of Spark's, each times its weight."""
    gateway = SparkContext._active_spark_context._gateway
    ml = gateway.jvm.org.apache.spark.ml
    fitted = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    shares = gateway.new_array(gateway.jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        fitted[i], shares[i] = tree, float(weight)
    uid = f"GBT_{uuid.uuid4().hex[:12]}"
    if kind == "classifier":
        return GBTClassificationModel(ml.classification.GBTClassificationModel(uid, fitted, shares, features, 2))
    return GBTRegressionModel(ml.regression.GBTRegressionModel(uid, fitted, shares, features))


def split_counts(model: PipelineModel, features: list[str]) -> list[tuple[str, int]]:
    """Number of split nodes testing each feature across the trees of a boosted model.

    The fitted trees are read from their printed form (one ``If (feature i ...``
    line per split node); unused features are absent.
    """
    trees = model.stages[-1].trees
    counts: dict[int, int] = {}
    pattern = re.compile(r"If \(feature (\d+) ")
    for tree in trees:
        for idx in pattern.findall(tree.toDebugString):
            counts[int(idx)] = counts.get(int(idx), 0) + 1
    return sorted(((features[i], n) for i, n in counts.items()), key=lambda x: (-x[1], x[0]))


def internal_nodes(model: PipelineModel) -> int:
    """Split nodes across all trees: (nodes - 1) / 2 per binary tree."""
    return sum((t.numNodes - 1) // 2 for t in model.stages[-1].trees)


@dataclass
class LogisticFit:
    model: PipelineModel
    features: list[str]
    grid: list[tuple[float, float, bool]]


def fit_logistic_cv(
    table: DataFrame,
    features: list[str],
    fold_col: str = "fold",
    folds: int = 5,
    c_values: list[float] | None = None,
    max_iter: int = 100,
) -> LogisticFit:
    """L2 logistic regression tuned over C by cross-validation on a fold column.

    The penalty is that of a solver that weights the summed loss by C; features
    are not standardised. All strengths are first fitted on all rows. The fits
    that leave out a fold start from there, so they need few steps. Every step
    reads the rows once for all fits. The best C has the highest mean accuracy,
    the smallest C on ties; its fit on all rows is kept.
    """
    grid_c = c_values or C_GRID
    strengths = np.array(grid_c, dtype="float64")
    blocks = pack_rows(table, features, LABEL, fold_col).persist(StorageLevel.MEMORY_AND_DISK)
    whole, _ = newton_fits(blocks, strengths, np.full(len(grid_c), -1), np.zeros((len(grid_c), len(features) + 1)), max_iter)
    held_out = np.tile(np.arange(folds), len(grid_c))
    _, right = newton_fits(blocks, np.repeat(strengths, folds), held_out, np.repeat(whole, folds, axis=0), max_iter)
    blocks.unpersist()
    metrics = right.reshape(-1, folds).mean(axis=1)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -grid_c[i]))
    rows = [(float(c), float(m), i == best) for i, (c, m) in enumerate(zip(grid_c, metrics))]
    return LogisticFit(PipelineModel(stages=[assembler(features), logistic_model(whole[best])]), features, rows)


def logistic_model(weights: np.ndarray) -> LogisticRegressionModel:
    """A binary logistic model with these weights, the intercept first."""
    gateway = SparkContext._active_spark_context._gateway
    values = gateway.new_array(gateway.jvm.double, len(weights) - 1)
    for i, weight in enumerate(weights[1:]):
        values[i] = float(weight)
    uid = f"LogisticRegression_{uuid.uuid4().hex[:12]}"
    coefficients = gateway.jvm.org.apache.spark.ml.linalg.DenseVector(values)
    return LogisticRegressionModel(gateway.jvm.org.apache.spark.ml.classification.LogisticRegressionModel(uid, coefficients, float(weights[0])))
