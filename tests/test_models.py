"""Models learn a planted signal; early stopping and split counts obey their rules."""

import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from comeback.operators import evaluation as ev
from comeback.operators import boosting, models
from comeback.plans import model_jobs
from comeback.plans.feature_jobs import materialize_features
from tests.compare import data_dir


def _planted(spark, customers=600):
    """Made-up customers: loyal ones order often and pay more (label 1), lapsing ones do not."""
    rows = []
    for i in range(customers):
        h = int(hashlib.sha256(str(i).encode()).hexdigest(), 16)
        loyal = i % 2 == 0
        gap = 5 * 24 + h % (35 * 24) if loyal else 200 * 24 + h % (300 * 24)
        amount = 30.0 + (h % 200) / 10.0 if loyal else 8.0 + (h % 50) / 10.0
        rows.append((f"c{i}", float(gap), amount, 1.0, 1 if loyal else 0, gap, i % 5 == 0))
    return spark.createDataFrame(
        rows,
        "customer_id string, time_since_last_order double, amount_paid double, constant double, "
        "is_returning_customer int, time_to_next_order long, is_validation boolean",
    )


FEATURES = ["time_since_last_order", "amount_paid", "constant"]


def test_patience_rule():
    assert models.patience_rounds([3, 2, 1, 2, 3, 4], patience=2) == (3, 5)
    assert models.patience_rounds([1, 1, 1], patience=5) == (1, 3)
    best, last = models.patience_rounds([5 - 0.01 * i for i in range(100)], patience=20)
    assert (best, last) == (100, 100)


@pytest.fixture(scope="module")
def boosted(spark):
    data = _planted(spark)
    train, valid = data.where(~F.col("is_validation")), data.where(F.col("is_validation"))
    fit = models.fit_boosted(train, valid, FEATURES, "classifier", max_rounds=6, patience=2)
    return data, valid, fit


def test_classifier_learns_and_scores_are_probabilities(spark, boosted):
    _, valid, fit = boosted
    scored = models.positive_score(fit.model.transform(valid)).withColumn("run_id", F.lit("v"))
    bounds = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    auc = ev.roc_auc(scored.select("run_id", "customer_id", "is_returning_customer", "prediction", "score")).first()["auc"]
    assert auc > 0.9


def test_rounds_and_split_counts(boosted):
    _, _, fit = boosted
    assert 1 <= fit.rounds <= 6
    assert len(fit.model.stages[-1].trees) == fit.rounds
    counts = dict(models.split_counts(fit.model, fit.features))
    assert "constant" not in counts
    assert sum(counts.values()) == models.internal_nodes(fit.model)


def test_saved_model_scores_the_same(spark, boosted):
    _, valid, fit = boosted
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    fit.model.write().save(path)
    again = PipelineModel.load(path)
    a = {r["customer_id"]: r["score"] for r in models.positive_score(fit.model.transform(valid)).collect()}
    b = {r["customer_id"]: r["score"] for r in models.positive_score(again.transform(valid)).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_regressor_predicts_shorter_gaps_for_loyal(spark):
    data = _planted(spark).withColumn("_target", F.col("time_to_next_order").cast("double"))
    train, valid = data.where(~F.col("is_validation")), data.where(F.col("is_validation"))
    fit = models.fit_boosted(train, valid, ["amount_paid", "constant"], "regressor", label="_target", max_rounds=5, patience=2)
    pred = fit.model.transform(valid).groupBy("is_returning_customer").agg(F.avg("prediction").alias("p"))
    p = {r[0]: r[1] for r in pred.collect()}
    assert p[1] < p[0]


def test_logistic_cv_chooses_one_strength(spark):
    data = _planted(spark, 300).withColumn("fold", (F.abs(F.hash("customer_id")) % 5).cast("int"))
    fit = models.fit_logistic_cv(data, ["time_since_last_order", "amount_paid"], c_values=[1e-4, 1.0], max_iter=20)
    assert sum(1 for _, _, chosen in fit.grid if chosen) == 1
    assert max(m for _, m, _ in fit.grid) > 0.8


def test_regressor_splits_name_model_features_only(spark, data_root):
    rows = model_jobs.regressor_feature_importance(spark, data_dir("sf0.001")).collect()
    names = [r.feature for r in rows]
    assert names and len(set(names)) == len(names) and all(r.splits > 0 for r in rows)
    assert not {"time_to_next_order", "is_returning_customer", "customer_id", "order_time"} & set(names)


def test_configured_runs_follow_and_store_their_settings(spark, data_root):
    with pytest.warns(UserWarning, match="unknown model 'Unknown'"):
        rows = {r.requested_model: r for r in model_jobs.configured_runs(spark, data_dir("sf0.001")).collect()}
    regressor, fallback = rows["XGBRegressor"], rows["Unknown"]
    assert (regressor.model_name, fallback.model_name) == ("XGBRegressor", "XGBClassifier")
    assert (regressor.balance_classes, fallback.balance_classes) == (True, False)
    assert regressor.auc is None and 0 <= fallback.auc <= 1
    orders = materialize_features(spark, data_dir("sf0.001")).count()
    for row in rows.values():
        assert (row.random_seed, row.early_stopping_rounds, row.inf_time_to_next_order) == (7, 5, 30000)
        assert row.validation_rows == -(-orders // 4) and row.train_rows == orders - row.validation_rows


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_first_trees_equal_a_shorter_fit(spark, tmp_path, kind):
    rows = spark.range(400).select(
        (F.col("id") % 17).cast("double").alias("a"), (F.col("id") % 5).cast("double").alias("b"),
        F.when((F.col("id") * 7) % 11 < 5, 1.0).otherwise(0.0).alias("y"), (1.0 + F.col("id") % 3).alias("weight"),
    )
    vectors = models.assembler(["a", "b"]).transform(rows)
    short, long = (models._boosted(kind, rounds, True, 1, "y").fit(vectors) for rounds in (3, 7))
    cut = models.first_trees(long, 3)
    path = str(tmp_path / kind)
    cut.write().save(path)
    column = "probability" if kind == "classifier" else "prediction"
    expected = [r[column] for r in short.transform(vectors).collect()]
    for model in (cut, type(cut).load(path)):
        assert [r[column] for r in model.transform(vectors).collect()] == expected
    assert cut.featureImportances == short.featureImportances and len(long.trees) == 7


def test_boosting_goes_on_without_starting_again(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(900, 2))
    y = np.sin(7 * x[:, 0]) + x[:, 1] + rng.normal(scale=0.05, size=900)
    data = spark.createDataFrame([(float(a), float(b), float(c), i % 3 == 0) for i, ((a, b), c) in enumerate(zip(x, y))], "a double, b double, y double, held boolean")
    grown, whole_table = [], boosting._root_sums
    monkeypatch.setattr(boosting, "_root_sums", lambda *args: grown.append(1) or whole_table(*args))
    train, valid = data.where("not held"), data.where("held")
    fit = models.fit_boosted(train, valid, ["a", "b"], "regressor", label="y", max_rounds=12, patience=3)
    assert len(grown) == len(fit.curve) + 1
    for part, loss in ((train, fit.curve[fit.rounds - 1][1]), (valid, fit.curve[fit.rounds - 1][2])):
        error = fit.model.transform(part).agg(F.avg(F.pow(F.col("prediction") - F.col("y"), 2))).first()[0]
        assert error == pytest.approx(loss, rel=1e-9)


def test_boosting_reads_few_even_partitions(spark, monkeypatch):
    """A table in many small parts is dealt over as many tasks as there are cores, and no row is lost."""
    rows = spark.range(4000, numPartitions=40).selectExpr("double(id % 7) a", "double(id % 7 > 3) y")
    read, whole_table = [], boosting._root_sums
    monkeypatch.setattr(boosting, "_root_sums", lambda *args: read.append((args[0].getNumPartitions(), whole_table(*args))) or read[-1][1])
    boosting.boost(rows.where("a < 6"), rows.where("a = 6"), "classifier", 1, 2, 0.3, 1, features=["a"], label="y")
    assert {parts for parts, _ in read} == {spark.sparkContext.defaultParallelism}
    assert read[0][1][0][:, 1].tolist() == [rows.where("a < 6").count(), rows.where("a = 6").count()]


def test_boosting_takes_plain_columns(spark):
    rows = spark.range(300).selectExpr("cast(id % 17 as int) a", "id % 5 / 2 b", "cast(id * 7 % 11 < 5 as int) y")
    vectors = models.assembler(["a", "b"]).transform(rows)
    (trees, _, losses), (same, _, equal) = (
        boosting.boost(table, None, "classifier", 2, 3, 0.3, 1, features=features, label="y") for table, features in ((vectors, "features"), (rows, ["a", "b"]))
    )
    assert str(trees) == str(same) and str(losses) == str(equal)
    with pytest.raises(Exception, match="null or not a number"):
        boosting.boost(rows.withColumn("a", F.lit(None)), None, "classifier", 2, 3, 0.3, 1, features=["a", "b"], label="y")
