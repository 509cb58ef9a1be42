"""Feature table properties: indicators, failed-only codes, the scoring set."""

from functools import reduce

from pyspark.sql import functions as F

from comeback.operators import features as feats
from comeback.operators.cleaning import drop_duplicate_orders, filter_start_date
from comeback.sources.readers import read_customer_labels, read_order_log
from tests.compare import data_dir


def test_indicators_sum_to_one_and_failed_only_codes_are_zero(spark, data_root):
    log = read_order_log(spark, data_dir("odd"))
    table, vocab = feats.engineer_features(log, count_failed=False)
    for code in feats.CODE_COLUMNS:
        names = [f"{code}_{v}" for v in vocab.values[code]]
        total = reduce(lambda a, b: a + b, [F.col(n) for n in names])
        assert table.where(total != 1).count() == 0, code
    counts = feats.code_value_counts(drop_duplicate_orders(filter_start_date(log)))
    failed_only = [(r["code_column"], r["code_value"]) for r in counts.where("failed_only").collect()]
    for code, value in failed_only:
        assert table.agg(F.max(f"{code}_{value}")).first()[0] == 0


def test_scoring_set_one_row_per_labelled_customer(spark, data_root):
    folder = data_dir("odd")
    table, _ = feats.engineer_features(read_order_log(spark, folder), count_failed=True)
    labels = read_customer_labels(spark, folder)
    scoring = feats.scoring_set(labels, table)
    assert scoring.count() == scoring.select("customer_id").distinct().count()
    joined = scoring.join(labels.withColumnRenamed("is_returning_customer", "l"), "customer_id")
    assert joined.where(F.col("l") != F.col("is_returning_customer")).count() == 0
    assert "time_to_next_order" not in scoring.columns and "is_failed" in scoring.columns
