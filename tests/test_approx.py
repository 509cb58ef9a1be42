"""Sketched statistics stay within their stated error of the exact ones."""

import bisect

import pytest

from comeback.operators import evaluation as ev
from comeback.operators import history, profiling
from comeback.sources.readers import read_order_log, read_run_predictions
from tests.compare import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approx_cardinality(spark, data_root, tables):
    log = read_order_log(spark, data_dir(tables))
    exact = {r[0]: r[1] for r in profiling.distinct_counts(log).collect()}
    approx = {r[0]: r[1] for r in profiling.approx_distinct_counts(log).collect()}
    for c, n in exact.items():
        if n < 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, c


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approx_quartiles_rank_error(spark, data_root, tables):
    gaps = history.order_gaps(read_order_log(spark, data_dir(tables)), count_failed=True)
    approx = {r["column_name"]: r for r in profiling.approx_quartiles(gaps).collect()}
    for c in profiling.NUMERIC_COLUMNS:
        values = sorted(float(r[0]) for r in gaps.select(c).collect() if r[0] is not None)
        n = len(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = approx[c][name]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (c, name)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (c, name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_approx_auc_close_to_exact(spark, data_root, tables):
    preds = ev.distinct_predictions(read_run_predictions(spark, data_dir(tables)))
    exact = {r["run_id"]: r["auc"] for r in ev.roc_auc(preds).collect()}
    approx = {r["run_id"]: r["auc"] for r in ev.approx_roc_auc(preds).collect()}
    assert exact.keys() == approx.keys()
    for run, a in exact.items():
        if a is None:
            assert approx[run] is None
        else:
            assert abs(approx[run] - a) <= 0.005
