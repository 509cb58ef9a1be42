"""Exact order statistics and quartiles against a brute-force sort."""

import random

import numpy as np
import pytest

from comeback.operators import profiling


@pytest.mark.parametrize("seed", [1, 2])
def test_order_statistics_match_sort(spark, seed):
    rng = random.Random(seed)
    columns = {
        "ties": [float(rng.randint(0, 5)) for _ in range(500)],
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(300)],
        "constant": [7.5] * 40,
        "single": [3.25],
        "close": [1.0 + i * 1e-12 for i in range(50)] + [2.0],
    }
    rows = [(c, v) for c, vals in columns.items() for v in vals]
    long = spark.createDataFrame(rows, "column_name string, value double")
    stats = {c: (len(v), min(v), max(v)) for c, v in columns.items()}
    q = profiling.exact_quantiles(long, stats)
    for c, vals in columns.items():
        for p in profiling.QUARTILES:
            assert q[(c, p)] == pytest.approx(float(np.quantile(np.array(vals), p)), rel=1e-12, abs=1e-12)


def test_numeric_summary_all_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None), (4, None)], "a int, b double")
    out = {r["column_name"]: r for r in profiling.numeric_summary(df, ["a", "b"]).collect()}
    assert out["a"]["count"] == 3 and out["a"]["q50"] == 2.0 and out["a"]["q25"] == 1.5
    assert out["b"]["count"] == 0 and out["b"]["q50"] is None and out["b"]["mean"] is None
