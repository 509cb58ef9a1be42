"""Running totals equal a plain running sum, and crowded values spread over the ranges."""

import random

import pytest
from pyspark.sql import functions as F

from comeback.operators import ranges


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("kind, make", [("double", lambda i: i**-2.0), ("string", lambda i: f"customer-{i:x}é"), ("int", int)])
def test_totals_match_a_plain_sum(spark, kind, make, descending):
    draw = random.Random(3)
    values = {"a": range(1, 3000), "b": range(5, 9), "c": [7]}
    rows = [(group, make(i), draw.randrange(5)) for group, numbers in values.items() for i in numbers] + [("b", None, 4)]
    table = spark.createDataFrame(rows, f"grp string, place {kind}, n int").repartition(5)
    found = {(r.grp, r.place): (r.n_so_far, r.n_total) for r in ranges.running_totals(table, "place", ["n"], "grp", descending).collect()}
    expected = {}
    for group in values:
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1]), reverse=descending)
        so_far, total = 0, sum(r[2] for r in mine)
        for _, place, n in mine:
            so_far += n
            expected[group, place] = (so_far, total)
    assert found == expected


def test_crowded_values_spread_over_all_ranges(spark):
    scores = spark.range(1_000_000).select((F.col("id") / 1e9).alias("score"))
    sizes = ranges.with_range(scores, "score").groupBy("_range").count()
    most, number = sizes.agg(F.max("count"), F.count("*")).first()
    assert number > ranges.RANGES - 5 and most < 20_000


def test_no_rows(spark):
    assert ranges.running_totals(spark.createDataFrame([], "place int, n int"), "place", ["n"]).count() == 0
