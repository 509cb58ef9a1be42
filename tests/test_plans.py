"""Physical plans: built-in expressions only, no join in the gaps window, no single-partition steps."""

import contextlib
import io

from comeback.operators import features as feats
from comeback.operators import history
from comeback.sources.readers import read_customer_labels, read_order_log
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_gaps_plain_plan_is_one_window_without_join(spark, data_root):
    log = read_order_log(spark, data_dir("sf0.001"))
    plan = _plan(history.order_gaps(log, count_failed=True, hot_key_rows=None))
    assert "Window" in plan
    assert "Join" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_feature_and_scoring_plans(spark, data_root):
    folder = data_dir("sf0.001")
    table, _ = feats.engineer_features(read_order_log(spark, folder), count_failed=False)
    scoring = feats.scoring_set(read_customer_labels(spark, folder), table)
    for df in (table, scoring):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "SinglePartition" not in plan
    formatted = _plan(table, "formatted")
    pushed = [line for line in formatted.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThanOrEqual(order_date,2015-03-01)" in line for line in pushed)
    # Only successful attempts are linked, so the failure filter reaches the scan too.
    assert any("EqualTo(is_failed,0)" in line for line in pushed)
    # No customer is hot in these tables: the gaps step is the plain window, no join.
    assert "BroadcastHashJoin" not in formatted and "Union" not in formatted


def test_feature_table_is_shuffled_once(spark, data_root):
    table, _ = feats.engineer_features(read_order_log(spark, data_dir("sf0.001")), count_failed=True)
    assert _plan(table).count("Exchange") == 1
