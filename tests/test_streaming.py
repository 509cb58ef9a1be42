"""Feed streams give the same result whatever the batch boundaries, and restarts repeat nothing."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comeback.operators import features as feats
from comeback.operators import history, profiling
from comeback.sources.readers import read_order_log
from comeback.sources.schemas import ORDER_COLUMNS, ORDER_FEED_SCHEMA, ORDER_LOG_SCHEMA
from comeback.streaming import feed, profile
from tests.compare import data_dir, normalised


@pytest.fixture(scope="module", params=["in order", "last first"])
def split_feed(data_root, request):
    """The small feed written as three files, one per batch: in the order of received_at, or the other way round."""
    order = "ascending" if request.param == "in order" else "descending"
    table = pq.read_table(os.path.join(data_dir("odd"), "order_feed.parquet")).sort_by([("received_at", order)])
    folder = tempfile.mkdtemp(prefix="feed-")
    third = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * third, third), os.path.join(folder, f"order_feed_{i}.parquet"))
    return folder


def _rows(df):
    return normalised(df.collect())


def test_dedup_same_in_one_or_three_batches(spark, split_feed):
    root1, root2 = tempfile.mkdtemp(prefix="s1-"), tempfile.mkdtemp(prefix="s2-")
    one = feed.landed_events(spark, feed.land_feed(spark, split_feed, root=root1))
    three = feed.landed_events(spark, feed.land_feed(spark, split_feed, root=root2, max_files=1))
    assert _rows(one) == _rows(three)
    assert three.count() == three.select("event_id").distinct().count()


def test_restart_neither_loses_nor_repeats(spark, split_feed):
    root = tempfile.mkdtemp(prefix="s3-")
    first = feed.hourly_counts(spark, split_feed, root=root, max_files=1)
    before = _rows(first)
    again = feed.hourly_counts(spark, split_feed, root=root, max_files=1)
    assert _rows(again) == before


def test_streaming_gaps_match_batch_recompute(spark, split_feed, data_root):
    log = read_order_log(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="s4-")
    streamed = feed.streaming_gaps(spark, log, split_feed, root=root, max_files=1)
    landed = feed.earliest_deliveries(spark.read.parquet(split_feed)).select(*ORDER_COLUMNS)
    expected = history.order_gaps(log.unionByName(landed), count_failed=False)
    assert _rows(streamed.select(*expected.columns)) == _rows(expected)


def test_latest_order_ignores_older_late_events(spark, split_feed, data_root):
    log = read_order_log(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="s5-")
    streamed = feed.latest_order_upsert(spark, log, split_feed, root=root, max_files=1)
    single = feed.latest_order_upsert(spark, log, split_feed, root=tempfile.mkdtemp(prefix="s6-"))
    assert _rows(streamed) == _rows(single)
    assert streamed.count() == streamed.select("customer_id").distinct().count()


def test_returning_flags_only_rise(spark, split_feed, data_root):
    log = read_order_log(spark, data_dir("odd"))
    flags = feed.returning_flags(spark, log, split_feed, root=tempfile.mkdtemp(prefix="s7-"), max_files=1)
    assert flags.where((F.col("is_returning_customer") == 1) & (F.col("window_orders") == 0)).count() == 0
    assert flags.select("customer_id").distinct().count() == flags.count()


def test_scores_follow_all_orders_of_customers_with_new_successes(spark, split_feed, data_root):
    log = read_order_log(spark, data_dir("odd"))
    vocabulary = feats.Vocabulary({"payment_id": [1], "platform_id": [], "transmission_id": []})

    def score(rows):
        gap = F.coalesce(F.col("time_since_last_order"), F.lit(-1)).cast("double")
        return rows.select("customer_id", "order_time", F.lit(1).alias("prediction"), gap.alias("score"))

    streamed = feed.refreshed_scores(spark, log, split_feed, vocabulary, score, root=tempfile.mkdtemp(prefix="s8-"), max_files=1)
    landed = feed.earliest_deliveries(spark.read.parquet(split_feed))
    orders = log.select(*ORDER_COLUMNS).unionByName(landed.select(*ORDER_COLUMNS))
    table, _ = feats.engineer_features(orders, count_failed=False, vocabulary=vocabulary)
    new = landed.where("is_failed = 0").select("customer_id").distinct()
    expected = score(history.latest_feature_row(table)).join(new, "customer_id", "left_semi")
    assert _rows(streamed) == _rows(expected) and expected.count() > 0


def test_profile_after_each_batch_equals_one_computed_at_once(spark, split_feed, data_root, monkeypatch):
    monkeypatch.setattr(feed, "MERGED_PARTS", 2)
    log = read_order_log(spark, data_dir("odd"))
    found = profile.refreshed_profile(spark, log, split_feed, root=tempfile.mkdtemp(prefix="s11-"), max_files=1)
    orders = log.unionByName(feed.earliest_deliveries(spark.read.parquet(split_feed)).select(*ORDER_COLUMNS))
    numeric = profiling.numeric_summary(history.order_gaps(orders, count_failed=True))
    assert _close(found.where("distinct_values IS NULL").select(*numeric.columns), numeric)
    codes = profiling.distinct_counts(orders)
    assert _rows(found.where("distinct_values IS NOT NULL").select(*codes.columns)) == _rows(codes)


def _close(found, expected):
    pairs = list(zip(sorted(found.collect()), sorted(expected.collect()), strict=True))
    return all(a[0] == b[0] and list(a[1:]) == pytest.approx(list(b[1:]), rel=1e-9) for a, b in pairs)


def test_profile_without_orders(spark, tmp_path):
    spark.createDataFrame([], ORDER_FEED_SCHEMA).write.parquet(str(tmp_path / "order_feed.parquet"))
    log = spark.createDataFrame([], ORDER_LOG_SCHEMA)
    rows = profile.refreshed_profile(spark, log, str(tmp_path), root=tempfile.mkdtemp(prefix="s12-")).collect()
    assert len(rows) == 13 and all(row["count"] == 0 and row["mean"] is None for row in rows)


def made_up_event(event_id, received_hour, amount, rank=1, customer="a", order_hour=3, failed=0):
    return (event_id, customer, dt.date(2017, 3, 5), order_hour, rank, failed, 0.0, 1.0, amount, 1, 1, 1, 1, 1, dt.datetime(2017, 3, 6, received_hour))


@pytest.fixture
def unordered_feed(spark, tmp_path):
    """Two made-up files, the one with the earlier deliveries second; ties, and an order without a customer."""
    files = [
        [made_up_event(1, 9, 20.0), made_up_event(2, 8, 5.0, rank=None, failed=1), made_up_event(3, 9, 7.0, customer=None), made_up_event(4, 20, 1.0, customer="late")],
        [made_up_event(1, 7, 10.0), made_up_event(2, 8, 6.0, rank=2), made_up_event(4, 4, 1.0, customer="in time"), made_up_event(5, 9, 8.0, customer="b")],
    ]
    for i, rows in enumerate(files):
        path = tmp_path / f"order_feed_{i}.parquet"
        spark.createDataFrame(rows, ORDER_FEED_SCHEMA).coalesce(1).write.parquet(str(path))
        os.utime(path, (1000 + i, 1000 + i))
    return str(tmp_path)


def test_earlier_deliveries_replace_landed_ones(spark, unordered_feed):
    def run(job, *args):
        return job(spark, *args, unordered_feed, root=tempfile.mkdtemp(prefix="s9-"), max_files=1)

    landed = {r.event_id: r for r in feed.landed_events(spark, run(feed.land_feed)).collect()}
    assert {i: r.amount_paid for i, r in landed.items()} == {1: 10.0, 2: 6.0, 3: 7.0, 4: 1.0, 5: 8.0}
    assert landed[2].customer_order_rank == 2 and landed[4].customer_id == "in time"
    hours = run(feed.hourly_counts).collect()
    assert [(r.orders, r.failed_orders, round(r.amount_paid, 6)) for r in hours] == [(5, 0, 32.0)]

    log = spark.createDataFrame([made_up_event(0, 1, 3.0, customer=c)[1:14] for c in ("a", None, "late")], ORDER_LOG_SCHEMA)
    flags = {r.customer_id: r.is_returning_customer for r in run(feed.returning_flags, log).collect()}
    assert flags == {"a": 1, None: 1, "late": 0, "in time": 1, "b": 1}
    expected = history.order_gaps(log.unionByName(spark.createDataFrame(list(landed.values()), ORDER_FEED_SCHEMA).select(*ORDER_COLUMNS)), count_failed=False)
    assert _rows(run(feed.streaming_gaps, log).select(*expected.columns)) == _rows(expected)


def test_late_events_leave_quarantine_when_an_earlier_delivery_turns_up(spark, tmp_path):
    for i, hour in enumerate((23, 1)):
        event = made_up_event(1, hour, 2.0, order_hour=0)
        spark.createDataFrame([event], ORDER_FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"order_feed_{i}.parquet"))
    folder = feed.land_feed(spark, str(tmp_path), root=tempfile.mkdtemp(prefix="s10-"), max_files=1)
    assert feed.quarantined_late(spark, folder).count() == 0


def test_parts_cover_every_batch_once_and_stay_few():
    for last in (0, 14, 15, 16, 255, 256, 4094):
        parts = feed.live_parts(last)
        assert sorted(batch for first, end in parts for batch in range(first, end + 1)) == list(range(last + 1))
        assert len(parts) <= 3 * (feed.MERGED_PARTS - 1)


def test_a_batch_writes_its_own_customers_only_and_parts_merge(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "MERGED_PARTS", 2)
    path = str(tmp_path / "rows")
    table = {customer: [0, 0] for customer in ("a", "b", None)}
    spark.createDataFrame([(c, v) for c, rows in table.items() for v in rows], "customer_id string, value int").write.parquet(f"{path}/{feed.START}")
    batches = [{"a": [1]}, {None: [2, 2]}, {}, {"a": []}, {"c": [4], None: [5]}, {"b": [6]}, {"a": [7]}, {"c": [8, 9]}, {"b": []}]
    for batch_id, changed in enumerate(batches):
        customers = spark.createDataFrame([(c,) for c in changed], "customer_id string")
        rows = spark.createDataFrame([(c, v) for c, values in changed.items() for v in values], "customer_id string, value int")
        for _ in range(2):  # the second time as after a stop
            feed.change_customers(spark, rows if changed else None, customers, path, batch_id)
        written = spark.read.parquet(feed.part_path(path, batch_id, batch_id))
        assert {row.customer_id for row in written.collect()} == set(changed)
        table.update(changed)
        found = [(row.customer_id, row.value) for row in feed.current_rows(spark, path).collect()]
        assert sorted(found, key=str) == sorted([(c, v) for c, values in table.items() for v in values], key=str)
