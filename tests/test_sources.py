"""Readers keep declared types; stored tables replace only the runs they hold."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from comeback.sources import store
from comeback.sources.readers import read_csv_lines, read_order_log
from comeback.sources.schemas import ORDER_COLUMNS
from tests.compare import data_dir, normalised


def test_gzip_csv_round_trip(spark, data_root):
    log = read_order_log(spark, data_dir("odd"))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "order_log")
    log.write.option("header", True).option("compression", "gzip").csv(folder)
    back = read_csv_lines(spark, folder, "order_log")
    assert back.where("misfit").count() == 0
    back = back.select(*ORDER_COLUMNS)
    assert back.dtypes == log.dtypes
    assert normalised(back.collect()) == normalised(log.collect())


def _gzip_lines(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt") as out:
        out.writelines(line + "\n" for line in lines)
    return path


def test_replace_partitions_keeps_other_runs(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="runs-"), "metrics")
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "run_id string, value double")
    store.replace_partitions(first, path)
    store.replace_partitions(spark.createDataFrame([("a", 5.0)], "run_id string, value double"), path)
    rows = sorted(tuple(r) for r in store.read_partitioned(spark, path, ["run_id", "value"]).collect())
    assert rows == [("a", 5.0), ("b", 2.0)]


def test_feature_store_reuses_only_committed_builds(spark, data_root):
    from comeback.plans import feature_jobs

    root = tempfile.mkdtemp(prefix="store-")
    first, vocab = feature_jobs.materialize(spark, data_dir("sf0.001"), store_root=root)
    again, vocab2 = feature_jobs.materialize(spark, data_dir("sf0.001"), store_root=root)
    assert first.inputFiles() == again.inputFiles() and vocab == vocab2
    other, _ = feature_jobs.materialize(spark, data_dir("sf0.001"), count_failed=True, store_root=root)
    assert "is_failed" in other.columns and "is_failed" not in first.columns
    rebuilt, _ = feature_jobs.materialize(spark, data_dir("sf0.001"), refresh=True, store_root=root)
    assert rebuilt.inputFiles() != first.inputFiles()
    assert dict(rebuilt.dtypes)["order_time"] == "timestamp_ntz"
    assert rebuilt.where(F.col("time_since_last_order").isNull()).count() > 0


def test_feed_ingest_law_across_batches(spark, data_root):
    import pyarrow.parquet as pq

    from comeback.streaming import feed

    table = pq.read_table(os.path.join(data_dir("odd"), "order_feed.parquet")).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="feed-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "order_feed_0.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "order_feed_1.parquet"))
    out = feed.ingest_feed(spark, folder, root=tempfile.mkdtemp(prefix="ing-"), max_files=1)
    accepted = feed.read_batches(spark, f"{out}/accepted").count()
    rejected_df = feed.read_batches(spark, f"{out}/rejected")
    rejected = rejected_df.count() if rejected_df is not None else 0
    assert accepted + rejected == table.num_rows
