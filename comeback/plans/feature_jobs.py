"""Jobs around the feature table: building and storing it, vocabulary, scoring sets, splits."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.functions.time import add_hours, ntz_literal, round_to_midnight
from comeback.operators import features as feats
from comeback.operators import splits
from comeback.operators.cleaning import DEFAULT_START_DATE
from comeback.operators.history import DEFAULT_HORIZON_HOURS
from comeback.operators.sequence import DEFAULT_HOT_KEY_ROWS
from comeback.plans.history_jobs import DEFAULT_GAP_SENTINEL, kept_orders
from comeback.plans.sql_parts import KEPT, feature_columns, gaps_counting_failed, gaps_successful_only
from comeback.sources import store
from comeback.sources.readers import read_customer_labels, read_order_log, table_path

HORIZON_DAYS = 180


def build_features(
    spark: SparkSession,
    tables_dir: str,
    count_failed: bool = False,
    start_date: str = DEFAULT_START_DATE,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> tuple[DataFrame, feats.Vocabulary]:
    """The feature table as a lazy plan over the order log, with its vocabulary."""
    return feats.engineer_features(
        read_order_log(spark, tables_dir), count_failed=count_failed, start_date=start_date, hot_key_rows=hot_key_rows
    )


def materialize(
    spark: SparkSession,
    tables_dir: str,
    count_failed: bool = False,
    start_date: str = DEFAULT_START_DATE,
    refresh: bool = False,
    store_root: str | None = None,
    horizon_hours: int = DEFAULT_HORIZON_HOURS,
) -> tuple[DataFrame, feats.Vocabulary]:
    """Return the stored feature table for these parameters, building it first if needed.

    The key covers the input files, the mode, the start date and the
    horizon, so a copy built from other parameters is never returned; a build
    is visible only after its catalog entry is committed. The returned table is
    read back from storage, which also cuts the lineage of the build.
    """
    folder = store.store_folder(spark, "feature_store", store_root)
    params = {
        "orders": table_path(tables_dir, "order_log"),
        "orders_state": store.input_state(spark, table_path(tables_dir, "order_log")),
        "count_failed": bool(count_failed),
        "start_date": str(start_date),
        "horizon_hours": int(horizon_hours),
    }
    key = store.params_key(params)
    catalog = f"{folder}/_catalog"
    if not refresh:
        entry = store.latest_committed(spark, catalog, key)
        if entry is not None:
            return spark.read.parquet(entry["path"]), feats.Vocabulary.from_json(json.loads(entry["vocabulary"]))
    table, vocab = feats.engineer_features(
        read_order_log(spark, tables_dir), count_failed=count_failed, start_date=start_date, horizon_hours=horizon_hours
    )
    path = store.new_build_path(folder, key)
    table.write.mode("errorifexists").parquet(path)
    store.commit_build(spark, catalog, key, params, path, vocab.to_json())
    return spark.read.parquet(path), vocab


def feature_table_counting_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature table with failed attempts counted as orders."""
    return materialize(spark, tables_dir, count_failed=True, refresh=True)[0]


FEATURE_TABLE_COUNTING_FAILED_SQL = f"SELECT {feature_columns(True)} FROM ({gaps_counting_failed(KEPT)})"


def feature_table_successful_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the feature table from successful attempts only (the default mode)."""
    return materialize(spark, tables_dir, count_failed=False, refresh=True)[0]


FEATURE_TABLE_SUCCESSFUL_ONLY_SQL = (
    f"SELECT {feature_columns(False)} FROM ({gaps_successful_only(KEPT)}) WHERE is_failed = 0"
)


def materialize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored default-mode feature table, built and stored first when no complete copy exists."""
    return materialize(spark, tables_dir, count_failed=False)[0]


MATERIALIZE_FEATURES_SQL = FEATURE_TABLE_SUCCESSFUL_ONLY_SQL


def feature_table_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the default feature table and read it back with its stored schema."""
    table, _ = build_features(spark, tables_dir)
    path = store.new_build_path(store.store_folder(spark, "feature_table_io"), "roundtrip")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


FEATURE_TABLE_IO_SQL = FEATURE_TABLE_SUCCESSFUL_ONLY_SQL


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted code vocabulary: one row per code column and observed value."""
    counts = feats.code_value_counts(kept_orders(spark, tables_dir))
    # One row per observed code value: a handful per column.
    pos = Window.partitionBy("code_column").orderBy("code_value")
    return counts.select(
        "code_column",
        "code_value",
        F.concat(F.col("code_column"), F.lit("_"), F.col("code_value").cast("string")).alias("feature_name"),
        F.row_number().over(pos).cast("int").alias("position"),
        "rows",
        "failed_only",
    )


ONE_HOT_VOCABULARY_SQL = f"""
WITH k AS {KEPT},
u AS (
  SELECT 'payment_id' AS code_column, payment_id AS code_value, is_failed FROM k
  UNION ALL SELECT 'platform_id', platform_id, is_failed FROM k
  UNION ALL SELECT 'transmission_id', transmission_id, is_failed FROM k
)
SELECT code_column, CAST(code_value AS INTEGER) AS code_value, code_column || '_' || CAST(code_value AS VARCHAR) AS feature_name,
       CAST(row_number() OVER (PARTITION BY code_column ORDER BY code_value) AS INTEGER) AS position,
       CAST(count(*) AS BIGINT) AS rows, bool_and(is_failed = 1) AS failed_only
FROM u WHERE code_value IS NOT NULL GROUP BY code_column, code_value
"""


def select_features(spark: SparkSession, tables_dir: str, count_failed: bool = False) -> DataFrame:
    """Model feature columns of the feature table, in table order."""
    table, _ = build_features(spark, tables_dir, count_failed=count_failed)
    names = feats.select_features(table)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature_name string")


def scoring_set_successful_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled customers with history: customer label and latest successful order's features."""
    table, _ = build_features(spark, tables_dir, count_failed=False)
    return feats.scoring_set(read_customer_labels(spark, tables_dir), table)


def _scoring_sql(with_failed: bool) -> str:
    gaps = gaps_counting_failed(KEPT) if with_failed else gaps_successful_only(KEPT)
    where = "" if with_failed else "WHERE is_failed = 0"
    failed = ", f.is_failed" if with_failed else ""
    return f"""
WITH f AS (SELECT {feature_columns(with_failed)} FROM ({gaps}) {where}),
latest AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY customer_id
      ORDER BY order_time DESC, customer_order_rank DESC, (time_to_next_order IS NULL) DESC) = 1
)
SELECT l.customer_id, l.is_returning_customer, f.order_time, f.customer_order_rank, f.voucher_amount,
       f.delivery_fee, f.amount_paid, f.time_since_last_order, f.year, f.hour_sin, f.hour_cos,
       f.day_of_month_sin, f.day_of_month_cos, f.day_of_week_sin, f.day_of_week_cos, f.month_sin, f.month_cos{failed}
FROM customer_labels l JOIN latest f ON l.customer_id = f.customer_id
"""


SCORING_SET_SUCCESSFUL_ONLY_SQL = _scoring_sql(False)


def scoring_set_counting_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled customers with history: customer label and latest attempt's features, failures counted."""
    table, _ = build_features(spark, tables_dir, count_failed=True)
    return feats.scoring_set(read_customer_labels(spark, tables_dir), table)


SCORING_SET_COUNTING_FAILED_SQL = _scoring_sql(True)


def baseline_predictions(scoring: DataFrame) -> DataFrame:
    """Rule baseline: predict a return when the latest kept order is not the customer's first."""
    return scoring.select(
        "customer_id",
        "is_returning_customer",
        F.when(F.col("customer_order_rank") > 1, 1).otherwise(0).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("score"),
    )


def predict_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-baseline prediction for each customer of the default scoring set."""
    return baseline_predictions(scoring_set_successful_only(spark, tables_dir))


PREDICT_BASELINE_SQL = f"""
SELECT customer_id, is_returning_customer, CASE WHEN customer_order_rank > 1 THEN 1 ELSE 0 END AS prediction,
       CAST(NULL AS DOUBLE) AS score
FROM ({SCORING_SET_SUCCESSFUL_ONLY_SQL})
"""


def class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each label class in the feature table and in the scoring set."""
    table, _ = build_features(spark, tables_dir)
    scoring = feats.scoring_set(read_customer_labels(spark, tables_dir), table)

    def shares(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy(F.col("is_returning_customer").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        # ``counts`` has one row per label value, so the unpartitioned window is tiny.
        return counts.select(
            F.lit(name).alias("dataset"),
            F.col("label").cast("int"),
            F.col("rows").cast("long"),
            (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("share"),
        )

    return shares(table, "feature_table").unionByName(shares(scoring, "scoring_set"))


CLASS_SHARES_SQL = f"""
WITH f AS (SELECT is_returning_customer FROM ({FEATURE_TABLE_SUCCESSFUL_ONLY_SQL})),
s AS (SELECT is_returning_customer FROM ({SCORING_SET_SUCCESSFUL_ONLY_SQL})),
u AS (SELECT 'feature_table' AS dataset, is_returning_customer AS label FROM f
      UNION ALL SELECT 'scoring_set', is_returning_customer FROM s)
SELECT dataset, CAST(label AS INTEGER) AS label, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM u GROUP BY dataset, label
"""


def balance_counts(table: DataFrame, label_col: str = "is_returning_customer") -> DataFrame:
    """One row: negatives, positives and negatives per positive (null without positives)."""
    return table.agg(
        F.count_if(F.col(label_col) == 0).cast("long").alias("negatives"),
        F.count_if(F.col(label_col) == 1).cast("long").alias("positives"),
    ).select(
        "negatives",
        "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("ratio"),
    )


def class_balance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives per positive in the order-level label over the whole default feature table."""
    table, _ = build_features(spark, tables_dir)
    return balance_counts(table)


CLASS_BALANCE_RATIO_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE is_returning_customer = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE is_returning_customer = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) FILTER (WHERE is_returning_customer = 1) > 0
            THEN count(*) FILTER (WHERE is_returning_customer = 0) / count(*) FILTER (WHERE is_returning_customer = 1) END AS ratio
FROM ({FEATURE_TABLE_SUCCESSFUL_ONLY_SQL})
"""


def with_class_weights(table: DataFrame, balance: bool = True, label_col: str = "is_returning_customer") -> DataFrame:
    """Add ``weight``: the balance ratio on positive rows, 1.0 elsewhere or when off or undefined."""
    if not balance:
        return table.withColumn("weight", F.lit(1.0))
    # The ratio is one scalar, fetched once and used as a literal.
    r = balance_counts(table, label_col).first()["ratio"]
    if r is None:
        return table.withColumn("weight", F.lit(1.0))
    return table.withColumn("weight", F.when(F.col(label_col) == 1, F.lit(float(r))).otherwise(F.lit(1.0)))


def class_weights(spark: SparkSession, tables_dir: str, balance: bool = True) -> DataFrame:
    """Per-row training weight: positives scaled by the class balance ratio."""
    table, _ = build_features(spark, tables_dir)
    weighted = with_class_weights(table, balance)
    return weighted.select("customer_id", "order_time", "customer_order_rank", "is_returning_customer", "weight")


CLASS_WEIGHTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SUCCESSFUL_ONLY_SQL}),
r AS (SELECT CASE WHEN count(*) FILTER (WHERE is_returning_customer = 1) > 0
            THEN count(*) FILTER (WHERE is_returning_customer = 0) / count(*) FILTER (WHERE is_returning_customer = 1) END AS ratio FROM f)
SELECT customer_id, order_time, customer_order_rank, is_returning_customer,
       CASE WHEN is_returning_customer = 1 AND r.ratio IS NOT NULL THEN r.ratio ELSE 1.0 END AS weight
FROM f, r
"""


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for what cleaning removed in each mode."""
    log = read_order_log(spark, tables_dir)
    kept = kept_orders(spark, tables_dir)
    read = log.agg(
        F.count(F.lit(1)).cast("long").alias("rows_read"),
        F.count_if(F.col("order_date") < F.lit(DEFAULT_START_DATE).cast("date")).cast("long").alias("early_rows"),
    )
    k = kept.agg(
        F.count(F.lit(1)).cast("long").alias("rows_counting_failed"),
        F.count_if(F.col("is_failed") == 1).cast("long").alias("failed_removed"),
    )
    # Two one-row aggregates; their scalars make the one-row report.
    r, kk = read.first(), k.first()
    rows = [
        (
            r["rows_read"],
            r["early_rows"],
            r["rows_read"] - r["early_rows"] - kk["rows_counting_failed"],
            kk["failed_removed"],
            kk["rows_counting_failed"],
            kk["rows_counting_failed"] - kk["failed_removed"],
        )
    ]
    return spark.createDataFrame(
        rows,
        "rows_read long, early_rows long, surplus_copies long, failed_removed long, "
        "rows_counting_failed long, rows_successful_only long",
    )


CLEANING_REPORT_SQL = f"""
WITH k AS {KEPT}
SELECT CAST((SELECT count(*) FROM order_log) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM order_log WHERE order_date < DATE '2015-03-01') AS BIGINT) AS early_rows,
       CAST((SELECT count(*) FROM order_log WHERE order_date >= DATE '2015-03-01') - (SELECT count(*) FROM k) AS BIGINT) AS surplus_copies,
       CAST((SELECT count(*) FROM k WHERE is_failed = 1) AS BIGINT) AS failed_removed,
       CAST((SELECT count(*) FROM k) AS BIGINT) AS rows_counting_failed,
       CAST((SELECT count(*) FROM k WHERE is_failed = 0) AS BIGINT) AS rows_successful_only
"""


def mode_scoring_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled customers scored when failed attempts count but lost when only successes count."""
    kept = kept_orders(spark, tables_dir)
    labels = read_customer_labels(spark, tables_dir)
    per_customer = kept.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("kept_attempts"),
        F.count_if(F.col("is_failed") == 0).alias("_successes"),
    )
    only_failed = per_customer.where(F.col("_successes") == 0).drop("_successes")
    return labels.join(only_failed, "customer_id", "inner").select("customer_id", "is_returning_customer", "kept_attempts")


MODE_SCORING_GAP_SQL = f"""
SELECT l.customer_id, l.is_returning_customer, CAST(count(*) AS BIGINT) AS kept_attempts
FROM customer_labels l JOIN {KEPT} k ON l.customer_id = k.customer_id
GROUP BY l.customer_id, l.is_returning_customer
HAVING count(*) FILTER (WHERE k.is_failed = 0) = 0
"""


def horizon_end(table: DataFrame, days: int = HORIZON_DAYS, override: str | dt.date | None = None) -> DataFrame:
    """One row: latest order time and that time plus ``days``, rounded to the nearest midnight."""
    latest = table.agg(F.max("order_time").alias("latest_order_time"))
    if override is not None:
        end = F.lit(str(override)).cast("timestamp_ntz")
    else:
        end = round_to_midnight(F.col("latest_order_time") + F.make_dt_interval(F.lit(days)))
    return latest.select("latest_order_time", end.alias("end_date"))


def horizon_end_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date up to which a predicted next order counts as a return."""
    table, _ = build_features(spark, tables_dir)
    return horizon_end(table)


HORIZON_END_DATE_SQL = f"""
WITH m AS (SELECT max(order_time) AS latest_order_time FROM ({FEATURE_TABLE_SUCCESSFUL_ONLY_SQL})),
e AS (SELECT latest_order_time, epoch_us(latest_order_time + INTERVAL 180 DAY) AS us FROM m)
SELECT latest_order_time,
       CAST(DATE '1970-01-01' + CAST(round_even(us / 86400000000.0, 0) AS INTEGER) AS TIMESTAMP) AS end_date
FROM e
"""


def stand_in_hours(scoring: DataFrame) -> DataFrame:
    """Deterministic stand-in predictions: 0.75 * previous gap + 0.5 hours (gap 20000 when missing)."""
    h = F.coalesce(F.col("time_since_last_order").cast("double"), F.lit(float(DEFAULT_GAP_SENTINEL)))
    return scoring.withColumn("predicted_hours", h * 0.75 + 0.5)


def predicted_times(scored: DataFrame) -> DataFrame:
    """Latest order time plus the fractional predicted hours, exact to the microsecond."""
    return scored.withColumn("predicted_order_time", add_hours("order_time", "predicted_hours"))


def predicted_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-order time per scoring-set customer from stand-in predicted hours."""
    scored = predicted_times(stand_in_hours(scoring_set_successful_only(spark, tables_dir)))
    return scored.select("customer_id", "order_time", "predicted_hours", "predicted_order_time")


PREDICTED_ORDER_TIME_SQL = f"""
WITH s AS (SELECT customer_id, order_time, coalesce(CAST(time_since_last_order AS DOUBLE), 20000.0) * 0.75 + 0.5 AS predicted_hours
           FROM ({SCORING_SET_SUCCESSFUL_ONLY_SQL}))
SELECT customer_id, order_time, predicted_hours,
       make_timestamp(epoch_us(order_time) + CAST(round(predicted_hours * 3600000000.0) AS BIGINT)) AS predicted_order_time
FROM s
"""


def label_by_horizon(predicted: DataFrame, end: DataFrame) -> DataFrame:
    """Return prediction: 1 when the predicted time is on or before the end date (no lower bound)."""
    # ``end`` is one scalar, used as a literal.
    end_date = end.first()["end_date"]
    return predicted.select(
        "customer_id",
        "is_returning_customer",
        F.when(F.col("predicted_order_time") <= ntz_literal(end_date), 1).otherwise(0).cast("int").alias("prediction"),
        F.lit(None).cast("double").alias("score"),
    )


def regression_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn stand-in predicted next-order times into return predictions against the horizon end."""
    table, _ = build_features(spark, tables_dir)
    scoring = feats.scoring_set(read_customer_labels(spark, tables_dir), table)
    return label_by_horizon(predicted_times(stand_in_hours(scoring)), horizon_end(table))


REGRESSION_TO_LABEL_SQL = f"""
WITH p AS ({PREDICTED_ORDER_TIME_SQL}),
s AS ({SCORING_SET_SUCCESSFUL_ONLY_SQL}),
e AS ({HORIZON_END_DATE_SQL})
SELECT s.customer_id, s.is_returning_customer,
       CASE WHEN p.predicted_order_time <= e.end_date THEN 1 ELSE 0 END AS prediction, CAST(NULL AS DOUBLE) AS score
FROM s JOIN p ON s.customer_id = p.customer_id, e
"""


def _split_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Splits scan their input several times (counts, boundaries, marking); the
    # stored feature table makes each scan a Parquet read instead of a rebuild.
    return materialize(spark, tables_dir)[0]


def split_chronological(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Chronological split of the feature table: the latest fifth validates."""
    table = _split_input(spark, tables_dir)
    out = splits.split_chronological(table, fraction)
    return out.select("customer_id", "order_time", "customer_order_rank", "is_validation")


SPLIT_CHRONOLOGICAL_SQL = f"""
WITH f AS ({FEATURE_TABLE_SUCCESSFUL_ONLY_SQL}),
r AS (SELECT customer_id, order_time, customer_order_rank,
             row_number() OVER (ORDER BY order_time, customer_id, customer_order_rank) AS rn,
             count(*) OVER () AS n FROM f)
SELECT customer_id, order_time, customer_order_rank, rn > round_even(n * 0.8, 0) AS is_validation FROM r
"""


def split_random(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random split of the feature table with exactly ceil(n*f) validation rows."""
    table = _split_input(spark, tables_dir)
    out = splits.split_random(table, fraction, seed)
    return out.select("customer_id", "order_time", "customer_order_rank", "is_validation")


def split_stratified(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded random split keeping the order-level label's class shares."""
    table = _split_input(spark, tables_dir)
    out = splits.split_stratified(table, "is_returning_customer", fraction, seed)
    return out.select("customer_id", "order_time", "customer_order_rank", "is_returning_customer", "is_validation")
