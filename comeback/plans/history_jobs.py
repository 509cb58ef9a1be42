"""Jobs over the raw order log: cleaning, timestamps, calendar parts and order gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions.time import calendar_columns, cyclic_columns, order_time
from comeback.operators import cleaning, history
from comeback.operators.cleaning import DEFAULT_START_DATE
from comeback.plans.sql_parts import (
    KEPT,
    ORDER_TIME,
    RAW,
    SEQUENCE_ORDER,
    cyclic,
    gaps_counting_failed,
    gaps_successful_only,
)
from comeback.sources.readers import read_order_log

# Missing gaps are replaced by this many hours before a model sees them.
DEFAULT_GAP_SENTINEL = 20000


def kept_orders(spark: SparkSession, tables_dir: str, start_date: str = DEFAULT_START_DATE) -> DataFrame:
    """Order-log rows from the start date on, exact copies once."""
    return cleaning.drop_duplicate_orders(cleaning.filter_start_date(read_order_log(spark, tables_dir), start_date))


def order_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt's local date and hour as one zone-less timestamp."""
    log = read_order_log(spark, tables_dir)
    return log.select("customer_id", "order_date", "order_hour", order_time().alias("order_time"))


ORDER_TIMESTAMP_SQL = f"SELECT customer_id, order_date, order_hour, {ORDER_TIME} AS order_time FROM order_log"


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of month, weekday (Monday 0), month and year of each attempt."""
    log = read_order_log(spark, tables_dir)
    cal = calendar_columns("order_date")
    return log.select("customer_id", "order_date", *[cal[c].alias(c) for c in ("day_of_month", "day_of_week", "month", "year")])


CALENDAR_FEATURES_SQL = """
SELECT customer_id, order_date, CAST(dayofmonth(order_date) AS INTEGER) AS day_of_month,
       CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week, CAST(month(order_date) AS INTEGER) AS month,
       CAST(year(order_date) AS INTEGER) AS year
FROM order_log
"""


def cyclic_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of hour, day of month, weekday and month for each attempt."""
    log = read_order_log(spark, tables_dir)
    cal = calendar_columns("order_date")
    cyc = cyclic_columns(F.col("order_hour"), cal["day_of_month"], cal["day_of_week"], cal["month"])
    return log.select("customer_id", "order_date", "order_hour", *[v.alias(k) for k, v in cyc.items()])


def _cyclic_sql() -> str:
    hs, hc = cyclic("order_hour", 24)
    ds, dc = cyclic("dayofmonth(order_date)", 30, 1)
    ws, wc = cyclic("isodow(order_date) - 1", 7)
    ms, mc = cyclic("month(order_date)", 12, 1)
    return f"""
SELECT customer_id, order_date, order_hour, {hs} AS hour_sin, {hc} AS hour_cos,
       {ds} AS day_of_month_sin, {dc} AS day_of_month_cos, {ws} AS day_of_week_sin, {wc} AS day_of_week_cos,
       {ms} AS month_sin, {mc} AS month_cos
FROM order_log
"""


CYCLIC_ENCODING_SQL = _cyclic_sql()


def filter_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts dated on or after 2015-03-01, all 13 columns, repeated rows kept."""
    return cleaning.filter_start_date(read_order_log(spark, tables_dir))


FILTER_START_DATE_SQL = f"SELECT {RAW} FROM order_log WHERE order_date >= DATE '2015-03-01'"


def drop_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts from the start date on, each distinct row once."""
    return kept_orders(spark, tables_dir)


DROP_DUPLICATE_ORDERS_SQL = f"SELECT * FROM {KEPT}"


def exclude_failed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful attempts with the failure flag dropped."""
    return cleaning.exclude_failed_orders(read_order_log(spark, tables_dir))


EXCLUDE_FAILED_ORDERS_SQL = f"SELECT {RAW.replace('is_failed, ', '')} FROM order_log WHERE is_failed = 0"


def count_early_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts dated before the start date, and all attempts."""
    return cleaning.count_early_orders(read_order_log(spark, tables_dir))


COUNT_EARLY_ORDERS_SQL = """
SELECT CAST(count(*) FILTER (WHERE order_date < DATE '2015-03-01') AS BIGINT) AS early_rows,
       CAST(count(*) AS BIGINT) AS total_rows
FROM order_log
"""


def count_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies of identical attempts after the date filter, and duplicated groups."""
    return cleaning.count_duplicate_orders(cleaning.filter_start_date(read_order_log(spark, tables_dir)))


COUNT_DUPLICATE_ORDERS_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_copies,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_groups
FROM (SELECT count(*) AS n FROM order_log WHERE order_date >= DATE '2015-03-01' GROUP BY ALL_COLS)
""".replace("ALL_COLS", RAW)


def order_gaps_counting_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: gaps to the neighbouring attempts, recomputed rank and 180-day label."""
    return history.order_gaps(read_order_log(spark, tables_dir), count_failed=True)


ORDER_GAPS_COUNTING_FAILED_SQL = gaps_counting_failed("order_log")


def order_gaps_successful_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: gaps and label over successful attempts; failed ones keep empty gaps."""
    return history.order_gaps(read_order_log(spark, tables_dir), count_failed=False)


ORDER_GAPS_SUCCESSFUL_ONLY_SQL = gaps_successful_only("order_log")


def customer_history(spark: SparkSession, tables_dir: str, customer_id: str | None = None) -> DataFrame:
    """One customer's gaps rows; by default the customer with most attempts (ties: smallest id)."""
    log = read_order_log(spark, tables_dir)
    if customer_id is None:
        busiest = history.busiest_customer(log).first()
        customer_id = busiest.customer_id if busiest else None
    # Filtered first: the id reaches the scan, and only this customer's rows are put in sequence.
    return history.order_gaps(history.customer_history(log, customer_id), count_failed=True)


CUSTOMER_HISTORY_SQL = f"""
WITH g AS ({gaps_counting_failed("order_log")}),
top AS (SELECT customer_id FROM order_log GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT g.* FROM g JOIN top USING (customer_id)
"""


def latest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's last kept attempt with its gaps (failed attempts counted)."""
    return history.latest_order(history.order_gaps(kept_orders(spark, tables_dir), count_failed=True))


LATEST_ORDER_SQL = f"""
WITH g AS ({gaps_counting_failed(KEPT)})
SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_order_rank DESC) = 1
"""


def fill_missing_gaps(spark: SparkSession, tables_dir: str, sentinel: int = DEFAULT_GAP_SENTINEL) -> DataFrame:
    """Gaps with every null replaced by the sentinel, so models receive numbers."""
    gaps = history.order_gaps(read_order_log(spark, tables_dir), count_failed=True)
    return gaps.select(
        "customer_id",
        "customer_order_rank",
        F.coalesce("time_since_last_order", F.lit(sentinel).cast("long")).alias("time_since_last_order"),
        F.coalesce("time_to_next_order", F.lit(sentinel).cast("long")).alias("time_to_next_order"),
    )


FILL_MISSING_GAPS_SQL = f"""
SELECT customer_id, customer_order_rank, coalesce(time_since_last_order, 20000) AS time_since_last_order,
       coalesce(time_to_next_order, 20000) AS time_to_next_order
FROM ({gaps_counting_failed("order_log")})
"""


def rank_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept attempts whose supplied rank differs from the count of successes so far."""
    return history.rank_consistency_audit(kept_orders(spark, tables_dir))


RANK_CONSISTENCY_AUDIT_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN is_failed = 0 THEN CAST(row_number() OVER (PARTITION BY customer_id, is_failed
                 ORDER BY {SEQUENCE_ORDER}) AS INTEGER) END AS expected_rank
  FROM {KEPT}
)
SELECT customer_id, {ORDER_TIME} AS order_time, is_failed, customer_order_rank, expected_rank
FROM s WHERE customer_order_rank IS DISTINCT FROM expected_rank
"""


def customer_failure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than one attempt and more than one failure."""
    return history.customer_failure_audit(read_order_log(spark, tables_dir))


CUSTOMER_FAILURE_AUDIT_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(CASE WHEN is_failed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM order_log GROUP BY customer_id
HAVING count(*) > 1 AND sum(CASE WHEN is_failed = 1 THEN 1 ELSE 0 END) > 1
"""
