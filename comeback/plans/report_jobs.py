"""Reports over orders and stored scores: who comes back, and how far models and labels can be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.operators import cleaning, evaluation, history
from comeback.operators.cleaning import DEFAULT_START_DATE
from comeback.plans.evaluation_jobs import DISTINCT_PREDICTIONS_SQL
from comeback.plans.history_jobs import kept_orders
from comeback.plans.sql_parts import KEPT, RAW, gaps_successful_only
from comeback.plans.stream_jobs import DEDUP_FEED_SQL
from comeback.sources.readers import read_order_feed, read_order_log, read_run_predictions
from comeback.sources.schemas import ORDER_COLUMNS
from comeback.streaming.feed import WINDOW_DAYS, WINDOW_START, earliest_deliveries

CODE_COLUMNS = ["is_failed", "order_hour", "payment_id", "platform_id", "transmission_id", "city_id", "restaurant_id"]
MONEY_COLUMNS = ["voucher_amount", "delivery_fee", "amount_paid"]

ALL_ORDERS_SQL = f"""
(SELECT {RAW} FROM order_log WHERE order_date >= DATE '2015-03-01'
 UNION SELECT {RAW} FROM {DEDUP_FEED_SQL} WHERE order_date >= DATE '2015-03-01')
"""


def _month(date: str = "order_date") -> Column:
    return F.trunc(date, "month")


def _before_log_end() -> Column:
    """Only these orders have a full horizon of later orders behind them."""
    return F.col("order_date") < F.lit(WINDOW_START).cast("date")


def all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log and feed orders from the start date on, exact copies once; ``in_log`` tells which the log has."""
    log = read_order_log(spark, tables_dir).select(*ORDER_COLUMNS, F.lit(True).alias("in_log"))
    arrived = earliest_deliveries(read_order_feed(spark, tables_dir)).select(*ORDER_COLUMNS, F.lit(False).alias("in_log"))
    orders = cleaning.filter_start_date(log.unionByName(arrived), DEFAULT_START_DATE)
    return orders.groupBy(*ORDER_COLUMNS).agg(F.max("in_log").alias("in_log"))


def successful_gaps(orders: DataFrame) -> DataFrame:
    return history.order_gaps(orders.where("is_failed = 0"), count_failed=False)


def cohort_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers whose second successful order comes within 180 days, by month of their first."""
    first = successful_gaps(all_orders(spark, tables_dir)).where(F.col("time_since_last_order").isNull() & _before_log_end())
    cohorts = first.groupBy(_month().alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.sum("is_returning_customer").alias("returned")
    )
    return cohorts.withColumn("return_rate", F.col("returned") / F.col("customers"))


COHORT_RETURN_RATES_SQL = f"""
WITH s AS (SELECT customer_id, CAST(order_date AS TIMESTAMP) + to_hours(order_hour) AS t FROM {ALL_ORDERS_SQL} WHERE is_failed = 0),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t) AS n FROM s),
c AS (SELECT customer_id, min(t) AS first, max(t) FILTER (WHERE n = 2) AS second FROM n GROUP BY customer_id)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE second <= first + INTERVAL 4320 HOUR) AS returned,
       count(*) FILTER (WHERE second <= first + INTERVAL 4320 HOUR) / count(*) AS return_rate
FROM c WHERE first < TIMESTAMP '2017-03-01' GROUP BY 1
"""


def restaurant_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and share of orders followed by a return within 180 days, per restaurant and city.

    Orders are summed per customer first, so a restaurant that holds a large
    share of them costs one row per customer, spread over tasks.
    """
    orders = successful_gaps(all_orders(spark, tables_dir)).where(_before_log_end())
    place = ["restaurant_id", "city_id"]
    by_customer = orders.groupBy(*place, "customer_id").agg(F.count("*").alias("orders"), F.sum("is_returning_customer").alias("returned"))
    rates = by_customer.groupBy(*place).agg(
        F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"), F.sum("returned").alias("returned_orders")
    )
    return rates.withColumn("return_rate", F.col("returned_orders") / F.col("orders"))


RESTAURANT_RETURN_RATES_SQL = f"""
SELECT restaurant_id, city_id, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(is_returning_customer) AS BIGINT) AS returned_orders, sum(is_returning_customer) / count(*) AS return_rate
FROM ({gaps_successful_only(ALL_ORDERS_SQL)}) WHERE is_failed = 0 AND order_date < DATE '2017-03-01'
GROUP BY restaurant_id, city_id
"""


def label_censoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, order labels that say "no return" only because the log ends before the next order."""
    by_month = _month().alias("order_month")
    at_end = successful_gaps(kept_orders(spark, tables_dir)).groupBy(by_month).agg(
        F.count("*").alias("orders"), F.sum("is_returning_customer").alias("returning_at_log_end")
    )
    in_full = successful_gaps(all_orders(spark, tables_dir)).where("in_log").groupBy(by_month).agg(
        F.sum("is_returning_customer").alias("returning_in_full")
    )
    missed = F.col("returning_in_full") - F.col("returning_at_log_end")
    return at_end.join(in_full, "order_month").withColumn("censored_share", missed / F.col("orders"))


LABEL_CENSORING_REPORT_SQL = f"""
WITH a AS (SELECT date_trunc('month', order_date) AS m, count(*) AS n, sum(is_returning_customer) AS r
           FROM ({gaps_successful_only(KEPT)}) WHERE is_failed = 0 GROUP BY 1),
b AS (SELECT date_trunc('month', g.order_date) AS m, sum(g.is_returning_customer) AS r
      FROM ({gaps_successful_only(ALL_ORDERS_SQL)}) g SEMI JOIN {KEPT} k
      ON {" AND ".join(f"g.{c} IS NOT DISTINCT FROM k.{c}" for c in RAW.split(", "))}
      WHERE g.is_failed = 0 GROUP BY 1)
SELECT CAST(m AS DATE) AS order_month, n AS orders, CAST(a.r AS BIGINT) AS returning_at_log_end,
       CAST(b.r AS BIGINT) AS returning_in_full, (b.r - a.r) / n AS censored_share
FROM a JOIN b USING (m)
"""


def monthly_baseline_backtest(spark: SparkSession, tables_dir: str, first: str = "2015-04-01", last: str = WINDOW_START) -> DataFrame:
    """Quality of the rule "who ordered twice returns" as of the first day of every month."""
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    month = F.expr("interval 1 month")
    # An order answers the snapshots up to WINDOW_DAYS - 1 days before it and is history for all later ones.
    reach = F.greatest(F.add_months(_month(F.date_sub("order_date", WINDOW_DAYS)), 1), start)
    counts = all_orders(spark, tables_dir).groupBy("customer_id", _month().alias("month"), reach.alias("reach")).agg(
        F.count_if(F.col("is_failed") == 0).alias("successes")
    )
    snapshots = counts.where(F.col("reach") <= end).withColumn("snapshot_date", F.explode(F.sequence("reach", end, month)))
    past = F.col("month") < F.col("snapshot_date")
    customers = snapshots.groupBy("snapshot_date", "customer_id").agg(
        F.sum(F.when(past, F.col("successes")).otherwise(0)).alias("known"), F.max(~past).alias("returned")
    )
    predicted, returned = F.col("known") > 1, F.col("returned")
    tallies = customers.where("known > 0").groupBy("snapshot_date").agg(
        F.count("*").alias("customers"),
        F.count_if(predicted & returned).alias("true_positives"),
        F.count_if(predicted & ~returned).alias("false_positives"),
        F.count_if(~predicted & returned).alias("false_negatives"),
        F.count_if(~predicted & ~returned).alias("true_negatives"),
    )
    dates = spark.range(1).select(F.explode(F.sequence(start, end, month)).alias("snapshot_date"))
    hits = 2 * F.col("true_positives")
    score = F.try_divide(hits, hits + F.col("false_positives") + F.col("false_negatives"))
    return dates.join(tallies, "snapshot_date", "left").fillna(0).select(
        "*",
        F.try_divide(F.col("true_positives") + F.col("true_negatives"), "customers").alias("accuracy"),
        F.coalesce(score, F.lit(0.0)).alias("f1_1"),
    )


MONTHLY_BASELINE_BACKTEST_SQL = f"""
WITH o AS (SELECT customer_id, order_date, is_failed FROM {ALL_ORDERS_SQL}),
d AS (SELECT CAST(unnest(generate_series(DATE '2015-04-01', DATE '2017-03-01', INTERVAL 1 MONTH)) AS DATE) AS s),
c AS (SELECT s, customer_id, count(*) FILTER (WHERE is_failed = 0 AND order_date < s) AS k,
             count(*) FILTER (WHERE order_date BETWEEN s AND s + 179) > 0 AS r FROM d, o GROUP BY s, customer_id),
t AS (SELECT d.s, count(k) AS n, count(*) FILTER (WHERE k > 1 AND r) AS tp, count(*) FILTER (WHERE k > 1 AND NOT r) AS fp,
             count(*) FILTER (WHERE k = 1 AND r) AS fn, count(*) FILTER (WHERE k = 1 AND NOT r) AS tn
      FROM d LEFT JOIN c ON c.s = d.s AND k > 0 GROUP BY d.s)
SELECT s AS snapshot_date, n AS customers, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_1
FROM t
"""


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted return probabilities beside observed return rates, by score decile of each stored run.

    Equal scores share a decile: it follows from the share of the run's rows
    that score strictly lower.
    """
    scored = evaluation.distinct_predictions(read_run_predictions(spark, tables_dir)).where(F.col("score").isNotNull())
    return evaluation.calibration(scored)


SCORE_CALIBRATION_SQL = f"""
WITH p AS (SELECT * FROM {DISTINCT_PREDICTIONS_SQL} WHERE score IS NOT NULL),
d AS (SELECT *, 1 + (10 * (rank() OVER (PARTITION BY run_id ORDER BY score) - 1)) // count(*) OVER (PARTITION BY run_id) AS d FROM p)
SELECT run_id, CAST(d AS INTEGER) AS decile, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, count(*) FILTER (WHERE is_returning_customer = 1) / count(*) AS return_rate
FROM d GROUP BY run_id, d
"""


def voucher_targeting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who would get a return voucher in each stored run, and what those customers usually spend.

    Vouchers go to customers predicted not to return; rows with label 1 are
    vouchers spent on customers who return anyway.
    """
    targets = read_run_predictions(spark, tables_dir).where("prediction = 0").select("run_id", "customer_id", "is_returning_customer").distinct()
    spent = kept_orders(spark, tables_dir).where("is_failed = 0").groupBy("customer_id").agg(F.avg("amount_paid").alias("order_value"))
    return targets.join(spent, "customer_id", "left").groupBy("run_id", "is_returning_customer").agg(
        F.count("*").alias("customers"),
        F.count("order_value").alias("customers_with_orders"),
        F.avg("order_value").alias("mean_order_value"),
    )


VOUCHER_TARGETING_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT run_id, customer_id, is_returning_customer FROM run_predictions WHERE prediction = 0),
v AS (SELECT customer_id, avg(amount_paid) AS v FROM {KEPT} WHERE is_failed = 0 GROUP BY customer_id)
SELECT run_id, is_returning_customer, count(*) AS customers, count(v) AS customers_with_orders, avg(v) AS mean_order_value
FROM t LEFT JOIN v USING (customer_id) GROUP BY run_id, is_returning_customer
"""


def order_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's newly arrived orders are from the training orders, column by column.

    Codes are compared by total variation distance, money columns by the
    largest gap between the cumulative shares. Orders are counted per value
    first; sorting then handles distinct amounts, not orders.
    """
    trained = _value_counts(kept_orders(spark, tables_dir), [])
    arrived = _value_counts(earliest_deliveries(read_order_feed(spark, tables_dir)).withColumn("order_month", _month()), ["order_month"])
    values = trained.withColumnRenamed("rows", "trained").unionByName(
        arrived.select("column_name", "value").distinct().withColumn("trained", F.lit(0).cast("long"))
    ).groupBy("column_name", "value").agg(F.sum("trained").alias("trained"))
    totals = trained.groupBy("column_name").agg(F.sum("rows").alias("total"))
    is_money = F.col("column_name").isin(MONEY_COLUMNS)
    # Only money needs running totals; each code value is a group of its own.
    group = F.when(is_money, 0).otherwise(F.xxhash64("value"))
    values = values.withColumn("trained_up_to", F.sum("trained").over(Window.partitionBy("column_name", group).orderBy("value"))).join(F.broadcast(totals), "column_name", "left")
    months = arrived.withColumn("rows_up_to", F.sum("rows").over(Window.partitionBy("order_month", "column_name", group).orderBy("value")))
    orders = arrived.groupBy("order_month", "column_name").agg(F.sum("rows").alias("orders"))
    both = months.join(values, ["column_name", "value"]).join(F.broadcast(orders), ["order_month", "column_name"])

    total = F.greatest(F.coalesce("total", F.lit(0)), F.lit(1))
    new, old = F.col("rows") / F.col("orders"), F.col("trained") / total
    new_up_to, old_up_to = F.col("rows_up_to") / F.col("orders"), F.col("trained_up_to") / total
    before = F.abs((F.col("rows_up_to") - F.col("rows")) / F.col("orders") - (F.col("trained_up_to") - F.col("trained")) / total)
    # Values that the month lacks add their whole training share.
    variation = (F.sum(F.abs(new - old)) + F.max(F.when(F.col("total") > 0, 1.0).otherwise(0.0)) - F.sum(old)) / 2
    distance = F.when(is_money, F.max(F.greatest(F.abs(new_up_to - old_up_to), before))).otherwise(variation)
    return both.groupBy("order_month", "column_name", "orders").agg(distance.alias("distance"))


def _value_counts(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Orders per value of each compared column; ids stay exact as doubles below 2 ** 53."""
    columns = [F.col(c).cast("double").alias(c) for c in CODE_COLUMNS + MONEY_COLUMNS]
    long = orders.select(*keys, *columns).unpivot(keys, CODE_COLUMNS + MONEY_COLUMNS, "column_name", "value")
    return long.groupBy(*keys, "column_name", "value").agg(F.count("*").alias("rows"))


def _drift_sql(column: str) -> str:
    shares = f"""
 o AS (SELECT date_trunc('month', order_date) AS m, {column} AS v FROM {DEDUP_FEED_SQL}),
 n AS (SELECT m, count(*) AS n FROM o GROUP BY m), k AS (SELECT {column} AS v FROM {KEPT}),
 x AS (SELECT DISTINCT v FROM (SELECT v FROM o UNION ALL SELECT v FROM k)),
 p AS (SELECT n.m, n.n, x.v, coalesce(a.c, 0) / n.n AS p, coalesce(b.c, 0) / (SELECT count(*) FROM k) AS q
       FROM n CROSS JOIN x LEFT JOIN (SELECT m, v, count(*) AS c FROM o GROUP BY m, v) a ON a.m = n.m AND a.v = x.v
       LEFT JOIN (SELECT v, count(*) AS c FROM k GROUP BY v) b ON b.v = x.v)"""
    if column in MONEY_COLUMNS:
        running = "SELECT m, n, abs(sum(p) OVER w - sum(q) OVER w) AS d FROM p WINDOW w AS (PARTITION BY m ORDER BY v)"
        distance = f"max(d) AS distance FROM ({running})"
    else:
        distance = "sum(abs(p - q)) / 2 AS distance FROM p"
    return f"(WITH {shares} SELECT CAST(m AS DATE) AS order_month, '{column}' AS column_name, n AS orders, {distance} GROUP BY m, n)"


ORDER_DRIFT_REPORT_SQL = " UNION ALL ".join(f"SELECT * FROM {_drift_sql(column)}" for column in CODE_COLUMNS + MONEY_COLUMNS)
