"""How long customers take to order again, and which of them are worth a voucher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.functions.time import hours_between
from comeback.operators.ranges import running_totals
from comeback.plans.feature_jobs import materialize
from comeback.plans.history_jobs import kept_orders
from comeback.plans.sql_parts import KEPT, gaps_successful_only
from comeback.sources.readers import read_run_predictions
from comeback.sources.store import write_scratch

VOUCHER_VALUE = 5.0
# Share of the customers who would stay away that a voucher brings back.
WON_BACK = 0.1
# Totals closer than this count as equal: they are sums of rounded amounts.
GAIN_TOLERANCE = 0.000001


def return_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders followed by another within each number of days, for first orders and for later ones."""
    return waiting_curve(materialize(spark, tables_dir, count_failed=False)[0])


def waiting_curve(features: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the time to the next order, from a feature table.

    An order without a next one is known to have waited until the last order of
    the table; it leaves the count after that day, so recent orders don't pull
    the curve down. Orders are counted per day first: the windows then handle
    one row per day of the log.
    """
    last_time = features.agg(F.max("order_time").alias("last_time")).scalar()
    returns = F.col("time_to_next_order").isNotNull()
    hours = F.coalesce("time_to_next_order", hours_between(F.col("order_time"), F.col("last_time")))
    waits = features.withColumn("last_time", last_time).select(
        F.col("time_since_last_order").isNull().alias("first_order"), F.floor(hours / 24).cast("long").alias("day"), returns.alias("returns")
    )
    days = waits.groupBy("first_order", "day").agg(F.count("*").alias("orders"), F.count_if("returns").alias("returned"))
    by_day = Window.partitionBy("first_order")
    at_risk = days.withColumn("at_risk", F.sum("orders").over(by_day.orderBy(F.desc("day")))).where("returned > 0")
    # The product of the shares that stay away, as a sum of logarithms; nobody is left once all have returned.
    stay_away = F.exp(F.sum(F.log1p(-F.col("returned") / F.col("at_risk"))).over(by_day.orderBy("day")))
    share = F.when(F.col("returned") == F.col("at_risk"), 1.0).otherwise(1 - stay_away)
    return at_risk.select("first_order", "day", "at_risk", "returned", share.alias("returned_share"))


RETURN_TIME_CURVE_SQL = f"""
WITH g AS (SELECT * FROM ({gaps_successful_only(KEPT)}) WHERE is_failed = 0),
w AS (SELECT time_since_last_order IS NULL AS first_order, time_to_next_order IS NOT NULL AS returns,
             coalesce(time_to_next_order, date_diff('hour', order_time, (SELECT max(order_time) FROM g))) // 24 AS day FROM g),
d AS (SELECT first_order, day, count(*) AS n, count(*) FILTER (WHERE returns) AS r FROM w GROUP BY ALL),
k AS (SELECT *, sum(n) OVER (PARTITION BY first_order ORDER BY day DESC) AS at_risk FROM d)
SELECT first_order, day, CAST(at_risk AS BIGINT) AS at_risk, r AS returned,
       1 - product(1 - r / at_risk) OVER (PARTITION BY first_order ORDER BY day) AS returned_share
FROM k WHERE r > 0
"""


def voucher_threshold_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored run, the score up to which customers should get a voucher so that the vouchers gain the most."""
    spent = kept_orders(spark, tables_dir).where("is_failed = 0").groupBy("customer_id").agg(F.avg("amount_paid").alias("order_value"))
    return best_thresholds(read_run_predictions(spark, tables_dir), spent)


def best_thresholds(predictions: DataFrame, order_values: DataFrame, voucher: float = VOUCHER_VALUE, won_back: float = WON_BACK) -> DataFrame:
    """Per run, the highest-gaining threshold on ``score`` for handing out vouchers.

    A voucher for a customer who returns anyway costs its value; one for a
    customer who would stay away gains ``won_back`` of the order it may bring.
    Customers without an order value, or without a score, are no candidates.
    The lowest of equally good thresholds is taken, and none if no threshold gains.
    """
    columns = ["run_id", "customer_id", "is_returning_customer", "score"]
    scored = predictions.where(F.col("score").isNotNull() & ~F.isnan("score")).select(*columns).distinct()
    candidates = scored.join(order_values.where("order_value IS NOT NULL"), "customer_id")
    returns = F.col("is_returning_customer") == 1
    gain = F.when(returns, -voucher).otherwise(won_back * (F.col("order_value") - voucher))
    by_score = candidates.groupBy("run_id", "score").agg(
        F.count("*").alias("vouchers"), F.count_if(returns).alias("returning_vouchers"), F.sum(gain).alias("gain")
    )
    # Read three times below: for the borders, the totals and the highest of them.
    by_score = write_scratch(predictions.sparkSession, by_score, "voucher-gains")
    totals = running_totals(by_score, "score", ["vouchers", "returning_vouchers", "gain"], group="run_id")
    highest = totals.groupBy("run_id").agg(F.max("gain_so_far").alias("highest"), F.max("vouchers_total").alias("candidates"))
    reached = F.col("gain_so_far") >= F.col("highest") - GAIN_TOLERANCE
    chosen = F.struct(F.col("score").alias("threshold"), F.col("vouchers_so_far"), F.col("returning_vouchers_so_far"), F.col("gain_so_far"))
    best = totals.join(highest, "run_id").groupBy("run_id", "candidates", "highest").agg(F.min(F.when(reached, chosen)).alias("best"))
    gains = F.col("highest") > GAIN_TOLERANCE
    return best.select(
        "run_id",
        "candidates",
        F.when(gains, F.col("best.threshold")).alias("threshold"),
        F.when(gains, F.col("best.vouchers_so_far")).otherwise(0).alias("vouchers"),
        F.when(gains, F.col("best.returning_vouchers_so_far")).otherwise(0).alias("returning_vouchers"),
        F.when(gains, F.col("best.gain_so_far")).otherwise(0.0).alias("gain"),
    )


VOUCHER_THRESHOLD_CHOICE_SQL = f"""
WITH v AS (SELECT customer_id, avg(amount_paid) AS v FROM {KEPT} WHERE is_failed = 0 GROUP BY customer_id),
c AS (SELECT DISTINCT run_id, customer_id, is_returning_customer AS y, score FROM run_predictions WHERE NOT isnan(score)),
t AS (SELECT run_id, score, count(*) OVER w AS n, count(*) FILTER (WHERE y = 1) OVER w AS r,
             sum(CASE WHEN y = 1 THEN -5 ELSE 0.1 * (v - 5) END) OVER w AS g, count(*) OVER (PARTITION BY run_id) AS c
      FROM c JOIN v USING (customer_id) WHERE v IS NOT NULL WINDOW w AS (PARTITION BY run_id ORDER BY score)),
b AS (SELECT *, max(g) OVER (PARTITION BY run_id) AS best FROM t),
p AS (SELECT * FROM b WHERE g >= best - 0.000001 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY score) = 1)
SELECT run_id, c AS candidates, CASE WHEN best > 0.000001 THEN score END AS threshold,
       CASE WHEN best > 0.000001 THEN n ELSE 0 END AS vouchers, CASE WHEN best > 0.000001 THEN r ELSE 0 END AS returning_vouchers,
       CASE WHEN best > 0.000001 THEN g ELSE 0.0 END AS gain
FROM p
"""
