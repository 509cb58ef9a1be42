"""Shared pieces of the SQL statements that state job results (DuckDB dialect)."""

# Whole hours since 1970-01-01 of an attempt's date and hour.
HOUR_INDEX = "((order_date - DATE '1970-01-01') * 24 + order_hour)"
ORDER_TIME = "(CAST(order_date AS TIMESTAMP) + to_hours(order_hour))"
# The sequence order of a customer's attempts.
SEQUENCE_ORDER = (
    "order_date, order_hour, customer_order_rank ASC NULLS LAST, is_failed, voucher_amount, "
    "delivery_fee, amount_paid, restaurant_id, city_id, payment_id, platform_id, transmission_id"
)
RAW = (
    "customer_id, order_date, order_hour, customer_order_rank, is_failed, voucher_amount, "
    "delivery_fee, amount_paid, restaurant_id, city_id, payment_id, platform_id, transmission_id"
)
KEPT = f"(SELECT DISTINCT {RAW} FROM order_log WHERE order_date >= DATE '2015-03-01')"


def gaps_counting_failed(source: str) -> str:
    """Gaps with every attempt counted, over a relation with the 13 raw columns."""
    return f"""
SELECT customer_id, order_date, order_hour,
       CAST(row_number() OVER w AS INTEGER) AS customer_order_rank,
       is_failed, voucher_amount, delivery_fee, amount_paid, restaurant_id, city_id,
       payment_id, platform_id, transmission_id,
       {ORDER_TIME} AS order_time,
       CAST({HOUR_INDEX} - lag({HOUR_INDEX}) OVER w AS BIGINT) AS time_since_last_order,
       CAST(lead({HOUR_INDEX}) OVER w - {HOUR_INDEX} AS BIGINT) AS time_to_next_order,
       CASE WHEN lead({HOUR_INDEX}) OVER w - {HOUR_INDEX} <= 4320 THEN 1 ELSE 0 END AS is_returning_customer
FROM {source}
WINDOW w AS (PARTITION BY customer_id ORDER BY {SEQUENCE_ORDER})
"""


def gaps_successful_only(source: str) -> str:
    """Gaps linking successful attempts only; failed attempts keep empty gaps."""
    return f"""
SELECT customer_id, order_date, order_hour, customer_order_rank,
       is_failed, voucher_amount, delivery_fee, amount_paid, restaurant_id, city_id,
       payment_id, platform_id, transmission_id,
       {ORDER_TIME} AS order_time,
       CASE WHEN is_failed = 0 THEN CAST({HOUR_INDEX} - lag({HOUR_INDEX}) OVER w AS BIGINT) END
           AS time_since_last_order,
       CASE WHEN is_failed = 0 THEN CAST(lead({HOUR_INDEX}) OVER w - {HOUR_INDEX} AS BIGINT) END
           AS time_to_next_order,
       CASE WHEN is_failed = 0 AND lead({HOUR_INDEX}) OVER w - {HOUR_INDEX} <= 4320 THEN 1 ELSE 0 END
           AS is_returning_customer
FROM {source}
WINDOW w AS (PARTITION BY customer_id, is_failed ORDER BY {SEQUENCE_ORDER})
"""


def cyclic(expr: str, period: int, offset: int = 0) -> tuple[str, str]:
    shifted = f"({expr} - {offset})" if offset else f"({expr})"
    angle = f"CAST({shifted} AS DOUBLE) * (2 * pi() / {period})"
    return f"sin({angle})", f"cos({angle})"


def feature_columns(with_failed: bool) -> str:
    """Feature projection over a gaps relation ``g``; indicators are left to the caller."""
    hs, hc = cyclic("order_hour", 24)
    ds, dc = cyclic("dayofmonth(order_date)", 30, 1)
    ws, wc = cyclic("isodow(order_date) - 1", 7)
    ms, mc = cyclic("month(order_date)", 12, 1)
    failed = "is_failed, " if with_failed else ""
    return f"""customer_id, order_time, customer_order_rank, {failed}voucher_amount, delivery_fee, amount_paid,
       time_since_last_order, time_to_next_order, is_returning_customer,
       CAST(year(order_date) AS INTEGER) AS year,
       {hs} AS hour_sin, {hc} AS hour_cos, {ds} AS day_of_month_sin, {dc} AS day_of_month_cos,
       {ws} AS day_of_week_sin, {wc} AS day_of_week_cos, {ms} AS month_sin, {mc} AS month_cos"""
