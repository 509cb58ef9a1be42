"""Customers are described by what was known on the snapshot day."""

import datetime as dt

from comeback.plans.snapshot_jobs import describe_customers

DAY = dt.datetime(2016, 9, 2)


def test_later_orders_only_set_the_label(spark):
    orders = spark.createDataFrame(
        [
            ("a", dt.datetime(2016, 8, 31, 12), 1, None, 10.0),
            ("a", dt.datetime(2016, 9, 1, 12), 2, 24, 20.0),
            ("a", dt.datetime(2016, 9, 2), 3, 12, 999.0),
            ("b", dt.datetime(2015, 6, 1), 7, 48, 5.0),
            ("b", dt.datetime(2017, 3, 1), 8, 9999, 999.0),
            ("new", dt.datetime(2017, 2, 28, 23), 1, None, 999.0),
        ],
        "customer_id string, order_time timestamp_ntz, customer_order_rank int, time_since_last_order long, amount_paid double",
    ).selectExpr("*", "0D AS voucher_amount", "0D AS delivery_fee")
    found = {r.customer_id: r for r in describe_customers(orders, DAY).collect()}
    a, b, new = found["a"], found["b"], found["new"]
    assert (a.returned, a.orders, a.last_rank, a.hours_since_last, a.hours_since_first) == (1, 2, 2, 12, 36)
    assert (a.last_gap, a.mean_gap, a.mean_amount_paid, a.orders_30_days) == (24, 24, 15.0, 2)
    assert (b.returned, b.orders, b.last_gap, b.orders_365_days) == (0, 1, 48, 0)
    assert (new.returned, new.orders, new.hours_since_last, new.mean_amount_paid) == (1, 0, -1, -1)
