"""Declared schemas of the input tables.

Inputs are always read under these schemas, never inferred, so a file whose
columns drift from these declarations fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 raw columns of an order attempt, in file order.
ORDER_COLUMNS = [
    "customer_id",
    "order_date",
    "order_hour",
    "customer_order_rank",
    "is_failed",
    "voucher_amount",
    "delivery_fee",
    "amount_paid",
    "restaurant_id",
    "city_id",
    "payment_id",
    "platform_id",
    "transmission_id",
]

ORDER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_hour", T.IntegerType()),
        T.StructField("customer_order_rank", T.IntegerType()),
        T.StructField("is_failed", T.IntegerType()),
        T.StructField("voucher_amount", T.DoubleType()),
        T.StructField("delivery_fee", T.DoubleType()),
        T.StructField("amount_paid", T.DoubleType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("payment_id", T.IntegerType()),
        T.StructField("platform_id", T.IntegerType()),
        T.StructField("transmission_id", T.IntegerType()),
    ]
)

ORDER_FEED_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType())]
    + list(ORDER_LOG_SCHEMA.fields)
    + [T.StructField("received_at", T.TimestampNTZType())]
)
FEED_COLUMNS = ORDER_FEED_SCHEMA.fieldNames()

CUSTOMER_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("is_returning_customer", T.IntegerType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("count_failed_orders", T.BooleanType()),
        T.StructField("split_data", T.StringType()),
        T.StructField("balance_classes", T.BooleanType()),
        T.StructField("random_seed", T.IntegerType()),
        T.StructField("early_stopping_rounds", T.IntegerType()),
        T.StructField("validation_data_size", T.DoubleType()),
        T.StructField("inf_time_to_next_order", T.IntegerType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("lifecycle_stage", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

RUN_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("is_returning_customer", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

SCHEMAS = {
    "order_log": ORDER_LOG_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "customer_labels": CUSTOMER_LABELS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
}
