"""Explicit schemas of the landed tables and of the records the jobs emit.

Nothing is inferred: readers apply these, so a drifted file fails at analysis
time instead of silently changing types.
"""

from pyspark.sql import types as T

OP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("operation", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)

INT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("random_int", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_TUPLES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

FIB_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("master_id", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("replied_at", T.TimestampType()),
    ]
)

FIB_RUNS = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("master_id", T.StringType()), T.StructField("started_at", T.TimestampType())]
)

RAW_SENDERS = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("source_id", T.LongType())])

TABLES = {
    "op_events": OP_EVENTS,
    "int_events": INT_EVENTS,
    "raw_tuples": RAW_TUPLES,
    "raw_senders": RAW_SENDERS,
    "fib_requests": FIB_REQUESTS,
    "fib_runs": FIB_RUNS,
}

# The tuple a producer sends on the "operations" topic, as JSON text.
OPERATION_TUPLE = T.StructType(
    [
        T.StructField("operation", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# The window summary record written by the alert jobs.
SUMMARY = T.StructType(
    [
        T.StructField("sumOfOperations", T.LongType()),
        T.StructField("beginningTimestamp", T.LongType()),
        T.StructField("endTimestamp", T.LongType()),
    ]
)

SUMMARY_BY_SOURCE = T.StructType([T.StructField("source_id", T.LongType())] + SUMMARY.fields)

SUMMARY_COLUMNS = ["sumOfOperations", "beginningTimestamp", "endTimestamp"]
