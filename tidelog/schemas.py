"""Envelope and record schemas of the customer, order and login topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The raw log envelope: the columns of Spark's Kafka source, so a Parquet copy
# of a topic and the topic itself are read the same way.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Topic names.
CUSTOMER_TOPIC = "customer-events-v1"
ORDER_TOPIC = "order-events-v1"
LOGIN_TOPIC = "login-events-v1"
DISPLAY_ORDER_TOPIC = "display-order-events-v1"
LOGIN_COUNT_TOPIC = "login-count-events-v1"

# Consumer groups of the two applications.
DISPLAY_GROUP = "order-display-app"
LOGIN_GROUP = "login-counter-app"

# Allowed names of the order event type: UPDATED (created or edited) and
# RAISED (submitted).  Matching is exact and case-sensitive.
ORDER_EVENT_TYPES = ("UPDATED", "RAISED")


@dataclass(frozen=True)
class RecordSpec:
    """A JSON record type: its string fields and optional enum constraints."""

    name: str
    fields: tuple[str, ...]
    enums: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])


CUSTOMER = RecordSpec("CustomerEvent", ("customerId", "customerName"))
ORDER = RecordSpec(
    "OrderEvent",
    ("orderId", "eventType", "customerId"),
    enums=(("eventType", ORDER_EVENT_TYPES),),
)
LOGIN = RecordSpec("LoginEvent", ("userId",))
DISPLAY_ORDER = RecordSpec("DisplayOrderEvent", ("orderId", "customerName"))

# Table names of the Parquet copies of the topics and of saved state.
TABLES = {
    CUSTOMER_TOPIC: "customer_events",
    ORDER_TOPIC: "order_events",
    LOGIN_TOPIC: "login_events",
}
