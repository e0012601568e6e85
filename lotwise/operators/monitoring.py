"""Monitoring of bad input across the three write services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.intake import judge_order_requests
from lotwise.operators.lifecycle import validate_transitions
from lotwise.operators.receipts import judge_receipts
from lotwise.sources.commands import decode_order_fields, decode_receipt_fields
from lotwise.sources.tables import distinct_requests


def rejection_summary(
    receipts: DataFrame, order_requests: DataFrame, status_requests: DataFrame, medicines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Requests per (kind, outcome) with their first and last send times."""
    r = judge_receipts(decode_receipt_fields(receipts)).select(
        F.lit("receipt").alias("request_kind"), F.coalesce("reason", F.lit("accepted")).alias("outcome"), "sent_at"
    )
    o = judge_order_requests(decode_order_fields(order_requests), medicines).select(
        F.lit("order").alias("request_kind"), F.coalesce("reason", F.lit("accepted")).alias("outcome"), "sent_at"
    )
    sent = distinct_requests(status_requests).select("seq", "sent_at")
    s = validate_transitions(status_requests, orders).join(sent, "seq").select(
        F.lit("status").alias("request_kind"), "outcome", "sent_at"
    )
    return (
        r.unionByName(o)
        .unionByName(s)
        .groupBy("request_kind", "outcome")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
