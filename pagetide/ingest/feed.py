"""Parse the server-sent events (SSE) feed, in which only ``data:`` lines carry a payload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_text import is_json
from pagetide.plans.lineage import evaluate_once

PAYLOAD_PREFIX = "data: "
_MALFORMED_PREFIX_PATTERN = r"(?i)\A\s*data:"


def payload_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with a payload and extract it as ``message``."""
    return (
        lines.where(_has_payload()).withColumn("message", _payload()).drop("line_text")
    )


def feed_messages(lines: DataFrame) -> DataFrame:
    """Extract a ``message`` from each data line, with any validation error as ``reason``.

    ``reason`` is null if the message can be published. A line with a malformed prefix is kept
    verbatim, since it probably contains an event that would otherwise be silently dropped.
    """
    line_text = F.col("line_text")
    message = F.col("message")
    reason = (
        F.when(~_has_payload(), "bad_prefix")
        .when(message == "", "empty_payload")
        .when(~is_json(message), "bad_json")
    )
    data_lines = lines.where(
        _has_payload() | line_text.rlike(_MALFORMED_PREFIX_PATTERN)
    )
    messages = data_lines.withColumn(
        "message", F.when(_has_payload(), _payload()).otherwise(line_text)
    )
    return evaluate_once(messages, reason=reason).drop("line_text")


def connection_stats(lines: DataFrame) -> DataFrame:
    """Count each connection's lines by type and flag connections that dropped mid-event."""
    line_type = (
        F.when(F.col("line_text") == "", "blank")
        .when(~_has_payload(), "other")
        .when(is_json(_payload()), "published")
        .otherwise("broken")
    )
    counts = [
        F.count_if(F.col("kind") == name).alias(f"{name}_lines")
        for name in ("blank", "published", "broken", "other")
    ]
    return (
        evaluate_once(lines, kind=line_type)
        .groupBy("connection_id")
        .agg(
            F.min("received_at").alias("opened_at"),
            F.max("received_at").alias("closed_at"),
            *counts,
            F.max_by(F.col("kind") == "broken", "line_id").alias("ended_broken"),
        )
    )


def _has_payload() -> Column:
    return F.col("line_text").startswith(PAYLOAD_PREFIX)


def _payload() -> Column:
    return F.substr("line_text", F.lit(len(PAYLOAD_PREFIX) + 1))
