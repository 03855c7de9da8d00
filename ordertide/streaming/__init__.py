"""Structured Streaming ingest: sinks, the two-branch pipeline, starting positions and publishing."""
from ordertide.streaming.publish import to_messages, publish_to_log, publish_to_kafka

__all__ = [
    "to_messages",
    "publish_to_log",
    "publish_to_kafka",
]
