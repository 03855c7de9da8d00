"""ordertide: retail order ingestion and analytics on Apache Spark.

Nested order events are assembled from order, line, product and customer
tables, published as keyed JSON messages (Kafka or a folder-backed message
log), ingested by Structured Streaming into a date-partitioned Parquet bronze
table with a quarantine for unreadable records, and audited with DataFrame
queries. Every step is a DataFrame transformation, so Catalyst plans it and
the same code serves batch and streaming inputs.
"""

__all__ = ["schemas"]
