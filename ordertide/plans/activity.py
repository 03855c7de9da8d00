"""Jobs that follow activity over time: user sessions and silent topic partitions.

Each function takes (spark, data_dir), reads its table as a stream and returns
the final rows. Tables and checkpoints go to ``folder``, by default a new one; a
further run on the same folder goes on where the last one stopped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ordertide.plans.flows import message_table_source
from ordertide.schemas import EVENTS
from ordertide.session import run_folder
from ordertide.sources.messages import read_message_stream
from ordertide.streaming.activity import run_silence_watch, run_user_sessions


def user_sessions(spark: SparkSession, data_dir: str, folder: str | None = None, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions of the shop's users, with their events and purchases; a pause of ``gap`` ends a session."""
    # A stream takes a folder or a pattern but no single file; the brackets make the path a pattern, which fits both.
    events = spark.readStream.schema(EVENTS).parquet(f"{data_dir.rstrip('/')}/events.parque[t]")
    return run_user_sessions(events, folder or run_folder(spark, "user_sessions"), gap)


def silent_partitions(spark: SparkSession, data_dir: str, folder: str | None = None, max_silence: timedelta = timedelta(hours=1)) -> DataFrame:
    """Stretches longer than ``max_silence`` in which a partition of the order topic brought no message while others did."""
    messages = read_message_stream(spark, message_table_source(data_dir)).select("topic", "partition", "timestamp")
    return run_silence_watch(messages, folder or run_folder(spark, "silent_partitions"), max_silence)


# The jobs above in plain SQL (DuckDB dialect), each table being a view of its own name.

USER_SESSIONS_SQL = """
SELECT user_id, min(ts) AT TIME ZONE 'UTC' AS session_start, max(ts) AT TIME ZONE 'UTC' AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, n) AS session
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, n) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
            FROM (SELECT *, row_number() OVER () AS n FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)))
GROUP BY user_id, session
"""

SILENT_PARTITIONS_SQL = """
SELECT topic, "partition", "timestamp" AS silent_from, following AS resumed_at
FROM (SELECT topic, "partition", "timestamp", max("timestamp") OVER (PARTITION BY topic) AS latest,
             lead("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS following
      FROM order_messages)
WHERE coalesce(following, latest) - "timestamp" > INTERVAL 1 HOUR
"""
