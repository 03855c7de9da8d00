"""End-to-end jobs: publish, stream-ingest, backfill and describe the bronze table.

Each function takes (spark, data_dir), runs its writes in a new folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), and
returns the resulting table read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import events, ingest, preview, sampling
from ordertide.schemas import ENVELOPE, MESSAGES
from ordertide.session import run_folder
from ordertide.sources.bronze import read_sink_table, register_bronze
from ordertide.sources.dimensions import customers_from_text, product_csv_scan
from ordertide.sources.messages import MessageSource, read_messages
from ordertide.sources.tables import read_table, spread_narrow
from ordertide.streaming.compaction import compact
from ordertide.streaming.erasure import OrderTables
from ordertide.streaming.live_sales import run_live_sales
from ordertide.streaming.pipeline import IngestConfig, backfill, run_ingest
from ordertide.streaming.publish import publish_to_log, to_messages
from ordertide.streaming.refresh import refresh_sales
from ordertide.streaming.sinks import ROWS_PER_FILE

# Order time of the registered sampling jobs, so reruns give the same rows.
SAMPLE_TIME = datetime(2026, 6, 30, tzinfo=timezone.utc)
SAMPLE_SEED = 42
# Orders sampled per customer row, so the sample grows with the dimension.
SAMPLE_ORDERS_PER_CUSTOMER = 25
# Log bytes that one writer of a date takes in a micro-batch.
BYTES_PER_WRITER = 128 * 1024 * 1024


def message_table_source(data_dir: str) -> MessageSource:
    """The folder's order_messages table, one file or a folder of them, as a message log.

    A stream takes a folder or a pattern but no single file; the brackets make
    the path a pattern, which fits both.
    """
    return MessageSource.files(f"{data_dir.rstrip('/')}/order_messages.parque[t]")


def ingest_folders(run: str, policy: str = ingest.LENIENT, **settings) -> IngestConfig:
    return IngestConfig(
        bronze_path=f"{run}/bronze",
        quarantine_path=f"{run}/quarantine",
        checkpoint_root=f"{run}/checkpoints",
        policy=policy,
        **settings,
    )


def log_spread(spark: SparkSession, source: MessageSource) -> int | None:
    """Tasks to deal each micro-batch of a file log over, or None when the log is split enough.

    A log stored as fewer splits than the cluster has task slots (one large
    file, say) would parse each micro-batch on that few cores; a log of many
    files already spreads and gets no extra shuffle.
    """
    slots = spark.sparkContext.defaultParallelism
    return slots if read_messages(spark, source).rdd.getNumPartitions() < slots else None


def _drain(spark: SparkSession, data_dir: str, folder: str, policy: str = ingest.LENIENT, **settings) -> IngestConfig:
    source = message_table_source(data_dir)
    settings.setdefault("spread_to", log_spread(spark, source))
    config = ingest_folders(folder, policy, trigger={"availableNow": True}, **settings)
    run_ingest(spark, source, config)
    return config


def bronze_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the topic backlog into bronze (lenient policy) and return the bronze table.

    Tables and checkpoints go to ``folder``, by default a new one. A further
    run on the same folder goes on where the last one stopped. This holds for
    the other stream jobs below as well.
    """
    config = _drain(spark, data_dir, folder or run_folder(spark, "bronze_ingest"))
    return read_sink_table(spark, config.bronze_path, ingest.BRONZE)


def quarantine_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the topic backlog and return the quarantine of empty payloads."""
    config = _drain(spark, data_dir, folder or run_folder(spark, "quarantine_ingest"))
    return read_sink_table(spark, config.quarantine_path, ingest.QUARANTINE)


def strict_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the backlog under the strict policy and return the bronze table."""
    config = _drain(spark, data_dir, folder or run_folder(spark, "strict_ingest"), ingest.STRICT)
    return read_sink_table(spark, config.bronze_path, ingest.BRONZE)


def strict_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the backlog under the strict policy and return its quarantine with reasons."""
    config = _drain(spark, data_dir, folder or run_folder(spark, "strict_quarantine"), ingest.STRICT)
    return read_sink_table(spark, config.quarantine_path, ingest.STRICT_QUARANTINE)


def bronze_compaction(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the bronze table's small files into few large ones in a new folder and return it with its file names."""
    return compact(read_table(spark, data_dir, "bronze_orders"), run_folder(spark, "bronze_compaction"), rows_per_file)


def live_sales(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Orders and revenue per hour and country, each order counted once however often it was sent."""
    return run_live_sales(spark, message_table_source(data_dir), folder or run_folder(spark, "live_sales"))


def medallion_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land the backlog beside the bronze history and return the sales figures over both."""
    history = read_table(spark, data_dir, "bronze_orders")
    return refresh_sales(spark, message_table_source(data_dir), history, folder or run_folder(spark, "medallion_refresh"))


def customer_erasure(
    spark: SparkSession, data_dir: str, customer_ids: tuple[str, ...] = ("C000000000001",), folder: str | None = None
) -> DataFrame:
    """Land bronze and the strict quarantine, build Silver, erase the customers from all of them and list the rows left."""
    tables = OrderTables(folder or run_folder(spark, "customer_erasure"))
    messages = spread_narrow(read_table(spark, data_dir, "order_messages"))
    quarantine = ingest.quarantined(messages, ingest.STRICT, F.lit(datetime.now(timezone.utc))).persist()
    tables.land(read_table(spark, data_dir, "bronze_orders"), quarantine)
    quarantine.unpersist()
    tables.erase(spark, customer_ids)
    return tables.rows(spark)


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole backlog in one batch into its own folders and return bronze."""
    run = run_folder(spark, "bronze_backfill")
    messages = spread_narrow(read_table(spark, data_dir, "order_messages"))
    backfill(spark, messages, f"{run}/bronze", f"{run}/quarantine")
    return read_sink_table(spark, f"{run}/bronze", ingest.BRONZE)


def bronze_file_layout(spark: SparkSession, data_dir: str, writers_per_date: int = 1) -> DataFrame:
    """Stream the backlog into an empty folder and describe each data file: its date and row count.

    All rows of a micro-batch share one date and go to that date's writers, so
    a large backlog is taken in batches that so many writers can hold.
    """
    config = _drain(
        spark,
        data_dir,
        run_folder(spark, "bronze_file_layout"),
        writers_per_date=writers_per_date,
        max_bytes_per_batch=writers_per_date * BYTES_PER_WRITER,
    )
    files = read_sink_table(spark, config.bronze_path, ingest.BRONZE).select(
        "p_date", F.col("_metadata.file_path").alias("file")
    )
    return files.groupBy("file", "p_date").agg(F.count(F.lit(1)).alias("file_rows")).select("p_date", "file_rows")


def _export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.order_events(
        read_table(spark, data_dir, "order_heads"),
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "dim_products"),
        read_table(spark, data_dir, "dim_customers"),
    )


def _published(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(ENVELOPE).parquet(log).select(*[f.name for f in MESSAGES.fields])


def order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's orders as keyed JSON messages and return what the log holds."""
    log = f"{run_folder(spark, 'order_publish')}/log"
    publish_to_log(spark, to_messages(_export_events(spark, data_dir)), log)
    return _published(spark, log)


def orders_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's orders, stream them from the log into bronze, return bronze."""
    run = run_folder(spark, "orders_to_bronze")
    publish_to_log(spark, to_messages(_export_events(spark, data_dir)), f"{run}/log")
    config = ingest_folders(run, trigger={"availableNow": True})
    run_ingest(spark, MessageSource.files(f"{run}/log"), config)
    return read_sink_table(spark, config.bronze_path, ingest.BRONZE)


def export_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export in bronze through the message path in one batch; show its five latest orders."""
    run = run_folder(spark, "export_latest_orders")
    publish_to_log(spark, to_messages(_export_events(spark, data_dir)), f"{run}/log")
    messages = spread_narrow(spark.read.schema(ENVELOPE).parquet(f"{run}/log"))
    backfill(spark, messages, f"{run}/bronze", f"{run}/quarantine")
    register_bronze(spark, f"{run}/bronze", "bronze_orders")
    return preview.latest_orders(spark, "bronze_orders", 5)


def _sample(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = customers_from_text(read_table(spark, data_dir, "dim_customers"), validate=False)
    products = product_csv_scan(spark, data_dir)
    n_customers = customers.count()
    n = SAMPLE_ORDERS_PER_CUSTOMER * n_customers
    return sampling.sample_order_table(spark, customers, products, n, SAMPLE_SEED, F.lit(SAMPLE_TIME), n_customers)


def sample_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible random orders drawn from the folder's dimensions (25 per customer row)."""
    return _sample(spark, data_dir)


def sampled_order_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample orders and publish them as keyed JSON messages; return what the log holds."""
    log = f"{run_folder(spark, 'sampled_order_publish')}/log"
    publish_to_log(spark, to_messages(_sample(spark, data_dir)), log)
    return _published(spark, log)


def sampled_orders_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample orders, publish them, stream the log into bronze and return bronze."""
    run = run_folder(spark, "sampled_orders_to_bronze")
    publish_to_log(spark, to_messages(_sample(spark, data_dir)), f"{run}/log")
    config = ingest_folders(run, trigger={"availableNow": True})
    run_ingest(spark, MessageSource.files(f"{run}/log"), config)
    return read_sink_table(spark, config.bronze_path, ingest.BRONZE)
