"""Command-line jobs: ``python -m ordertide <job> ...`` or ``spark-submit`` of this package.

Jobs:
  ingest    stream a Kafka topic (or a folder message log) into bronze and quarantine
  backfill  ingest a whole message log in one batch run, replacing both folders
  publish   publish the order export of a data folder as keyed JSON messages
  sample    publish n sampled orders drawn from product and customer CSV files
  head      show the latest orders of a bronze folder
  audit     count every audit rule per arrival date of a bronze folder
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import audits, events, ingest, preview, sampling
from ordertide.schemas import DEFAULT_TOPIC
from ordertide.session import configure
from ordertide.sources.bronze import read_sink_table, register_bronze
from ordertide.sources.dimensions import read_csv_text, read_customers_csv, read_products_csv
from ordertide.sources.messages import MessageSource, read_messages
from ordertide.sources.tables import read_table, spread_narrow
from ordertide.streaming.pipeline import IngestConfig, backfill, start_ingest
from ordertide.streaming.publish import publish_to_kafka, publish_to_log, to_messages
from ordertide.streaming.sinks import ROWS_PER_FILE


def _source_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--bootstrap", help="Kafka bootstrap servers")
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--log", help="folder message log instead of Kafka")


def _source(args) -> MessageSource:
    if args.log:
        return MessageSource.files(args.log)
    if not args.bootstrap:
        raise SystemExit("give --bootstrap (Kafka) or --log (folder message log)")
    return MessageSource.kafka(args.bootstrap, args.topic)


def _publish(spark: SparkSession, orders: DataFrame, args) -> None:
    messages = to_messages(orders, args.topic)
    if args.log:
        publish_to_log(spark, messages, args.log)
    elif args.bootstrap:
        publish_to_kafka(messages, args.bootstrap, args.topic)
    else:
        raise SystemExit("give --bootstrap (Kafka) or --log (folder message log)")


def _starting(text: str):
    return text if text in ("earliest", "latest") else {int(k): int(v) for k, v in json.loads(text).items()}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="ordertide", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    jobs = top.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("ingest", help="stream messages into bronze and quarantine")
    _source_args(p)
    p.add_argument("--bronze", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--policy", choices=ingest.POLICIES, default=ingest.LENIENT)
    p.add_argument("--starting", default="earliest", help="earliest, latest or JSON {partition: offset}")
    p.add_argument("--max-per-batch", type=int, help="most Kafka messages per micro-batch")
    p.add_argument("--max-files-per-batch", type=int, help="most log files per micro-batch")
    p.add_argument("--writers-per-date", type=int, help="gather each date on so many writers (default: every task writes)")
    p.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    p.add_argument("--trigger-seconds", type=int, default=20)
    p.add_argument("--available-now", action="store_true", help="drain what is there, then stop")

    p = jobs.add_parser("backfill", help="one batch run of a whole message log")
    _source_args(p)
    p.add_argument("--bronze", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--policy", choices=ingest.POLICIES, default=ingest.LENIENT)

    p = jobs.add_parser("publish", help="publish the order export of a data folder")
    _source_args(p)
    p.add_argument("--data-dir", required=True, help="folder with order_heads, order_lines, dim_products, dim_customers")

    p = jobs.add_parser("sample", help="publish n sampled orders")
    _source_args(p)
    p.add_argument("--products", required=True, help="product CSV file")
    p.add_argument("--customers", required=True, help="customer CSV file")
    p.add_argument("-n", type=int, required=True)
    p.add_argument("--seed", type=int, default=0)

    p = jobs.add_parser("head", help="show the latest orders of a bronze folder")
    p.add_argument("--bronze", required=True)
    p.add_argument("-n", type=int, default=5)

    p = jobs.add_parser("audit", help="audit counts per arrival date of a bronze folder")
    p.add_argument("--bronze", required=True)
    p.add_argument("--products", required=True, help="product CSV file")
    p.add_argument("--customers", required=True, help="customer CSV file")
    return top


def run(args, spark: SparkSession) -> None:
    if args.job == "ingest":
        trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
        config = IngestConfig(
            bronze_path=args.bronze,
            quarantine_path=args.quarantine,
            checkpoint_root=args.checkpoints,
            policy=args.policy,
            trigger=trigger,
            writers_per_date=args.writers_per_date,
            rows_per_file=args.rows_per_file,
            starting=_starting(args.starting),
            max_per_batch=args.max_per_batch,
            max_files_per_batch=args.max_files_per_batch,
        )
        start_ingest(spark, _source(args), config).wait()
    elif args.job == "backfill":
        messages = spread_narrow(read_messages(spark, _source(args)))
        backfill(spark, messages, args.bronze, args.quarantine, args.policy)
    elif args.job == "publish":
        orders = events.order_events(
            read_table(spark, args.data_dir, "order_heads"),
            read_table(spark, args.data_dir, "order_lines"),
            read_table(spark, args.data_dir, "dim_products"),
            read_table(spark, args.data_dir, "dim_customers"),
        )
        _publish(spark, orders, args)
    elif args.job == "sample":
        orders = sampling.sample_order_table(
            spark,
            read_customers_csv(spark, args.customers),
            read_products_csv(spark, args.products),
            args.n,
            args.seed,
            F.lit(datetime.now(timezone.utc)),
        )
        _publish(spark, orders, args)
    elif args.job == "head":
        register_bronze(spark, args.bronze, "bronze_orders")
        preview.latest_orders(spark, "bronze_orders", args.n).show(truncate=False)
    elif args.job == "audit":
        report = audits.audit_counts(
            read_sink_table(spark, args.bronze),
            read_csv_text(spark, args.products),
            read_customers_csv(spark, args.customers),
            by=["p_date"],
        )
        print(*report.columns, sep="\t")
        for row in report.orderBy("p_date", "rule").toLocalIterator():
            print(*row, sep="\t")


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"ordertide-{args.job}")).getOrCreate()
    run(args, spark)

