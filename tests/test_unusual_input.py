"""Unusual texts, files, folders and session settings leave every job running and right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.cli import parser, run
from ordertide.functions import parse_event_time
from ordertide.functions.event_time import format_event_time
from ordertide.operators import ingest
from ordertide.plans import flows
from ordertide.schemas import BRONZE, ENVELOPE
from ordertide.sources.dimensions import parse_price, price_is_number, read_customers_csv, read_products_csv
from ordertide.sources.tables import read_table
from ordertide.streaming.compaction import compact
from support import data_dir

POSITION = ["topic", "partition", "offset"]
SEPARATORS = ["\u2028", "\u2029", "\x85"]


def messages(spark, *payloads):
    """Made-up messages at offsets 0, 1, ..."""
    rows = [
        {"key": None, "value": bytearray(p.encode()), "topic": "orders", "partition": 0, "offset": k, "timestamp": dt.datetime(2026, 1, 2)}
        for k, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def positions(df):
    return sorted(tuple(r) for r in df.select(*POSITION).collect())


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture(scope="module")
def split_folder(spark, tmp_path_factory):
    """The small message table as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("split"))
    read_table(spark, data_dir("sf0.001"), "order_messages").repartition(4).write.parquet(f"{folder}/order_messages.parquet")
    return folder


@pytest.mark.parametrize("end", SEPARATORS)
def test_a_last_line_separator_stops_nothing(spark, end):
    one = spark.createDataFrame([("2026-01-02T03:04:05Z" + end, "12.5" + end)], "ts string, price string")
    row = one.select(parse_event_time(F.col("ts")), parse_price(F.col("price")), price_is_number(F.col("price"))).first()
    assert tuple(row) == (None, None, False)
    some = messages(spark, end, " \t\r\n", '{"ts": "2026-01-02' + end + '"}')
    assert [r["offset"] for r in ingest.quarantined(some, ingest.LENIENT).collect()] == [1]
    reasons = {r["offset"]: r["reject_reason"] for r in ingest.quarantined(some, ingest.STRICT).collect()}
    assert reasons == {0: ingest.MALFORMED_PAYLOAD, 1: ingest.EMPTY_PAYLOAD, 2: ingest.BAD_TIMESTAMP}


def test_quoted_nan_is_text_and_bare_nan_a_number(spark):
    some = messages(
        spark,
        '{"total_amount": NaN, "country": "NaN"}',
        '{"total_amount": "NaN", "country": "DE"}',
        '{"country": "Infinity", "items": [{"qty": 1, "unit_price" : "-Infinity"}]}',
        '{"note": "\\"total_amount\\": \\"NaN\\"", "total_amount": 1.5}',
    )
    rows = ingest.payload_expand(some).orderBy("offset").collect()
    assert repr(rows[0]["total_amount"]) == "nan" and rows[0]["country"] == "NaN"
    assert rows[1]["total_amount"] is None and rows[1]["country"] == "DE"
    assert rows[2]["country"] == "Infinity"
    assert rows[3]["total_amount"] == 1.5
    assert [r["offset"] for r in ingest.quarantined(some, ingest.STRICT).orderBy("offset").collect()] == [1, 2]


def test_event_times_are_written_in_utc_across_clock_changes(spark, berlin):
    seconds = [int(dt.datetime(*day, hour, 30, tzinfo=dt.timezone.utc).timestamp()) for day in ((2024, 10, 27), (2024, 3, 31)) for hour in (0, 1, 2)]
    found = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", format_event_time(F.timestamp_seconds("s")).alias("text"))
    for r in found.collect():
        assert r["text"] == dt.datetime.fromtimestamp(r["s"], dt.timezone.utc).isoformat()


def test_csv_fields_may_hold_commas_quotes_and_line_breaks(spark, tmp_path):
    customers, products = tmp_path / "customers.csv", tmp_path / "products.csv"
    customers.write_text('country,customer_id\nDE,"C ""x"", 1"\n"F\nR",C2\n', newline="")
    products.write_text('product_id,category,price_min,price_max\nP1,"home, ""garden""",1.5,2\n', newline="")
    assert [tuple(r) for r in read_customers_csv(spark, str(customers)).collect()] == [('C "x", 1', "DE"), ("C2", "F\nR")]
    assert [tuple(r) for r in read_products_csv(spark, str(products)).collect()] == [("P1", 'home, "garden"', 1.5, 2.0)]


@pytest.mark.parametrize("job", [flows.bronze_ingest, flows.quarantine_ingest, flows.strict_ingest, flows.strict_quarantine], ids=lambda j: j.__name__)
def test_a_message_table_of_many_files_is_read_whole(spark, split_folder, job):
    expected = positions(job(spark, data_dir("sf0.001")))
    assert expected and positions(job(spark, split_folder)) == expected


def test_one_date_has_many_writers_and_a_second_run_adds_nothing(spark, split_folder, tmp_path):
    first = flows.bronze_ingest(spark, split_folder, str(tmp_path / "run"))
    rows, files = first.count(), first.select("p_date", "_metadata.file_path").distinct().count()
    assert files > 1
    assert flows.bronze_ingest(spark, split_folder, str(tmp_path / "run")).count() == rows


@pytest.mark.parametrize("rows_per_file", [7, 100, 50_000])
def test_compaction_keeps_every_row_in_few_files_of_one_date(spark, tmp_path, rows_per_file):
    bronze = read_table(spark, data_dir("sf0.001"), "bronze_orders")
    found = compact(bronze, str(tmp_path / "compacted"), rows_per_file)
    assert found.columns == [*BRONZE.fieldNames(), "file_name"]
    kept = found.drop("file_name")
    assert kept.exceptAll(bronze.select(kept.columns)).count() == 0 and kept.count() == bronze.count()
    files = found.groupBy("file_name").agg(F.count("*").alias("n"), F.count_distinct("p_date").alias("dates"), F.first("p_date").alias("p_date"))
    assert files.filter(F.col("n") > rows_per_file).count() == 0 and files.filter("dates > 1").count() == 0
    for r in files.groupBy("p_date").agg(F.sum("n").alias("rows"), F.count("*").alias("files")).collect():
        assert r["files"] <= 1 + 2 * r["rows"] / rows_per_file


def test_the_audit_job_prints_every_date(spark, tmp_path, capsys):
    folder, days = data_dir("sf0.001"), 150
    one = read_table(spark, folder, "bronze_orders").limit(1).drop("p_date")
    many = one.crossJoin(spark.range(days).select(F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int")).alias("p_date")))
    many.write.partitionBy("p_date").parquet(str(tmp_path / "bronze"))
    for name in ("dim_products", "dim_customers"):
        read_table(spark, folder, name).write.option("header", "true").csv(str(tmp_path / name))
    capsys.readouterr()
    run(parser().parse_args(["audit", "--bronze", str(tmp_path / "bronze"), "--products", str(tmp_path / "dim_products"), "--customers", str(tmp_path / "dim_customers")]), spark)
    dates = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines() if line.startswith("2026-")}
    assert len(dates) == days
