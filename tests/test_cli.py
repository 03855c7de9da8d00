"""The command-line jobs chained on a small folder: publish, backfill, ingest, head, audit, sample."""

from ordertide.cli import parser, run
from ordertide.sources.tables import read_table
from support import data_dir


def test_jobs_chain_through_a_message_log(spark, tmp_path, capsys):
    folder = data_dir("sf0.001")
    log, products, customers = str(tmp_path / "log"), str(tmp_path / "products"), str(tmp_path / "customers")
    read_table(spark, folder, "dim_products").write.option("header", "true").csv(products)
    read_table(spark, folder, "dim_customers").write.option("header", "true").csv(customers)

    def job(*argv):
        run(parser().parse_args(list(argv)), spark)

    job("publish", "--data-dir", folder, "--log", log)
    published = spark.read.parquet(log).count()
    assert published > 0

    job("backfill", "--log", log, "--bronze", str(tmp_path / "b1"), "--quarantine", str(tmp_path / "q1"))
    job("ingest", "--log", log, "--bronze", str(tmp_path / "b2"), "--quarantine", str(tmp_path / "q2"),
        "--checkpoints", str(tmp_path / "c2"), "--available-now", "--policy", "strict")
    assert spark.read.parquet(str(tmp_path / "b1")).count() == published
    assert spark.read.parquet(str(tmp_path / "b2")).count() == published

    job("head", "--bronze", str(tmp_path / "b1"), "-n", "3")
    job("audit", "--bronze", str(tmp_path / "b2"), "--products", products, "--customers", customers)
    shown = capsys.readouterr().out
    assert "ingested_at" in shown and "price_out_of_range" in shown

    job("sample", "--products", products, "--customers", customers, "-n", "40", "--seed", "3", "--log", log)
    assert spark.read.parquet(log).count() == published + 40
