"""Sessions and silences: the same rows whatever the order and number of deliveries."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ordertide.plans import activity
from ordertide.sources.tables import read_table
from ordertide.streaming.activity import SilenceWatch
from support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = {
    "user_sessions": (activity.user_sessions, activity.USER_SESSIONS_SQL, "events"),
    "silent_partitions": (activity.silent_partitions, activity.SILENT_PARTITIONS_SQL, "order_messages"),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name, folder):
    job, sql, _ = CASES[name]
    con = duck(data_dir(folder))
    result = job(spark, data_dir(folder))
    assert result.columns == [c[0] for c in con.execute(sql).description]
    assert_same_rows(spark_rows(result), duck_rows(con, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_late_deliveries_end_in_the_same_rows(spark, tmp_path, name):
    job, _, table = CASES[name]
    rows = read_table(spark, data_dir("sf0.001"), table)
    for part in (2, 0, 1):
        share = rows.filter(F.pmod(F.xxhash64(rows.columns[0], rows.columns[1], rows.columns[4]), F.lit(3)) == part)
        share.repartition(2).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        found = job(spark, str(tmp_path), f"{tmp_path}/run")
    assert_same_rows(spark_rows(found), spark_rows(job(spark, data_dir("sf0.001"))))


def moment(hours):
    return datetime(2026, 5, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def test_a_silence_is_reported_once_while_it_lasts(spark, tmp_path):
    watch = SilenceWatch(spark, str(tmp_path), timedelta(hours=1))
    messages = lambda *some: spark.createDataFrame([("t", p, moment(h)) for p, h in some], "topic string, partition int, timestamp timestamp")
    watch.update(messages((0, 0), (1, 0), (0, 1), (1, 1)), 0)
    assert watch.reports().count() == 0  # exactly an hour is no silence
    for batch in (1, 1, 2):  # partition 1 stops; the first of these batches runs twice, as after a crash
        watch.update(messages((0, 1.1 + batch / 2), (0, 1.6 + batch / 2)), batch)
    reported = [(r["partition"], r["silent_from"].hour, r["resumed_at"], r["batch"]) for r in watch.reports().collect()]
    assert reported == [(1, moment(1).hour, None, 1)]
    watch.update(messages((1, 1.8), (1, 2.4)), 3)  # late: nothing is silent any more
    assert watch.silences().count() == 0 and watch.reports().count() == 1
