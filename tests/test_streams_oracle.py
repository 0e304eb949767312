"""Final results of the streaming jobs equal their expected-result SQL run by DuckDB."""

import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.sources import tables
from shoplens.streaming import landing, visits
from shoplens.streaming.batch_store import BatchStore
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (visits.stream_visit_dedup, visits.STREAM_VISIT_DEDUP_SQL),
    (visits.stream_daily_conversion, visits.STREAM_DAILY_CONVERSION_SQL),
    (visits.stream_sessionize_visits, visits.STREAM_SESSIONIZE_VISITS_SQL),
    (visits.stream_hourly_event_counts, visits.STREAM_HOURLY_EVENT_COUNTS_SQL),
    (visits.stream_cart_abandonment, visits.STREAM_CART_ABANDONMENT_SQL),
    (visits.stream_late_event_report, visits.STREAM_LATE_EVENT_REPORT_SQL),
    (landing.stream_landing_monthly_revenue, landing.STREAM_LANDING_MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, data_root, folder, fn, sql):
    tables_dir = f"{data_root}/{folder}"
    got = rows_of_spark(fn(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql)
    assert_same(got, want)


TIMES = {"landing_lines": "ingested_at", "site_visits": "received_at"}


@pytest.fixture(scope="module", params=["mixed", "latest first"])
def split_tables(request, spark, data_root):
    """The streamed tables in files of their own time span, the latest first, or in files that mix all times."""
    folder = tempfile.mkdtemp(prefix="shoplens-test-")
    for name, time in TIMES.items():
        rows = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        if request.param == "mixed":
            rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
            continue
        part = F.ntile(3).over(Window.orderBy(F.desc(time)))
        parts = rows.withColumn("part", part).persist()
        for k in (1, 2, 3):
            parts.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        parts.unpersist()
    return folder


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_batches_add_up(spark, data_root, split_tables, fn, sql):
    """A batch for each file gives the results of one batch, with deliveries and copies spread over files."""
    assert_same(rows_of_spark(fn(spark, split_tables, batch_bytes=1)), rows_of_sql(duck(f"{data_root}/sf0.01"), sql))


def test_stop_before_a_commit_repeats_no_event(spark, data_root, split_tables, scratch, monkeypatch):
    want = rows_of_sql(duck(f"{data_root}/sf0.01"), f"SELECT event_id FROM ({visits.STREAM_VISIT_DEDUP_SQL})")
    commit, batches = BatchStore.commit, []

    def stop_at_second(store, batch_id, attempt):
        batches.append(batch_id)
        if len(batches) == 2:
            raise RuntimeError("stopped for the test")
        commit(store, batch_id, attempt)

    monkeypatch.setattr(BatchStore, "commit", stop_at_second)
    job = visits.VisitStreamJob(spark, f"{scratch}/store")
    source = tables.read_table_stream(spark, split_tables, "site_visits", batch_bytes=1)
    with pytest.raises(Exception, match="stopped for the test"):
        job.run(source, f"{scratch}/checkpoint")
    job.run(source, f"{scratch}/checkpoint")
    assert batches == [0, 1, 1, 2]
    assert_same(rows_of_spark(job.clean_events().select("event_id")), want)


def test_sessions_ignore_the_session_time_zone(spark):
    """35 minutes across a clock change in Sydney are 35 minutes."""
    rows = spark.sql("""
        SELECT id AS event_id, 's' AS session_id, 7L AS user_id, 'purchase' AS event_type,
               timestamp_ntz'2024-10-06 01:40:00' + make_dt_interval(0, 0, id * 29, 0) AS event_ts
        FROM range(4) UNION ALL
        SELECT 9, 's', 7L, 'add_to_cart', timestamp_ntz'2024-10-06 03:37:00'""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        got = sorted((r.events, r.purchases, r.carted) for r in visits.visit_ops.sessionize(rows).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, 0, 1), (4, 4, 0)]


def test_unfinished_commit_is_no_commit(spark, scratch):
    store = BatchStore(spark, scratch)
    store.write("rows", spark.range(3), 0, "stopped")
    assert not store.is_committed(0) and store.appended("rows", "id long").count() == 0
    store.write("rows", spark.range(3), 0, "again")
    store.commit(0, "again")
    assert store.is_committed(0) and store.appended("rows", "id long").count() == 3
