"""Kept summaries equal their expected-result SQL however the drop files arrive."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import landing as landing_ops
from shoplens.plans import ingest
from shoplens.sources import tables
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (ingest.merge_monthly_revenue, ingest.MONTHLY_REVENUE_UPSERT_SQL),
    (ingest.merge_user_summary, ingest.USER_SUMMARY_UPSERT_SQL),
]


def in_parts(landing):
    """Split deliveries, the latest days first, so that later deliveries of a file come before earlier ones."""
    late = F.col("ingested_at") >= landing.select(F.max("ingested_at")).first()[0].replace(day=15)
    odd = F.col("line_no") % 2 == 1
    return [landing.where(late & odd), landing.where(late & ~odd), landing.where(~late & odd), landing.where(~late & ~odd)]


@pytest.mark.parametrize("merge,sql", CASES, ids=["monthly_revenue", "user_summary"])
def test_merging_parts_in_any_order(spark, sf001, scratch, merge, sql):
    lines, landing = tables.order_lines(spark, sf001), tables.landing_lines(spark, sf001)
    for part in in_parts(landing):
        merge(spark, scratch, lines, part)
    want = rows_of_sql(duck(sf001), sql)
    assert_same(rows_of_spark(merge(spark, scratch, lines, landing)), want)
    before = len(ingest.files.markers(spark, f"{scratch}/versions"))
    assert_same(rows_of_spark(merge(spark, scratch, lines, landing)), want)
    assert len(ingest.files.markers(spark, f"{scratch}/versions")) == before


def test_an_earlier_delivery_takes_the_place_of_a_loaded_one(spark, scratch):
    row = lambda file, at, no, price: (file, no, at, "1", "2", "3", "1", price, "2025-01-03 10:00:00", "Books")
    columns = "source_file string, line_no int, at string, order_id string, user_id string, product_id string, " \
              "quantity string, price string, timestamp string, category string"
    read = lambda *rows: spark.createDataFrame(rows, columns).withColumn("ingested_at", F.col("at").cast("timestamp_ntz")).drop("at")
    ingest.run_ingest(spark, read(row("a", "2025-01-04", 2, "9.0"), row("b", "2025-01-04", 2, "1.0")), scratch)
    ingest.run_ingest(spark, read(row("a", "2025-01-03", 2, "5.0"), row("b", "2025-01-05", 2, "7.0")), scratch)
    ingest.run_ingest(spark, read(row("a", "2025-01-03", 3, "x"), row("a", "2025-01-04", 3, "8.0")), scratch)
    assert sorted((r.source_file, r.price) for r in ingest.loaded_sales(spark, scratch).collect()) == [("a", 5.0), ("b", 1.0)]
    assert [(r.source_file, r.line_no, r.reject_reason) for r in ingest.quarantined_lines(spark, scratch).collect()] == [("a", 3, "price")]


def test_numbers_and_offsets_of_raw_lines(spark):
    cells = ["12", " 12 ", "12\n", "1٢"]
    rows = [("f", k, cell, "1", "1", "1", "2.5", f"2025-01-03 10:00:00{zone}", "Books")
            for k, (cell, zone) in enumerate(zip(cells * 2, ["", "Z", "+03:00", "+0300", "+03", "-11", "+3", "\n"]))]
    landing = spark.createDataFrame(rows, "source_file string, line_no int, order_id string, user_id string, product_id string, "
                                          "quantity string, price string, timestamp string, category string")
    checked = landing_ops.validate_landing_lines(landing.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")))
    assert [r.reject_reason for r in checked.orderBy("line_no").collect()] == [
        None, None, "order_id", "order_id", None, None, "order_id", "order_id"]
    times = landing_ops.parse_landing_timestamps(landing.withColumn("ingested_at", F.lit(0))).orderBy("line_no").collect()
    assert [r.parsed is not None for r in times] == [True] * 6 + [False] * 2
