"""Tables that leave Spark and come back, and layouts that let queries skip files."""

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.plans import jobs, layout
from shoplens.sources import files, tables


def counted(df):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_any_text_and_number_survives_csv(spark, scratch):
    # Made-up categories with everything that CSV gives a meaning to.
    texts = ["", " ", " Books ", "a,b", 'say "x"', '"', '""', "\\", 'a\\"b', "a\nb", "a\r\nb", "\r", "\n", "null", "NA", "NaN", "#x",
             "é", "é", "Çay & Kahve", "\t", None, "a\\", ",", "'", " x "]
    prices = [0.1, 1 / 3, 1e-300, 1.7976931348623157e308, math.inf, -math.inf, math.nan, None, -0.0, 12.5]
    rows = [(k, None if k % 7 == 0 else k, 2**62 + k, -k, prices[k % len(prices)], dt.datetime(2024, 3, 31, 2, 30, 5, k), text)
            for k, text in enumerate(texts * 3)]
    lines = spark.createDataFrame(rows, tables.ORDER_LINES_SCHEMA)
    for columns in (lines.columns, lines.columns[::-1]):
        files.write_exact_csv(lines.select(columns), f"{scratch}/lines")
        assert counted(files.read_exact_csv(spark, f"{scratch}/lines", tables.ORDER_LINES_SCHEMA)) == counted(lines)


def test_whole_sales_table_survives_csv(spark, odd, scratch):
    paths = jobs.run_sales_csv_exchange(spark, odd, scratch)
    assert counted(files.read_exact_csv(spark, paths["lines"], tables.ORDER_LINES_SCHEMA)) == counted(tables.order_lines(spark, odd))
    types = dict(map(tuple, spark.read.parquet(paths["inferred"]).collect()))
    assert types["order_id"] in ("int", "bigint") and types["price"] == "double" and types["timestamp"].startswith("timestamp")


def test_both_queries_skip_files(spark, sf001, scratch):
    lines = tables.order_lines(spark, sf001)
    layout.write_two_filter_layout(lines, scratch)
    listed, n = layout.layout_files(spark, scratch).collect(), lines.count()
    assert 64 <= len(listed) <= 128 and sum(r.lines for r in listed) == n and max(r.lines for r in listed) <= n / 20
    assert counted(layout.read_layout(spark, scratch)) == counted(lines)
    rng = random.Random(1)
    some = rng.sample([r for r in lines.dropna(subset=["user_id", "timestamp"]).select("user_id", "timestamp").collect()], 300)
    assert sum(r.min_user_id <= s.user_id <= r.max_user_id for s in some for r in listed if r.min_user_id) <= 0.3 * len(some) * len(listed)
    assert sum(r.first_ts <= s.timestamp <= r.last_ts for s in some for r in listed if r.first_ts) <= 0.3 * len(some) * len(listed)
    one = layout.read_layout(spark, scratch, user_id=some[0].user_id)
    assert counted(one) == counted(lines.where(F.col("user_id") == some[0].user_id)) and len(one.inputFiles()) <= 0.3 * len(listed)
    day = layout.read_layout(spark, scratch, start="2024-05-01", end="2024-05-02")
    assert counted(day) == counted(lines.where(F.to_date("timestamp") == "2024-05-01")) and len(day.inputFiles()) <= 0.3 * len(listed)
    layout.write_two_filter_layout(lines.limit(0), scratch)
    assert layout.layout_files(spark, scratch).count() == 0
