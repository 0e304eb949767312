"""Streaming load of raw CSV drops with continuously updated monthly revenue.

Each micro-batch of ``landing_lines`` goes through the exactly-once load of
``plans.ingest``: later deliveries of a loaded file are skipped, an earlier one
takes its place, and new files are validated and committed. The stream's
checkpoint keeps the file progress, and the delivery log makes a replayed
batch a no-op, so a restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_of, year_of
from shoplens.functions.money import line_value, money_sum
from shoplens.plans import ingest
from shoplens.plans.workspace import run_dir
from shoplens.sources import tables
from shoplens.streaming.batch_store import run_to_end


# Final result of the stream (DuckDB, over landing_lines).
STREAM_LANDING_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, category,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales, count(*) AS lines
FROM ({ingest.LANDING_INGEST_SQL}) GROUP BY 1, 2, 3
"""


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and accepted lines per (year, month, category) of loaded sales."""
    return sales.groupBy(year_of("timestamp").alias("year"), month_of("timestamp").alias("month"),
                         "category").agg(
        money_sum(line_value()).alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
    )


def run_landing_stream(spark: SparkSession, source: DataFrame, store_dir: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.run_ingest(spark, batch, store_dir)

    run_to_end(source, handle, checkpoint)


def stream_landing_monthly_revenue(spark: SparkSession, tables_dir: str,
                                   batch_bytes: int = tables.STREAM_BATCH_BYTES) -> DataFrame:
    base = run_dir(spark, "stream_landing_monthly_revenue")
    source = tables.read_table_stream(spark, tables_dir, "landing_lines", batch_bytes)
    run_landing_stream(spark, source, f"{base}/store", f"{base}/checkpoint")
    return monthly_revenue(ingest.loaded_sales(spark, f"{base}/store"))
