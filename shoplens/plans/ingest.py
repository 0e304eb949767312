"""Loading raw CSV drops into typed tables, exactly once, and keeping summaries current.

Commit protocol: every load writes its data under a fresh ``load_id``
partition and records its deliveries in the ``deliveries`` log *last*. A load
whose log entry is missing never happened: readers only see committed load
ids, and the next run loads those files again under a new id. A stop at any
point therefore loses no row and doubles none. Readers take the earliest loaded
delivery of each file, so the order in which deliveries arrive doesn't matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.calendar import month_of, year_of
from shoplens.functions.money import amount, as_double, total
from shoplens.operators import cleaning
from shoplens.operators import landing as landing_ops
from shoplens.plans.workspace import run_dir
from shoplens.sources import files, tables


# The accepted rows a load of the drop ends with (DuckDB, over landing_lines).
LANDING_INGEST_SQL = landing_ops.ACCEPTED_LANDING_LINES_SQL

_BASE_AND_NEW_SQL = f"""
SELECT user_id, quantity, price, "timestamp", category FROM ({cleaning.COMPLETE_LINES_SQL})
UNION ALL
SELECT user_id, quantity, price, "timestamp", category FROM ({landing_ops.ACCEPTED_LANDING_LINES_SQL})
"""

MONTHLY_REVENUE_UPSERT_SQL = f"""
SELECT CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month, category,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_sales
FROM ({_BASE_AND_NEW_SQL}) GROUP BY 1, 2, 3
"""

USER_SUMMARY_UPSERT_SQL = f"""
SELECT user_id, count(*) AS total_orders,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(price AS DECIMAL(18,4))) AS DOUBLE) / count(*) AS avg_order_value
FROM ({_BASE_AND_NEW_SQL}) GROUP BY user_id
"""

PARTITIONED_SALES_WRITE_SQL = """
SELECT * FROM order_lines WHERE year("timestamp") = 2024 AND month("timestamp") = 11
"""


# --- exactly-once load of drops ---------------------------------------------------------


def _loads(spark: SparkSession, store_dir: str) -> list[str]:
    return files.markers(spark, f"{store_dir}/commits")


def _rows_of(spark: SparkSession, store_dir: str, table: str, loads: list[str]) -> DataFrame:
    """Rows that these committed loads, one or more, wrote to a table."""
    path = f"{store_dir}/{table}"
    return spark.read.parquet(*[f"{path}/load_id={load}" for load in loads])


def _replaced(deliveries: DataFrame) -> DataFrame:
    """Deliveries of which an earlier one of the same file was loaded too."""
    firsts = deliveries.groupBy("source_file").agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"))
    return deliveries.join(firsts.where("first_at < last_at"), "source_file").where("ingested_at > first_at").select(
        *landing_ops.DELIVERY_KEY).distinct()


def _current_rows(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    loads = _loads(spark, store_dir)
    replaced = _replaced(_rows_of(spark, store_dir, "deliveries", loads))
    return _rows_of(spark, store_dir, table, loads).join(replaced, landing_ops.DELIVERY_KEY, "left_anti")


def pending_lines(spark: SparkSession, landing: DataFrame, store_dir: str) -> DataFrame:
    """Lines of each file's earliest delivery that no committed load has.

    Deliveries can reach the loader in any order and in several parts. Once a file
    is in the log, further lines of the same delivery are still taken, and so is an
    earlier delivery, which then replaces the loaded one; later ones are not.
    """
    first = landing_ops.earliest_deliveries(landing)
    loads = _loads(spark, store_dir)
    if not loads:
        return first
    logged = _rows_of(spark, store_dir, "deliveries", loads).groupBy("source_file").agg(F.min("ingested_at").alias("logged_at"))
    taken = first.join(logged, "source_file", "left").where("logged_at is null or ingested_at <= logged_at")
    if taken.where("logged_at = ingested_at").limit(1).count() == 0:
        return taken.select(first.columns)
    key = [*landing_ops.DELIVERY_KEY, "line_no"]
    known = [_rows_of(spark, store_dir, t, loads).select(key) for t in ("sales", "quarantine")]
    return taken.join(known[0].union(known[1]), key, "left_anti").select(first.columns)


def run_ingest(spark: SparkSession, landing: DataFrame, store_dir: str) -> str | None:
    """Validate and load pending deliveries; returns the new ``load_id`` or None.

    Accepted lines are appended, typed, to ``sales``; rejected lines go to
    ``quarantine`` with the first failing field; the loaded deliveries are
    then recorded in ``deliveries``, which commits the load.
    """
    validated = landing_ops.validate_landing_lines(pending_lines(spark, landing, store_dir)).persist()
    deliveries = validated.groupBy(*landing_ops.DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    )
    if deliveries.limit(1).count() == 0:
        validated.unpersist()
        return None
    load_id = uuid.uuid4().hex
    files.write_parquet(landing_ops.accepted_lines(validated), f"{store_dir}/sales/load_id={load_id}", "append")
    files.write_parquet(landing_ops.rejected_lines(validated), f"{store_dir}/quarantine/load_id={load_id}",
                        "append")
    files.write_parquet(deliveries, f"{store_dir}/deliveries/load_id={load_id}", "append")
    # One marker file, created last, commits the load.
    files.add_marker(spark, f"{store_dir}/commits", load_id)
    validated.unpersist()
    return load_id


def loaded_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """The typed sales rows of every file's earliest loaded delivery."""
    if not _loads(spark, store_dir):
        return spark.createDataFrame([], "source_file string, line_no int, order_id bigint, user_id bigint, "
                                         "product_id bigint, quantity int, price double, "
                                         "timestamp timestamp_ntz, category string")
    return _current_rows(spark, store_dir, "sales").drop("ingested_at")


def quarantined_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    return _current_rows(spark, store_dir, "quarantine")


def landing_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the drop into a fresh store and return the accepted, typed rows."""
    store = run_dir(spark, "landing_ingest_job")
    run_ingest(spark, tables.landing_lines(spark, tables_dir), store)
    return loaded_sales(spark, store)


# --- summaries kept current by merging new loads ----------------------------------------
#
# New lines are first loaded into a store of the summary's own, exactly once. The
# summary itself is stored as numbered versions; each version folder holds the
# table and the list of loads merged into it, and a version counts once its
# marker exists. A merge reads the newest version and the loads it lacks.


def _write_version(spark: SparkSession, table_dir: str, version: int, state: DataFrame, merged: list[str]) -> DataFrame:
    attempt = uuid.uuid4().hex
    files.write_parquet(state, f"{table_dir}/state/{attempt}")
    files.write_parquet(spark.createDataFrame([(load,) for load in merged], "load string"), f"{table_dir}/merged/{attempt}")
    files.add_marker(spark, f"{table_dir}/versions", f"{version:08d}.{attempt}")
    return spark.read.parquet(f"{table_dir}/state/{attempt}")


def _changes(spark: SparkSession, store_dir: str, merged: list[str], new: list[str]) -> DataFrame:
    """Sales that new loads add (``times`` 1) and those of merged loads that they replace (``times`` -1)."""
    replaced = _replaced(_rows_of(spark, store_dir, "deliveries", merged + new))
    added = _rows_of(spark, store_dir, "sales", new).join(replaced, landing_ops.DELIVERY_KEY, "left_anti").withColumn("times", F.lit(1))
    if not merged:
        return added
    before = _replaced(_rows_of(spark, store_dir, "deliveries", merged))
    gone = _rows_of(spark, store_dir, "sales", merged).join(
        replaced.join(before, landing_ops.DELIVERY_KEY, "left_anti"), landing_ops.DELIVERY_KEY, "left_semi")
    return added.unionByName(gone.withColumn("times", F.lit(-1)))


def merge_summary(spark: SparkSession, table_dir: str, base_rows: DataFrame, landing: DataFrame,
                  keys: list[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Create the summary from ``base_rows`` if it doesn't exist, load new lines and merge what they change.

    sums: the summary's amounts per row. ``lines`` counts the rows of a key; a key that loses all is left out.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("times").alias("lines"), *[total(v).alias(name) for name, v in sums.items()])

    store = f"{table_dir}/loads"
    run_ingest(spark, landing, store)
    if not files.markers(spark, f"{table_dir}/versions"):
        _write_version(spark, table_dir, 0, summed(base_rows.withColumn("times", F.lit(1))), [])
    version, attempt = files.markers(spark, f"{table_dir}/versions")[-1].split(".")
    state = spark.read.parquet(f"{table_dir}/state/{attempt}")
    merged = [r.load for r in spark.read.parquet(f"{table_dir}/merged/{attempt}").collect()]
    new = [load for load in _loads(spark, store) if load not in merged]
    if not new:
        return state
    names = [c for c in state.columns if c != "lines" and c not in sums]
    updated = state.unionByName(summed(_changes(spark, store, merged, new))).groupBy(*names).agg(
        F.sum("lines").alias("lines"), *[total(name).alias(name) for name in sums]).where("lines > 0")
    return _write_version(spark, table_dir, int(version) + 1, updated, merged + new)


def merge_monthly_revenue(spark: SparkSession, table_dir: str, order_lines: DataFrame,
                          landing: DataFrame) -> DataFrame:
    """Monthly category revenue over base lines plus every merged delivery."""
    state = merge_summary(spark, table_dir, cleaning.complete_lines(order_lines), landing,
                          [year_of("timestamp").alias("year"), month_of("timestamp").alias("month"), F.col("category")],
                          {"sales": amount("price", F.col("quantity") * F.col("times"))})
    return state.select("year", "month", "category", as_double("sales").alias("total_sales"))


def merge_user_summary(spark: SparkSession, table_dir: str, order_lines: DataFrame,
                       landing: DataFrame) -> DataFrame:
    """Per-user purchase summary over base lines plus every merged delivery."""
    state = merge_summary(spark, table_dir, cleaning.complete_lines(order_lines), landing, [F.col("user_id")],
                          {"spent": amount("price", F.col("quantity") * F.col("times")), "prices": amount("price", F.col("times"))})
    return state.select("user_id", F.col("lines").alias("total_orders"), as_double("spent").alias("total_spent"),
                        (as_double("prices") / F.col("lines")).alias("avg_order_value"))


def monthly_revenue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = run_dir(spark, "monthly_revenue_upsert")
    lines, landing = tables.order_lines(spark, tables_dir), tables.landing_lines(spark, tables_dir)
    return merge_monthly_revenue(spark, table, lines, landing)


def user_summary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = run_dir(spark, "user_summary_upsert")
    lines, landing = tables.order_lines(spark, tables_dir), tables.landing_lines(spark, tables_dir)
    return merge_user_summary(spark, table, lines, landing)


# --- partitioned sales table ------------------------------------------------------------


def write_partitioned_sales(order_lines: DataFrame, path: str) -> None:
    """Write the sales lines partitioned by year and month of their timestamp.

    Rows without a timestamp land in the NULL partition; nothing is dropped.
    Rebalancing first brings a month's rows together in a few tasks of even
    size, so a month has few files and a large month several.
    """
    (order_lines.withColumns({"year": year_of("timestamp"), "month": month_of("timestamp")})
     .hint("rebalance", "year", "month")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))


def read_sales_period(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """The sales lines of one calendar month, reading only that partition's folder."""
    return (
        spark.read.schema(T.StructType(tables.ORDER_LINES_SCHEMA.fields
                                       + [T.StructField("year", T.IntegerType()),
                                          T.StructField("month", T.IntegerType())]))
        .parquet(path)
        .where((F.col("year") == year) & (F.col("month") == month))
        .select(*tables.ORDER_LINE_COLUMNS)
    )


def partitioned_sales_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'partitioned_sales_write')}/sales"
    write_partitioned_sales(tables.order_lines(spark, tables_dir), path)
    return read_sales_period(spark, path, 2024, 11)
