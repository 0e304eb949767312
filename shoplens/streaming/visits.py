"""Streaming jobs over the click-stream: deduplication, late events and derived reports.

Each micro-batch of ``site_visits``:

1. sets aside late events (more than 48 hours between event and arrival);
2. appends the earliest copy it has of each on-time event to ``events``;
3. appends delivery statistics, and when it first saw each event, if they are asked for.

A batch doesn't look at earlier ones. Copies of an event can lie in any batches, so
readers take the earliest copy of all: results are the same for any order of the
files and any size of the batches, and the work of a batch doesn't grow with the
events already stored.

All writes of a batch commit together (see ``batch_store``), so a restart
neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import visits as visit_ops
from shoplens.plans.workspace import run_dir
from shoplens.sources import tables
from shoplens.streaming.batch_store import BatchStore, run_to_end

# Expected-result SQL (DuckDB, over site_visits) for the final results of the streams.
STREAM_VISIT_DEDUP_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM site_visits
  WHERE epoch_us(received_at) - epoch_us(event_ts) <= CAST(48 * 3600 AS BIGINT) * 1000000)
SELECT event_id, session_id, user_id, event_type, product_id, amount, event_ts, received_at, device, page_url
FROM v WHERE rn = 1
"""

STREAM_DAILY_CONVERSION_SQL = f"""
WITH e AS ({STREAM_VISIT_DEDUP_SQL}),
d AS (SELECT CAST(event_ts AS DATE) AS day, user_id, bool_or(event_type = 'purchase') AS bought
      FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE bought) AS buyers,
       CAST(count(*) FILTER (WHERE bought) AS DOUBLE) / count(*) AS rate
FROM d GROUP BY day
"""

_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u:' || CAST(user_id AS VARCHAR) ELSE 's:' || session_id END
           AS visitor_key
  FROM ({STREAM_VISIT_DEDUP_SQL})),
g AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) >= CAST(30 * 60 AS BIGINT) * 1000000 THEN 1 ELSE 0 END
           AS new_session
  FROM e WINDOW w AS (PARTITION BY visitor_key ORDER BY event_ts, event_id)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY visitor_key ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT visitor_key, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       bool_or(event_type = 'add_to_cart') AS carted
FROM n GROUP BY visitor_key, session_no
"""

STREAM_SESSIONIZE_VISITS_SQL = f"""
SELECT visitor_key, session_start, session_end, events, product_views, purchases FROM ({_SESSIONS_SQL})
"""

STREAM_CART_ABANDONMENT_SQL = f"""
SELECT CAST(session_start AS DATE) AS day, count(*) AS cart_sessions,
       count(*) FILTER (WHERE purchases = 0) AS abandoned,
       CAST(count(*) FILTER (WHERE purchases = 0) AS DOUBLE) / count(*) AS abandonment_rate
FROM ({_SESSIONS_SQL}) WHERE carted GROUP BY 1
"""

STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS window_start, date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, count(user_id) AS with_user, sum(amount) AS amount
FROM ({STREAM_VISIT_DEDUP_SQL}) GROUP BY 1, 2, 3
"""

STREAM_LATE_EVENT_REPORT_SQL = visit_ops.LATE_EVENT_REPORT_SQL

EVENTS_SCHEMA = ("event_id bigint, session_id string, user_id bigint, event_type string, product_id bigint, "
                 "amount double, event_ts timestamp_ntz, received_at timestamp_ntz, device string, "
                 "page_url string")
DELIVERY_SCHEMA = "day date, deliveries bigint, late bigint, clock_ahead bigint, max_delay_micros bigint"
ARRIVAL_SCHEMA = "event_id bigint, received_at timestamp_ntz"
BATCH_BYTES = tables.STREAM_BATCH_BYTES


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events, events of logged-in users and amounts per hour and event type."""
    ts = F.col("event_ts")
    start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return events.groupBy(start.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("user_id").alias("with_user"),
        F.sum("amount").alias("amount"),
    ).select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
             "event_type", "events", "with_user", "amount")


def _first_arrivals(copies: DataFrame) -> DataFrame:
    return copies.groupBy("event_id").agg(F.min("received_at").alias("received_at"))


class VisitStreamJob:
    """The click-stream job: one ``foreachBatch`` handler and the views over its outputs.

    deliveries: whether to keep what :meth:`late_event_report` needs.
    """

    def __init__(self, spark: SparkSession, store_dir: str, deliveries: bool = True):
        self.spark = spark
        self.store = BatchStore(spark, store_dir)
        self.deliveries = deliveries

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        attempt = self.store.new_attempt()
        batch = batch.persist()
        self.store.write("events", visit_ops.earliest_copies(batch.where(~visit_ops.is_late())), batch_id, attempt)
        self.store.write("late", batch.where(visit_ops.is_late()), batch_id, attempt)
        if self.deliveries:
            self.store.write("deliveries", batch.groupBy(F.to_date("received_at").alias("day")).agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.count_if(visit_ops.is_late()).alias("late"),
                F.count_if(F.col("event_ts") > F.col("received_at")).alias("clock_ahead"),
                F.max(visit_ops.delay_micros()).alias("max_delay_micros"),
            ), batch_id, attempt)
            self.store.write("arrivals", _first_arrivals(batch), batch_id, attempt)
        self.store.commit(batch_id, attempt)
        batch.unpersist()

    def run(self, source: DataFrame, checkpoint: str) -> None:
        run_to_end(source, self.handle, checkpoint)

    # --- views over committed outputs ---------------------------------------------------

    def clean_events(self) -> DataFrame:
        """Every on-time event once, as its earliest copy."""
        return visit_ops.earliest_copies(self.store.appended("events", EVENTS_SCHEMA))

    def late_events(self) -> DataFrame:
        return self.store.appended("late", EVENTS_SCHEMA)

    def sessions(self) -> DataFrame:
        return visit_ops.sessionize(self.clean_events())

    def late_event_report(self) -> DataFrame:
        """Deliveries per arrival day; all but the first copy of an event are redelivered."""
        firsts = _first_arrivals(self.store.appended("arrivals", ARRIVAL_SCHEMA)).groupBy(
            F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("firsts"))
        days = self.store.appended("deliveries", DELIVERY_SCHEMA).groupBy("day").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ["deliveries", "late", "clock_ahead"]],
            F.max("max_delay_micros").alias("micros"))
        return days.join(firsts, "day", "left").select(
            "day", "deliveries", "late", "clock_ahead",
            (F.col("deliveries") - F.coalesce("firsts", F.lit(0))).alias("redelivered"),
            F.floor(F.col("micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))


def _run(spark: SparkSession, tables_dir: str, job: str, batch_bytes: int, deliveries: bool = False) -> VisitStreamJob:
    base = run_dir(spark, job)
    runner = VisitStreamJob(spark, f"{base}/store", deliveries)
    runner.run(tables.read_table_stream(spark, tables_dir, "site_visits", batch_bytes), f"{base}/checkpoint")
    return runner


def stream_visit_dedup(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return _run(spark, tables_dir, "stream_visit_dedup", batch_bytes).clean_events()


def stream_daily_conversion(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return visit_ops.daily_conversion_rate(_run(spark, tables_dir, "stream_daily_conversion", batch_bytes).clean_events())


def stream_sessionize_visits(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return _run(spark, tables_dir, "stream_sessionize_visits", batch_bytes).sessions().select(
        "visitor_key", "session_start", "session_end", "events", "product_views", "purchases")


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return hourly_event_counts(_run(spark, tables_dir, "stream_hourly_event_counts", batch_bytes).clean_events())


def stream_cart_abandonment(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return visit_ops.cart_abandonment(_run(spark, tables_dir, "stream_cart_abandonment", batch_bytes).sessions())


def stream_late_event_report(spark: SparkSession, tables_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return _run(spark, tables_dir, "stream_late_event_report", batch_bytes, deliveries=True).late_event_report()
