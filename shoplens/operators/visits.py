"""Click-stream reports on site visits: conversion, funnel, sessions and delivery delays.

Redelivered copies of an event share its payload, so reports that only ask
whether something happened (distinct users, sessions reaching a step) give
the same answer with or without removing copies, and skip that shuffle.
Reports that count events work on deduplicated events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import wallclock_micros, wallclock_seconds

DAILY_CONVERSION_RATE_SQL = """
WITH e AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id, event_type = 'purchase' AS bought
           FROM site_visits WHERE user_id IS NOT NULL),
d AS (SELECT day, user_id, bool_or(bought) AS bought FROM e GROUP BY 1, 2)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE bought) AS buyers,
       CAST(count(*) FILTER (WHERE bought) AS DOUBLE) / count(*) AS rate
FROM d GROUP BY day
"""

VISIT_FUNNEL_SQL = """
WITH s AS (
  SELECT session_id, CAST(min(event_ts) AS DATE) AS day,
         bool_or(event_type = 'product_view') AS v, bool_or(event_type = 'add_to_cart') AS c,
         bool_or(event_type = 'checkout_start') AS k, bool_or(event_type = 'purchase') AS p
  FROM site_visits GROUP BY session_id)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted,
       count(*) FILTER (WHERE k) AS checked_out, count(*) FILTER (WHERE p) AS purchased
FROM s GROUP BY day
"""

LATE_EVENT_REPORT_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_no FROM site_visits)
SELECT CAST(received_at AS DATE) AS day, count(*) AS deliveries,
       count(*) FILTER (WHERE received_at - event_ts > INTERVAL 48 HOURS) AS late,
       count(*) FILTER (WHERE event_ts > received_at) AS clock_ahead,
       count(*) FILTER (WHERE copy_no > 1) AS redelivered,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM v GROUP BY 1
"""

LATE_AFTER_SECONDS = 48 * 3600
SESSION_GAP_SECONDS = 30 * 60


def daily_conversion_rate(visits: DataFrame) -> DataFrame:
    """Per day: logged-in visitors, those who bought, and the share."""
    per_user_day = (
        visits.where(F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_ts").alias("day"), "user_id")
        .agg(F.max((F.col("event_type") == "purchase").cast("int")).alias("bought"))
    )
    return (
        per_user_day.groupBy("day")
        .agg(F.count(F.lit(1)).alias("visitors"), F.sum("bought").cast("bigint").alias("buyers"))
        .withColumn("rate", F.col("buyers") / F.col("visitors"))
    )


def _reached(event_type: str) -> F.Column:
    return F.max((F.col("event_type") == event_type).cast("int"))


def visit_funnel(visits: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions reaching each shopping step."""
    sessions = visits.groupBy("session_id").agg(
        F.to_date(F.min("event_ts")).alias("day"),
        _reached("product_view").alias("v"),
        _reached("add_to_cart").alias("c"),
        _reached("checkout_start").alias("k"),
        _reached("purchase").alias("p"),
    )
    return sessions.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("v").cast("bigint").alias("viewed"),
        F.sum("c").cast("bigint").alias("carted"),
        F.sum("k").cast("bigint").alias("checked_out"),
        F.sum("p").cast("bigint").alias("purchased"),
    )


def delay_micros() -> F.Column:
    """``received_at - event_ts`` in microseconds of wall-clock time."""
    return wallclock_micros("received_at") - wallclock_micros("event_ts")


def is_late(max_delay_seconds: int = LATE_AFTER_SECONDS) -> F.Column:
    """An event is late when it arrives more than the allowed delay after it happened."""
    return delay_micros() > F.lit(max_delay_seconds * 1_000_000)


def late_event_report(visits: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, late events, clocks ahead, redeliveries and longest delay.

    The first copy of an event is its earliest delivery; the window is
    partitioned by event id, a handful of copies each.
    """
    by_arrival = Window.partitionBy("event_id").orderBy("received_at")
    marked = visits.withColumn("copy_no", F.row_number().over(by_arrival))
    return marked.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(is_late()).alias("late"),
        F.count_if(F.col("event_ts") > F.col("received_at")).alias("clock_ahead"),
        F.count_if(F.col("copy_no") > 1).alias("redelivered"),
        F.floor(F.max(delay_micros()) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def earliest_copies(visits: DataFrame) -> DataFrame:
    """One row per event id: the copy that arrived first (all columns unchanged)."""
    first = F.min_by(F.struct(*visits.columns), "received_at")
    return visits.groupBy("event_id").agg(first.alias("e")).select("e.*")


def visitor_key() -> F.Column:
    """``u:<user_id>`` for logged-in events, else ``s:<session_id>``."""
    return F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))) \
        .otherwise(F.concat(F.lit("s:"), F.col("session_id")))


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each visitor's events into sessions at gaps of ``gap_seconds`` or more.

    Events in one slot of ``gap_seconds`` always share a session, so they are
    first summed up per visitor and slot, partly before the shuffle. Only slots
    are then put in order and joined where the pause between them is short
    enough: a visitor with a third of all events has no more slots than the
    calendar.
    """
    slots = events.groupBy(
        visitor_key().alias("visitor_key"),
        F.floor(wallclock_seconds("event_ts") / gap_seconds).alias("slot"),
    ).agg(
        F.min("event_ts").alias("slot_start"),
        F.max("event_ts").alias("slot_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "product_view").alias("product_views"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.max((F.col("event_type") == "add_to_cart").cast("int")).alias("carted"),
    )
    order = Window.partitionBy("visitor_key").orderBy("slot")
    pause = wallclock_micros("slot_start") - wallclock_micros(F.lag("slot_end").over(order))
    starts = slots.withColumn("new_session", F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1))
    numbered = starts.withColumn("session_no", F.sum("new_session").over(order))
    return numbered.groupBy("visitor_key", "session_no").agg(
        F.min("slot_start").alias("session_start"),
        F.max("slot_end").alias("session_end"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("events", "product_views", "purchases")],
        F.max("carted").alias("carted"),
    )


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Per day of session start: sessions with a cart event, and those without a purchase."""
    carted = sessions.where(F.col("carted") == 1)
    return (
        carted.groupBy(F.to_date("session_start").alias("day"))
        .agg(F.count(F.lit(1)).alias("cart_sessions"),
             F.count_if(F.col("purchases") == 0).alias("abandoned"))
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions"))
    )


_FIRST_COPIES_SQL = """
SELECT * FROM site_visits QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""

SESSION_CONVERSION_SQL = f"""
WITH s AS (SELECT session_id, bool_or(event_type = 'purchase') AS bought,
                  first(device ORDER BY event_ts, event_id) FILTER (WHERE device IS NOT NULL) AS device
           FROM ({_FIRST_COPIES_SQL}) GROUP BY session_id)
SELECT device, count(*) AS sessions, count(*) FILTER (WHERE bought) AS converted,
       count(*) FILTER (WHERE bought) / count(*) AS conversion_rate
FROM s GROUP BY device
"""


def session_conversion(visits: DataFrame) -> DataFrame:
    """Sessions per device, and the share of them with a purchase.

    A session counts under the device of its first event that names one.
    """
    named = F.when(F.col("device").isNotNull(), F.struct("event_ts", "event_id"))
    sessions = earliest_copies(visits).groupBy("session_id").agg(
        F.min_by("device", named).alias("device"), _reached("purchase").alias("bought"))
    return (
        sessions.groupBy("device")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("bigint").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
    )


CAMPAIGN_ATTRIBUTION_SQL = rf"""
WITH e AS (
  SELECT *, CASE WHEN user_id IS NOT NULL THEN 'u:' || CAST(user_id AS VARCHAR) ELSE 's:' || session_id END AS v,
         nullif(regexp_extract(page_url, '^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]+)', 1), '') AS source
  FROM ({_FIRST_COPIES_SQL})),
p AS (
  SELECT p.event_id, p.event_ts, p.amount, last(t.source ORDER BY t.event_ts, t.event_id) AS source
  FROM e p LEFT JOIN e t ON t.v = p.v AND t.source IS NOT NULL AND t.event_ts <= p.event_ts
                        AND t.event_ts > p.event_ts - INTERVAL 7 DAYS
  WHERE p.event_type = 'purchase' GROUP BY ALL)
SELECT CAST(event_ts AS DATE) AS day, source, count(*) AS purchases, sum(amount) AS amount FROM p GROUP BY 1, 2
"""

SOURCE_PARAMETER = r"^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]+)"


def campaign_attribution(visits: DataFrame, within_days: int = 7) -> DataFrame:
    """Purchases and their amounts per day and advertising source.

    A purchase is credited to the last campaign link that its visitor used less
    than ``within_days`` before it; without one its source is NULL. Links are
    looked up within the purchase's hour, and before it among the last links of
    earlier hours, so a visitor with very many events is spread over tasks.
    """
    events = earliest_copies(visits).select(
        visitor_key().alias("visitor"), F.floor(wallclock_seconds("event_ts") / 3600).alias("hour"),
        "event_ts", "event_id", "amount", (F.col("event_type") == "purchase").alias("bought"),
        F.nullif(F.regexp_extract("page_url", SOURCE_PARAMETER, 1), F.lit("")).alias("source"),
    ).where("bought OR source IS NOT NULL")
    link = F.when(F.col("source").isNotNull(), F.struct("event_ts", "event_id", "source"))
    hour_order = Window.partitionBy("visitor").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        events.groupBy("visitor", "hour").agg(F.max(link).alias("last_link"))
        .select("visitor", "hour", F.max("last_link").over(hour_order).alias("earlier_link"))
    )
    up_to_now = Window.partitionBy("visitor", "hour").orderBy("event_ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (
        events.withColumn("link", F.max(link).over(up_to_now)).where("bought")
        .join(earlier, ["visitor", "hour"])
        .withColumn("link", F.coalesce("link", "earlier_link"))
    )
    age = wallclock_micros("event_ts") - wallclock_micros("link.event_ts")
    return credited.groupBy(
        F.to_date("event_ts").alias("day"),
        F.when(age < within_days * 86_400_000_000, F.col("link.source")).alias("source"),
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
