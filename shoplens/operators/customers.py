"""Customer history: first and last purchase, repeat buyers and signup cohorts.

Each report first reduces lines to one row per (user, month) or per user, so
every later join and count sees a bounded number of rows per buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import folded, trimmed
from shoplens.operators.components import components
from shoplens.operators.segments import USER_VALUE_TIERS_SQL

from shoplens.functions.calendar import month_number, month_start

USER_FIRST_LAST_PURCHASE_SQL = """
SELECT user_id, min("timestamp") AS first_purchase, max("timestamp") AS last_purchase,
       count(DISTINCT date_trunc('month', "timestamp")) AS active_months,
       count(*) AS lines, count(DISTINCT order_id) AS orders
FROM order_lines WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY user_id
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH um AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month_start
  FROM order_lines WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT user_id, min(month_start) AS first_month FROM um GROUP BY 1)
SELECT um.month_start, count(*) AS buyers,
       count(*) FILTER (WHERE um.month_start > f.first_month) AS returning_buyers,
       CAST(count(*) FILTER (WHERE um.month_start > f.first_month) AS DOUBLE) / count(*) AS rate
FROM um JOIN f USING (user_id) GROUP BY 1
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('month', signup_ts) AS DATE) AS cohort_month FROM shop_users),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
p AS (SELECT DISTINCT o.user_id, u.cohort_month,
             CAST((year(o."timestamp") * 12 + month(o."timestamp"))
                  - (year(u.cohort_month) * 12 + month(u.cohort_month)) AS INTEGER) AS months_since
      FROM order_lines o JOIN u ON u.user_id = o.user_id
      WHERE o."timestamp" IS NOT NULL)
SELECT p.cohort_month, p.months_since, s.cohort_size, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM p JOIN sizes s USING (cohort_month)
WHERE p.months_since >= 0
GROUP BY 1, 2, 3
"""


def user_first_last_purchase(order_lines: DataFrame) -> DataFrame:
    """Per user: first and last purchase time, active months, lines and distinct orders."""
    timed = order_lines.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return timed.groupBy("user_id").agg(
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
        F.count_distinct(month_number("timestamp")).alias("active_months"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def _user_months(order_lines: DataFrame) -> DataFrame:
    return (
        order_lines.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", month_start("timestamp").alias("month_start"))
        .distinct()
    )


def repeat_purchase_rate(order_lines: DataFrame) -> DataFrame:
    """Per month: buyers, those who had bought in an earlier month, and their share."""
    user_months = _user_months(order_lines)
    first = user_months.groupBy("user_id").agg(F.min("month_start").alias("first_month"))
    returning = F.col("month_start") > F.col("first_month")
    return (
        user_months.join(first, "user_id")
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(returning).alias("returning_buyers"))
        .withColumn("rate", F.col("returning_buyers") / F.col("buyers"))
    )


def signup_cohort_retention(users: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of each signup-month cohort that buys in each later month (0 = signup month)."""
    cohorts = users.select("user_id", month_start("signup_ts").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    buying = _user_months(order_lines).join(cohorts, "user_id")
    since = (month_number("month_start") - month_number("cohort_month")).cast("int")
    active = (
        buying.select("cohort_month", since.alias("months_since"))
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # One row per signup month: a calendar-bounded table.
    return (
        active.join(F.broadcast(sizes), "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users",
                (F.col("active_users") / F.col("cohort_size")).alias("retention"))
    )


def merged_accounts(users: DataFrame) -> DataFrame:
    """The person behind each account: accounts that share an e-mail address or phone number, in chains of any length.

    Addresses are compared without outer spaces and case, phones by their
    digits. ``person_id`` is the person's lowest user_id. Each contact links its
    accounts to the lowest of them, so a contact that many share adds one link
    per account.
    """
    contacts = users.select("user_id", F.explode(F.array(
        F.concat(F.lit("e"), F.nullif(folded(trimmed("email")), F.lit(""))),
        F.concat(F.lit("p"), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit(""))),
    )).alias("contact")).where("contact IS NOT NULL")
    shared = contacts.groupBy("contact").agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest")) \
        .where("lowest < highest")
    persons = components(contacts.join(shared, "contact").select("user_id", "lowest"))
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    linked = persons.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "accounts")
    return users.select("user_id").join(linked, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id"),
        F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))


def credit_persons(order_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The purchase lines with each account's id replaced by its person's; other ids stay."""
    moved = accounts.where("person_id <> user_id").select("user_id", "person_id")
    return order_lines.join(moved, "user_id", "left").withColumn(
        "user_id", F.coalesce("person_id", "user_id")).select(order_lines.columns)


def anonymized_release(users: DataFrame, tiers: DataFrame, k: int = 10) -> DataFrame:
    """City, birth decade, signup year and value tier of the accounts, every combination of the first three on ``k`` rows or more.

    Accounts with a rarer combination first lose city and decade; those that are
    still among fewer than ``k`` are left out. Rare combinations are looked up,
    not frequent ones, so no large group of accounts meets in a join.
    """
    traits = ["city", "birth_decade", "signup_year"]
    rows = users.select(
        "user_id", "city", (F.floor(F.col("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        F.year("signup_ts").alias("signup_year"),
    ).join(tiers.select("user_id", "user_segment"), "user_id", "left").drop("user_id")

    def mark_rare(df: DataFrame) -> DataFrame:
        rare = df.groupBy(traits).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k).select(
            *[F.col(t).alias(f"rare_{t}") for t in traits], F.lit(True).alias("rare"))
        same = [F.col(t).eqNullSafe(F.col(f"rare_{t}")) for t in traits]
        return df.join(rare, same, "left").select(*df.columns, F.col("rare").isNotNull().alias("rare"))

    blurred = mark_rare(rows).select(
        F.when(~F.col("rare"), F.col("city")).alias("city"),
        F.when(~F.col("rare"), F.col("birth_decade")).alias("birth_decade"), "signup_year", "user_segment")
    return mark_rare(blurred).where("NOT rare").drop("rare")


ANONYMIZED_RELEASE_SQL = f"""
WITH tiers AS ({USER_VALUE_TIERS_SQL}),
a AS (SELECT city, CAST(floor(birth_year / 10) * 10 AS INTEGER) AS birth_decade,
             CAST(year(signup_ts) AS INTEGER) AS signup_year, user_segment
      FROM shop_users LEFT JOIN tiers USING (user_id)),
n AS (SELECT *, count(*) OVER (PARTITION BY city, birth_decade, signup_year) AS n FROM a),
b AS (SELECT CASE WHEN n >= 10 THEN city END AS city, CASE WHEN n >= 10 THEN birth_decade END AS birth_decade,
             signup_year, user_segment FROM n)
SELECT * FROM b QUALIFY count(*) OVER (PARTITION BY city, birth_decade, signup_year) >= 10
"""
