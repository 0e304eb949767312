"""Raw CSV drops ("landing lines"): parsing, schema inference, validation and delivery rules.

Each landing row is one data line of a till's daily CSV file, stored as text
with its ``source_file``, ``line_no`` and the ``ingested_at`` time of the
delivery. A delivery is one ``(source_file, ingested_at)``; a file delivered a
second time is a re-delivery and only its earliest delivery counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_start
from shoplens.functions.parsing import (
    PLAIN_DECIMAL_PATTERN,
    blank_to_null,
    parse_wallclock,
    typed_double,
    typed_integer,
    typed_timestamp,
)
from shoplens.functions.money import line_value, money_sum
from shoplens.operators.cleaning import cast_sales_columns, clean_raw_sales
from shoplens.sources.tables import LANDING_DATA_COLUMNS

DELIVERY_KEY = ["source_file", "ingested_at"]

# --- text shape rules -------------------------------------------------------------------

INFER_INT_PATTERN = r"^[+-]?\d+\z"
INFER_DOUBLE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INFER_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Ingest rules: ids are digits with optional surrounding spaces, quantity may
# carry a leading minus; the timestamp has no fraction.
SPACED_DIGITS_PATTERN = r"^ *\d+ *\z"
SPACED_SIGNED_DIGITS_PATTERN = r"^ *-?\d+ *\z"
INGEST_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(:?\d{2})?)?\z"


def parse_landing_timestamps(landing: DataFrame) -> DataFrame:
    """Each line's timestamp text and its wall-clock parse (NULL when unparseable)."""
    return landing.select(
        "source_file", "ingested_at", "line_no",
        F.col("timestamp").alias("ts_text"),
        parse_wallclock(blank_to_null("timestamp")).alias("parsed"),
    )


def cast_landing_rows(landing: DataFrame) -> DataFrame:
    """The seven sales columns cast leniently; no row is dropped."""
    return cast_sales_columns(landing)


def clean_landing_rows(landing: DataFrame) -> DataFrame:
    """Parse the timestamp, drop rows with any empty cell, then cast the sales columns."""
    return clean_raw_sales(landing)


def typed_landing_load(landing: DataFrame) -> DataFrame:
    """Types declared by column name; missing-value tokens read as NULL; extra columns kept."""
    return landing.select(
        "source_file", "line_no", "ingested_at",
        typed_integer("order_id", "bigint").alias("order_id"),
        typed_integer("user_id", "bigint").alias("user_id"),
        typed_integer("product_id", "bigint").alias("product_id"),
        typed_integer("quantity", "int").alias("quantity"),
        typed_double("price").alias("price"),
        typed_timestamp("timestamp").alias("timestamp"),
        F.col("category"),
    )


def infer_landing_schema(landing: DataFrame, columns: list[str] = LANDING_DATA_COLUMNS) -> DataFrame:
    """The type a header CSV read with inference would give each raw column.

    A column is the first of int, bigint, double, timestamp and string that all
    its non-empty values fit. All columns are profiled in one aggregation.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        present = v.isNotNull() & (v != "")
        is_int_text = v.rlike(INFER_INT_PATTERN)
        fits = {
            "int": is_int_text & v.try_cast("int").isNotNull(),
            "bigint": is_int_text & v.try_cast("bigint").isNotNull(),
            "double": v.rlike(INFER_DOUBLE_PATTERN),
            "timestamp": v.rlike(INFER_TIMESTAMP_PATTERN)
            & F.regexp_replace(v, "T", " ").try_cast("timestamp_ntz").isNotNull(),
        }
        aggs.append(F.count_if(present).alias(f"n{i}"))
        for t, ok in fits.items():
            aggs.append(F.count_if(present & ~F.coalesce(ok, F.lit(False))).alias(f"{t}{i}"))
    profile = landing.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        n = F.col(f"n{i}")
        inferred = F.when(n == 0, "string")
        for t in ["int", "bigint", "double", "timestamp"]:
            inferred = inferred.when(F.col(f"{t}{i}") == 0, t)
        rows.append(F.struct(F.lit(c).alias("column_name"), inferred.otherwise("string")
                             .alias("inferred_type"), n.alias("non_null")))
    return profile.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --- ingest validation ------------------------------------------------------------------

def _shape(col: str, pattern: str) -> Column:
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def validated_fields() -> dict[str, tuple[Column, Column]]:
    """``{field: (is_valid, typed_value)}`` under the ingest rules, in field order."""
    order_like = {}
    for c in ["order_id", "user_id", "product_id"]:
        value = F.trim(F.col(c)).try_cast("bigint")
        order_like[c] = (_shape(c, SPACED_DIGITS_PATTERN) & value.isNotNull(), value)
    qty = F.trim(F.col("quantity")).try_cast("int")
    order_like["quantity"] = (_shape("quantity", SPACED_SIGNED_DIGITS_PATTERN) & qty.isNotNull(), qty)
    price = F.col("price").try_cast("double")
    order_like["price"] = (_shape("price", PLAIN_DECIMAL_PATTERN) & price.isNotNull(), price)
    ts = parse_wallclock(F.col("timestamp"), allow_fraction=False)
    order_like["timestamp"] = (_shape("timestamp", INGEST_TIMESTAMP_SHAPE) & ts.isNotNull(), ts)
    cat_ok = F.coalesce(F.trim(F.col("category")) != "", F.lit(False))
    order_like["category"] = (cat_ok, F.col("category"))
    return order_like


def validate_landing_lines(landing: DataFrame) -> DataFrame:
    """Landing rows with typed values and ``reject_reason``: the first failing field or NULL."""
    fields = validated_fields()
    reason = None
    for name, (ok, _) in fields.items():
        reason = F.when(~ok, F.lit(name)) if reason is None else reason.when(~ok, F.lit(name))
    return landing.select(
        "source_file", "line_no", "ingested_at",
        *[F.col(c).alias(f"raw_{c}") for c in LANDING_DATA_COLUMNS],
        *[value.alias(name) for name, (_, value) in fields.items()],
        reason.alias("reject_reason"),
    )


def earliest_deliveries(landing: DataFrame) -> DataFrame:
    """Rows of the earliest delivery of each file; later re-deliveries are left out."""
    firsts = landing.groupBy("source_file").agg(F.min("ingested_at").alias("ingested_at"))
    return landing.join(firsts, DELIVERY_KEY, "left_semi")


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Typed sales rows of validated lines that passed every rule."""
    return validated.where(F.col("reject_reason").isNull()).select(
        "source_file", "ingested_at", "line_no", *LANDING_DATA_COLUMNS
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Quarantine rows: the raw text of each rejected line with its first failing field."""
    return validated.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "ingested_at",
        *[F.col(f"raw_{c}").alias(c) for c in LANDING_DATA_COLUMNS],
        "reject_reason",
    )


def landing_quality_gate(landing: DataFrame, max_bad_fraction: float = 0.05) -> DataFrame:
    """Per delivery: lines, lines the ingest would reject, their share and pass/fail."""
    validated = validate_landing_lines(landing)
    return (
        validated.groupBy(*DELIVERY_KEY)
        .agg(F.count(F.lit(1)).alias("total_rows"),
             F.count_if(F.col("reject_reason").isNotNull()).alias("bad_rows"))
        .withColumn("bad_fraction", F.col("bad_rows") / F.col("total_rows"))
        .withColumn("passed", F.col("bad_fraction") <= F.lit(max_bad_fraction))
    )


def business_day(source_file: Column) -> Column:
    """The date in a drop file's path, from its ``yyyy/MM/dd`` part; NULL if absent."""
    day = F.regexp_extract(source_file, r"(\d{4}/\d{2}/\d{2})", 1)
    return F.regexp_replace(day, "/", "-").try_cast("date")


def landing_backdated_sales(accepted: DataFrame) -> DataFrame:
    """Accepted lines sold before their file's business day, per file and sale month."""
    backdated = accepted.where(F.to_date("timestamp") < business_day(F.col("source_file")))
    return backdated.groupBy("source_file", month_start("timestamp").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(line_value()).alias("revenue"),
        F.min("timestamp").alias("earliest"),
    )


# --- expected-result SQL (DuckDB, over a view named landing_lines) ----------------------------

def _sql_blank(c: str) -> str:
    return f"nullif({c}, '')"


def _sql_wallclock(c: str, pattern: str = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$") -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST(regexp_extract({t}, '{pattern}', 1)"
            f" || ' ' || regexp_extract({t}, '{pattern}', 2) || regexp_extract({t}, '{pattern}', 3)"
            f" AS TIMESTAMP) END")


def _sql_lenient_int(c: str, typ: str) -> str:
    p = r"^([+-]?\d+)(\.\d*)?$"
    return f"CASE WHEN regexp_matches(trim({c}), '{p}') THEN TRY_CAST(regexp_extract(trim({c}), '{p}', 1) AS {typ}) END"


def _sql_lenient_double(c: str) -> str:
    p = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
    return f"CASE WHEN regexp_matches(trim({c}), '{p}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _sql_cast_columns(src: str) -> str:
    return f"""
SELECT {_sql_lenient_int(_sql_blank('order_id'), 'BIGINT')} AS order_id,
       {_sql_lenient_int(_sql_blank('user_id'), 'BIGINT')} AS user_id,
       {_sql_lenient_int(_sql_blank('product_id'), 'BIGINT')} AS product_id,
       {_sql_lenient_int(_sql_blank('quantity'), 'INTEGER')} AS quantity,
       {_sql_lenient_double(_sql_blank('price'))} AS price,
       {_sql_wallclock(_sql_blank('"timestamp"'))} AS "timestamp",
       {_sql_blank('category')} AS category
FROM {src}"""


PARSE_LANDING_TIMESTAMPS_SQL = f"""
SELECT source_file, ingested_at, line_no, "timestamp" AS ts_text,
       {_sql_wallclock(_sql_blank('"timestamp"'))} AS parsed
FROM landing_lines
"""

CAST_LANDING_ROWS_SQL = _sql_cast_columns("landing_lines")

CLEAN_LANDING_ROWS_SQL = _sql_cast_columns(f"""(
  SELECT * FROM landing_lines
  WHERE nullif(order_id, '') IS NOT NULL AND nullif(user_id, '') IS NOT NULL
    AND nullif(product_id, '') IS NOT NULL AND nullif(quantity, '') IS NOT NULL
    AND nullif(price, '') IS NOT NULL AND nullif(category, '') IS NOT NULL
    AND ({_sql_wallclock(_sql_blank('"timestamp"'))}) IS NOT NULL)""")


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', '-'))"


def _sql_typed_int(c: str, typ: str) -> str:
    return (f"CASE WHEN NOT {_sql_missing(c)} AND regexp_matches(trim({c}), '^[+-]?\\d+$')"
            f" THEN TRY_CAST(trim({c}) AS {typ}) END")


TYPED_LANDING_LOAD_SQL = f"""
SELECT source_file, line_no, ingested_at,
       {_sql_typed_int('order_id', 'BIGINT')} AS order_id,
       {_sql_typed_int('user_id', 'BIGINT')} AS user_id,
       {_sql_typed_int('product_id', 'BIGINT')} AS product_id,
       {_sql_typed_int('quantity', 'INTEGER')} AS quantity,
       CASE WHEN NOT {_sql_missing('price')} THEN {_sql_lenient_double('price')} END AS price,
       CASE WHEN NOT {_sql_missing('"timestamp"')} THEN {_sql_wallclock('"timestamp"')} END AS "timestamp",
       category
FROM landing_lines
"""


def _sql_infer(c: str, pos: int) -> str:
    v = c
    present = f"({v} IS NOT NULL AND {v} <> '')"
    int_text = f"regexp_matches({v}, '{INFER_INT_PATTERN}')"
    fits = {
        "int": f"({int_text} AND TRY_CAST({v} AS INTEGER) IS NOT NULL)",
        "bigint": f"({int_text} AND TRY_CAST({v} AS BIGINT) IS NOT NULL)",
        "double": f"regexp_matches({v}, '{INFER_DOUBLE_PATTERN}')",
        "timestamp": f"(regexp_matches({v}, '{INFER_TIMESTAMP_PATTERN}')"
                     f" AND TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)",
    }
    bad = {t: f"count(*) FILTER (WHERE {present} AND NOT coalesce({f}, false))" for t, f in fits.items()}
    n = f"count(*) FILTER (WHERE {present})"
    name = c.strip('"')
    return (f"SELECT {pos} AS pos, '{name}' AS column_name, CASE WHEN {n} = 0 THEN 'string' "
            + " ".join(f"WHEN {b} = 0 THEN '{t}'" for t, b in bad.items())
            + f" ELSE 'string' END AS inferred_type, {n} AS non_null FROM landing_lines")


INFER_LANDING_SCHEMA_SQL = (
    "SELECT column_name, inferred_type, non_null FROM ("
    + " UNION ALL ".join(_sql_infer(c if c != "timestamp" else '"timestamp"', i)
                         for i, c in enumerate(LANDING_DATA_COLUMNS))
    + ") ORDER BY pos"
)

_INGEST_VALID_SQL = f"""
SELECT *,
  CASE WHEN NOT coalesce(regexp_matches(order_id, '{SPACED_DIGITS_PATTERN}')
                         AND TRY_CAST(trim(order_id) AS BIGINT) IS NOT NULL, false) THEN 'order_id'
       WHEN NOT coalesce(regexp_matches(user_id, '{SPACED_DIGITS_PATTERN}')
                         AND TRY_CAST(trim(user_id) AS BIGINT) IS NOT NULL, false) THEN 'user_id'
       WHEN NOT coalesce(regexp_matches(product_id, '{SPACED_DIGITS_PATTERN}')
                         AND TRY_CAST(trim(product_id) AS BIGINT) IS NOT NULL, false) THEN 'product_id'
       WHEN NOT coalesce(regexp_matches(quantity, '{SPACED_SIGNED_DIGITS_PATTERN}')
                         AND TRY_CAST(trim(quantity) AS INTEGER) IS NOT NULL, false) THEN 'quantity'
       WHEN NOT coalesce(regexp_matches(price, '{PLAIN_DECIMAL_PATTERN}')
                         AND TRY_CAST(price AS DOUBLE) IS NOT NULL, false) THEN 'price'
       WHEN NOT coalesce(regexp_matches("timestamp", '{INGEST_TIMESTAMP_SHAPE}')
                         AND ({_sql_wallclock('"timestamp"')}) IS NOT NULL, false) THEN 'timestamp'
       WHEN NOT coalesce(trim(category) <> '', false) THEN 'category'
  END AS reject_reason
FROM landing_lines
"""

LANDING_QUALITY_GATE_SQL = f"""
WITH v AS ({_INGEST_VALID_SQL})
SELECT source_file, ingested_at, count(*) AS total_rows,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS bad_rows,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS bad_fraction,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS DOUBLE) / count(*) <= 0.05 AS passed
FROM v GROUP BY 1, 2
"""

ACCEPTED_LANDING_LINES_SQL = f"""
WITH v AS ({_INGEST_VALID_SQL}),
firsts AS (SELECT source_file, min(ingested_at) AS ingested_at FROM landing_lines GROUP BY 1)
SELECT v.source_file, v.line_no, CAST(trim(v.order_id) AS BIGINT) AS order_id,
       CAST(trim(v.user_id) AS BIGINT) AS user_id, CAST(trim(v.product_id) AS BIGINT) AS product_id,
       CAST(trim(v.quantity) AS INTEGER) AS quantity, CAST(v.price AS DOUBLE) AS price,
       {_sql_wallclock('v."timestamp"')} AS "timestamp", v.category
FROM v JOIN firsts f ON f.source_file = v.source_file AND f.ingested_at = v.ingested_at
WHERE v.reject_reason IS NULL
"""

LANDING_BACKDATED_SALES_SQL = f"""
WITH a AS ({ACCEPTED_LANDING_LINES_SQL})
SELECT source_file, CAST(date_trunc('month', "timestamp") AS DATE) AS sale_month, count(*) AS lines,
       CAST(sum(CAST(price AS DECIMAL(18,4)) * quantity) AS DOUBLE) AS revenue, min("timestamp") AS earliest
FROM a
WHERE CAST("timestamp" AS DATE)
      < TRY_CAST(replace(regexp_extract(source_file, '(\\d{{4}}/\\d{{2}}/\\d{{2}})', 1), '/', '-') AS DATE)
GROUP BY 1, 2
"""
