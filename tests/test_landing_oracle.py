"""Raw-drop parsing and validation equal their expected-result SQL run by DuckDB."""

import pytest

from shoplens.operators import landing
from shoplens.plans import reports
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    ("parse_landing_timestamps", landing.PARSE_LANDING_TIMESTAMPS_SQL, False),
    ("cast_landing_rows", landing.CAST_LANDING_ROWS_SQL, False),
    ("clean_landing_rows", landing.CLEAN_LANDING_ROWS_SQL, False),
    ("typed_landing_load", landing.TYPED_LANDING_LOAD_SQL, False),
    ("infer_landing_schema", landing.INFER_LANDING_SCHEMA_SQL, True),
    ("landing_quality_gate", landing.LANDING_QUALITY_GATE_SQL, False),
    ("landing_backdated_sales", landing.LANDING_BACKDATED_SALES_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_landing_matches_sql(spark, data_root, folder, name, sql, ordered):
    tables_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(reports, name)(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql)
    assert_same(got, want, ordered=ordered)


def test_odd_cells_parse_as_specified(spark):
    # Made-up raw cells covering each parsing rule.
    rows = [
        ("f/2025/01/02/a.csv", 2, " 12 ", "7", "9", "2.7", "1e2", " 2025-01-01T10:00:00+03:00 ", "Books"),
        ("f/2025/01/02/a.csv", 3, "-3.9", "", "9", "many", "12,50", "01/01/2025 10:00", " "),
        ("f/2025/01/02/a.csv", 4, "99999999999999999999", "NA", "9", "-2", "$5", "2025-02-30 10:00:00", "x"),
        ("f/2025/01/02/a.csv", 5, "5", "6", "7", "1", "3.50", "2025-01-01 10:00:00.250", "Toys"),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(r[0], r[1], dt.datetime(2025, 1, 3), *r[2:]) for r in rows],
        "source_file string, line_no int, ingested_at timestamp_ntz, order_id string, user_id string, "
        "product_id string, quantity string, price string, timestamp string, category string",
    )
    cast = {r.order_id: r for r in landing.cast_landing_rows(df).collect()}
    assert cast[12].quantity == 2 and cast[12].price == 100.0
    assert cast[12].timestamp == dt.datetime(2025, 1, 1, 10, 0)
    assert cast[-3].user_id is None and cast[-3].price is None and cast[-3].timestamp is None
    assert cast[5].timestamp == dt.datetime(2025, 1, 1, 10, 0, 0, 250000)
    assert None in cast and cast[None].timestamp is None  # out-of-range id and impossible date
    typed = {r.line_no: r for r in landing.typed_landing_load(df).collect()}
    assert typed[2].quantity is None and typed[4].user_id is None and typed[4].quantity == -2
    reasons = {r.line_no: r.reject_reason for r in landing.validate_landing_lines(df).collect()}
    # The ingest rules accept no fraction of a second.
    assert reasons == {2: "quantity", 3: "order_id", 4: "order_id", 5: "timestamp"}
    cleaned = landing.clean_landing_rows(df).collect()
    # Line 3 has an empty user and an unparseable time, line 4 an impossible date.
    assert sorted(r.order_id for r in cleaned) == [5, 12]
