"""CSV scans and report writers round-trip the sales rows."""

import datetime as dt
import glob
import os

from shoplens.sources import files, tables


def test_csv_round_trips(spark, scratch):
    rows = [
        (1, 1, 10, 2, 10.5, dt.datetime(2024, 1, 1, 10, 0), "Books"),
        (2, None, 11, -1, 3.25, dt.datetime(2024, 2, 1, 12, 30), "Çay & Kahve"),
        (3, 3, 12, 1, None, None, None),
    ]
    df = spark.createDataFrame(rows, tables.ORDER_LINES_SCHEMA)
    folder = f"{scratch}/lines"
    files.write_csv_folder(df, folder, header=True)
    typed = files.read_csv_typed(spark, folder, tables.ORDER_LINES_SCHEMA)
    assert sorted(map(tuple, typed.collect()), key=lambda r: r[0]) == rows
    inferred = files.read_csv_inferred(spark, folder)
    assert dict(inferred.dtypes)["order_id"] == "int" and dict(inferred.dtypes)["price"] == "double"
    single = files.write_single_csv(df, f"{scratch}/one.csv")
    assert os.path.isfile(single)
    with open(single, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("order_id,user_id") and len(lines) == 4
    assert not glob.glob(f"{scratch}/one.csv.parts-*")


def test_typed_scan_binds_by_name_and_keeps_extra_columns(spark, scratch):
    path = f"{scratch}/drop.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up drop rows: columns out of order, an extra note column, missing-value tokens.
        fh.write("price,order_id,note,quantity\n12.5,7,first,2\nNA,8,,2.7\n")
    df = files.read_csv_typed(spark, path, tables.ORDER_LINES_SCHEMA)
    assert df.columns == ["price", "order_id", "note", "quantity"]
    got = sorted(map(tuple, df.collect()), key=lambda r: r[1])
    assert got == [(12.5, 7, "first", 2), (None, 8, None, None)]


def test_reports_keep_outer_spaces_and_replace_earlier_versions(spark, scratch):
    names = [" Books", "Books ", "Books"]
    for rows in (names, names[:2]):
        df = spark.createDataFrame([(n,) for n in rows], "category string")
        files.write_csv_folder(df, f"{scratch}/folder", header=True)
        files.write_single_csv(df, f"{scratch}/one.csv")
        for path in ("folder", "one.csv"):
            assert sorted(r.category for r in files.read_csv_text(spark, f"{scratch}/{path}").collect()) == sorted(rows)
    assert not glob.glob(f"{scratch}/*parts-*")
