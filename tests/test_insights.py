"""The insights report repeats the figures of the reports it draws on."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.text import folded, trimmed
from shoplens.plans import jobs, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_equal_their_reports(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    paths = jobs.run_insights_report(spark, tables_dir, scratch)
    got = {(r.section, r.item, r.metric): r.value for r in spark.read.parquet(paths["figures"]).collect()}
    kpis = reports.sales_kpis(spark, tables_dir).first()
    want = {("sales", "all", "total_sales"): kpis.total_sales,
            ("behaviour", "all", "revenue_per_order"): kpis.revenue_per_order}
    for r in reports.category_revenue_share(spark, tables_dir).collect():
        want["sales", r.category, "revenue_share"] = r.share
    for r in jobs.tier_summary(spark, tables_dir).collect():
        for metric in ("user_share", "avg_spent", "orders_per_year"):
            want["segments", r.user_segment, metric] = r[metric]
    devices = reports.session_conversion(spark, tables_dir).collect()
    want["behaviour", "all", "conversion_rate"] = sum(r.converted for r in devices) / sum(r.sessions for r in devices)
    hours = reports.peak_purchase_times(spark, tables_dir).collect()
    for metric, flag in (("weekend_share", "is_weekend"), ("evening_share", "is_evening")):
        want["behaviour", "all", metric] = sum(r.purchases for r in hours if r[flag]) / sum(r.purchases for r in hours)
    assert got == pytest.approx(want)
    assert spark.read.csv(paths["report"], header=True).count() == len(want)


def test_folding_joins_spellings_that_differ_in_case(spark):
    words = ["Stra\u00dfe", "STRASSE", "\u00c7ay", "\u00e7AY", "\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c2", "K\u0131r", "Kir", "KIR"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", folded("w").alias("f")).collect()
    for a in rows:
        for b in rows:
            assert (a.f == b.f) == (a.w.casefold() == b.w.casefold()), (a.w, b.w)
    assert spark.range(1).select(trimmed(F.lit("\u00a0\t a b \u2003"))).first()[0] == "a b"
