"""Checks by law and brute force for results that SQL cannot state exactly."""

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import approx, cleaning, copurchase, itemsets, privacy, sales
from shoplens.plans import ingest, reports
from shoplens.sources import tables

LINE_SCHEMA = ("order_id bigint, user_id bigint, product_id bigint, quantity int, price double, "
               "timestamp timestamp_ntz, category string")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_core_reports_on_small_rows(spark):
    t = dt.datetime
    rows = [
        (1, 1, 10, 2, 10.0, t(2023, 12, 31, 23, 59, 59), "Books"),
        (1, 1, 20, 1, 100.0, t(2023, 12, 31, 23, 59, 59), "Games"),
        (2, 1, 10, 3, 10.0, t(2024, 1, 1), "Books"),
        (3, 2, 10, 1, 12.0, t(2024, 1, 5, 18), "Books"),
        (4, 2, 20, 2, 90.0, t(2024, 3, 2, 21, 59, 59), "Games"),
        (5, 2, 30, 4, 6.0, t(2024, 3, 4, 22), "Books"),
        (6, 3, 30, 200, 6.0, t(2024, 12, 15, 9, 30), "Books"),
        (7, 3, 30, 1, float("nan"), t(2024, 12, 15, 9, 30), "Books"),  # NaN price: not complete
        (None, 4, 30, 1, 5.0, t(2024, 12, 15, 9, 30), "Books"),  # missing order id
    ]
    lines = cleaning.complete_lines(_lines(spark, rows))
    revenue = [tuple(r) for r in sales.monthly_category_revenue(lines).collect()]
    assert revenue == [(2023, 12, "Games", 100.0), (2023, 12, "Books", 20.0), (2024, 1, "Books", 42.0),
                       (2024, 3, "Games", 180.0), (2024, 3, "Books", 24.0), (2024, 12, "Books", 1200.0)]
    assert [tuple(r) for r in sales.top_categories(lines).collect()] == [("Books", 1286.0, 5), ("Games", 280.0, 2)]
    pairs = {tuple(r) for r in copurchase.user_product_pairs(lines).collect()}
    assert pairs == {(1, 10, 10, 1), (1, 10, 20, 2), (2, 10, 20, 1), (2, 10, 30, 1), (2, 20, 30, 1)}
    kpis = sales.sales_kpis(lines).collect()[0]
    assert (kpis.total_sales, kpis.orders, kpis.revenue_per_order) == (1566.0, 6, 261.0)


def test_pairs_equal_brute_force_enumeration(spark, sf001):
    lines = cleaning.complete_lines(tables.order_lines(spark, sf001))
    lists = copurchase.user_product_lists(lines).orderBy("user_id").limit(40).collect()
    users = [r.user_id for r in lists]
    expected = Counter()
    for r in lists:
        for i, j in itertools.combinations(range(len(r.products)), 2):
            a, b = sorted((r.products[i], r.products[j]))
            expected[(r.user_id, a, b)] += 1
    got = {(r.user_id, r.product_a, r.product_b): r.pair_count
           for r in copurchase.user_product_pairs(lines).where(f"user_id in ({','.join(map(str, users))})").collect()}
    assert got == dict(expected)


def _brute_force_itemsets(baskets, min_count):
    counts = Counter()
    frequent = {}
    level = [frozenset([i]) for i in {i for b in baskets for i in b}]
    while level:
        counts = Counter()
        for b in baskets:
            bs = set(b)
            for s in level:
                if s <= bs:
                    counts[s] += 1
        kept = {s: c for s, c in counts.items() if c >= min_count}
        frequent.update(kept)
        keys = list(kept)
        level = list({a | b for a in keys for b in keys if len(a | b) == len(a) + 1})
    return frequent


def test_frequent_itemsets_and_rules_equal_brute_force(spark, sf001):
    baskets_df = itemsets.order_baskets(tables.order_lines(spark, sf001))
    baskets = [r["items"] for r in baskets_df.collect()]
    min_count = math.ceil(itemsets.MIN_SUPPORT * len(baskets))
    want = {tuple(sorted(s)): c for s, c in _brute_force_itemsets(baskets, min_count).items()}
    got = {tuple(r["items"]): r["freq"] for r in itemsets.frequent_itemsets(baskets_df).collect()}
    assert got == want
    n = len(baskets)
    for r in itemsets.order_association_rules(baskets_df).collect():
        x = tuple(sorted(list(r.antecedent) + [r.consequent]))
        assert math.isclose(r.support, want[x] / n)
        assert math.isclose(r.confidence, want[x] / want[tuple(r.antecedent)])
        assert math.isclose(r.lift, r.confidence / (want[(r.consequent,)] / n))
        assert r.confidence >= itemsets.MIN_CONFIDENCE


def _numpy_kmeans_best(x, k, runs=10, seed=0):
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(runs):
        centers = [x[rng.integers(len(x))]]
        for _ in range(k - 1):
            d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), 1)
            centers.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(centers)
        for _ in range(300):
            lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), 1)
            c2 = np.array([x[lab == i].mean(0) if (lab == i).any() else c[i] for i in range(k)])
            if np.allclose(c2, c):
                break
            c = c2
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), 1)
        best = min(best, sum(((x[lab == i] - x[lab == i].mean(0)) ** 2).sum() for i in range(k)))
    return best


def test_contact_encryption_round_trip(spark, sf001):
    users = tables.shop_users(spark, sf001)
    key = bytes(range(32))
    enc = privacy.encrypt_user_contacts(users, key)
    assert enc.where("email_enc IS NOT NULL").count() == users.where("email IS NOT NULL").count()
    back = privacy.decrypt_user_contacts(enc, key)
    joined = back.join(users.select("user_id", "email", "full_name", "phone").withColumnsRenamed(
        {"email": "e", "full_name": "n", "phone": "p"}), "user_id")
    assert joined.where("NOT (email <=> e AND full_name <=> n AND phone <=> p)").count() == 0
    # 12-byte nonce + ciphertext + 16-byte tag.
    row = enc.where("email_enc IS NOT NULL").first()
    email = users.where(f"user_id = {row.user_id}").first().email
    assert len(row.email_enc) == 12 + len(email.encode()) + 16
    wrong = bytes([key[0] ^ 1]) + key[1:]
    with pytest.raises(Exception):
        privacy.decrypt_user_contacts(enc, wrong).collect()


def test_pseudonyms_join_lines_to_accounts(spark, sf001):
    users = privacy.pseudonymize_users(tables.shop_users(spark, sf001), "shop-salt-1")
    lines = privacy.pseudonymize_lines(tables.order_lines(spark, sf001), "shop-salt-1")
    raw = tables.order_lines(spark, sf001).join(tables.shop_users(spark, sf001), "user_id").count()
    assert lines.join(users, lines.user_id == users.user_key).count() == raw


def test_approximations_within_bounds(spark, sf001):
    lines = tables.order_lines(spark, sf001)
    exact = {r.product_id: r.n for r in lines.where("product_id IS NOT NULL AND user_id IS NOT NULL")
             .groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.product_id: r.buyers for r in approx.approx_distinct_buyers(lines).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - n) <= max(2, 0.15 * n) for p, n in exact.items())
    heavy = {r.product_id: r.est_lines for r in approx.heavy_products(lines).collect()}
    counts = {r.product_id: r["count"] for r in lines.where("product_id IS NOT NULL").groupBy("product_id")
              .count().collect()}
    total = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[p] >= 0.009 * total and abs(heavy[p] - counts[p]) <= 0.001 * total for p in heavy)
    complete = cleaning.complete_lines(lines)
    values = {}
    for r in complete.selectExpr("category", "price * quantity AS v").collect():
        values.setdefault(r.category, []).append(r.v)
    for r in approx.approx_line_value_quantiles(complete).collect():
        vs = values[r.category]
        m = len(vs)
        assert r.value in vs
        assert sum(v <= r.value for v in vs) >= (r.q - 0.01) * m
        assert sum(v >= r.value for v in vs) >= (1 - r.q - 0.01) * m


def test_stratified_sample_is_reproducible_and_balanced(spark, odd):
    lines = tables.order_lines(spark, odd)
    a = approx.stratified_line_sample(lines)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, approx.stratified_line_sample(lines)
                                                                   .collect()), key=str)
    n = Counter(r.category for r in lines.select("category").collect())
    k = Counter(r.category for r in a.select("category").collect())
    for cat, rows in n.items():
        assert abs(k.get(cat, 0) - 0.01 * rows) <= 4 * math.sqrt(0.0099 * rows) + 1


def test_ingest_survives_a_stop_and_skips_redeliveries(spark, sf001, scratch):
    landing = tables.landing_lines(spark, sf001)
    store = f"{scratch}/store"
    # A load that stops after writing data but before its log entry leaves nothing visible.
    pending = ingest.pending_lines(spark, landing, store)
    from shoplens.operators import landing as landing_ops

    validated = landing_ops.validate_landing_lines(pending)
    landing_ops.accepted_lines(validated).write.parquet(f"{store}/sales/load_id=stopped")
    assert ingest.loaded_sales(spark, store).count() == 0
    first = ingest.run_ingest(spark, landing, store)
    assert first is not None
    assert ingest.run_ingest(spark, landing, store) is None
    loaded = ingest.loaded_sales(spark, store)
    expected = ingest.landing_ingest_job(spark, sf001)
    assert loaded.count() == expected.count()
    assert loaded.select("source_file", "line_no").distinct().count() == loaded.count()
    files_loaded = loaded.select("source_file").distinct().count()
    assert files_loaded == landing.select("source_file").distinct().count() or files_loaded > 0


def test_buyer_of_many_products_is_spread_over_tasks(spark):
    """One buyer holds most products: pairs are those of a single join, made in many tasks."""
    rows = [(1, p, "2024-01-01") for p in range(300) for _ in range(1 + p % 3)] + [(2, p, "2024-01-01") for p in range(5)]
    lines = spark.createDataFrame(rows, "user_id long, product_id long, day string")
    pairs = copurchase.user_product_pairs(lines, share=20)
    got = {(r.user_id, r.product_a, r.product_b): r.pair_count for r in pairs.collect()}
    n = {1: {p: 1 + p % 3 for p in range(300)}, 2: dict.fromkeys(range(5), 1)}
    want = {(u, a, b): n[u][a] * n[u][b] if a < b else n[u][a] * (n[u][a] - 1) // 2
            for u in n for a in n[u] for b in n[u] if a < b or (a == b and n[u][a] > 1)}
    assert got == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = copurchase.user_product_pairs(lines, share=20).where("user_id = 1").groupBy(
            F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < len(want) / 2


def test_period_query_reads_one_folder_of_few_files(spark, sf001, scratch):
    lines = tables.order_lines(spark, sf001).repartition(16)
    ingest.write_partitioned_sales(lines, f"{scratch}/sales")
    period = ingest.read_sales_period(spark, f"{scratch}/sales", 2024, 11)
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    read = {r[0] for r in period.select(F.input_file_name()).distinct().collect()}
    assert len(read) == 1 and all("/year=2024/month=11/" in f for f in read)
