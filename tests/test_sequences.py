"""Reported patterns are those that a search through every buyer's purchases finds."""

import datetime as dt
import json
import math
import os
import random
import subprocess
import sys
from collections import Counter

from shoplens.operators import cleaning
from shoplens.operators.sequences import purchase_sequences
from shoplens.sources import tables


def follows(times, items):
    """Whether a buyer, given as {product: sorted times}, bought the items one after another."""
    end = None
    for item in items:
        later = [t for t in times.get(item, ()) if end is None or t > end]
        if not later:
            return False
        end = later[0]
    return True


def brute(rows, least_users, one_in):
    buyers = {}
    for user, product, time in rows:
        if None not in (user, product, time):
            buyers.setdefault(user, {}).setdefault(product, set()).add(time)
    buyers = [{p: sorted(t) for p, t in b.items()} for b in buyers.values()]
    least = max(least_users, math.ceil(len(buyers) / one_in))
    known = {}
    for b in buyers:
        for p in b:
            known[p,] = known.get((p,), 0) + 1
    known, found = {i: n for i, n in known.items() if n >= least}, set()
    products = [i[0] for i in known]
    while known:
        longer = {}
        for items, before in known.items():
            fans = [b for b in buyers if follows(b, items)]
            for p in products:
                if p not in items:
                    users = sum(follows(b, (*items, p)) for b in fans)
                    if users >= least:
                        longer[*items, p] = users
                        found.add(((*items, p), users, users / len(buyers), users / before))
        known = longer
    return found


def as_set(df):
    rows = df.collect()
    found = {(tuple(r["items"]), r.users, r.support, r.confidence) for r in rows}
    assert len(found) == len(rows)
    return found


def test_patterns_of_any_length(spark):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    rows = [(rng.randrange(60), min(rng.randrange(12), rng.randrange(12)), start + dt.timedelta(days=rng.randrange(40))) for _ in range(900)]
    rows += rows[:200] + [(None, 1, start), (1, None, start), (1, 2, None)]
    lines = spark.createDataFrame(rows, "user_id long, product_id long, timestamp timestamp_ntz")
    for least, one_in in ((14, 500), (5, 4)):
        want = brute(rows, least, one_in)
        assert as_set(purchase_sequences(lines, least, one_in)) == want and max(len(w[0]) for w in want) >= 3
    assert purchase_sequences(lines.limit(0)).collect() == []


def test_patterns_of_the_shop(spark, sf001):
    lines = cleaning.complete_lines(tables.order_lines(spark, sf001))
    rows = [tuple(r) for r in lines.select("user_id", "product_id", "timestamp").collect()]
    assert as_set(purchase_sequences(lines, 40)) == brute(rows, 40, 500)


FEW_OF_MANY = """
import datetime, random, sys
from pyspark.sql import SparkSession
from shoplens.operators.sequences import purchase_sequences

scratch = sys.argv[1]
spark = SparkSession.builder.master("local[2]").config(map={
    "spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{scratch}",
    "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false", "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1"}).getOrCreate()
rng, start = random.Random(1), datetime.datetime(2024, 1, 1)
rows = [(u, p, start + datetime.timedelta(days=d)) for u in range(3000) for d, p in enumerate(rng.sample(range(40), 3))]
lines = spark.createDataFrame(rows, "user_id long, product_id long, timestamp timestamp_ntz")
assert purchase_sequences(lines, 1, 10**9).where("size(items) = 3").count() > 500
spark.stop()
"""


def test_buyers_meet_only_their_own_products(scratch):
    """Three products of 40 per buyer: lists are not tried with the dozens that others bought next."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", FEW_OF_MANY, scratch], cwd=root, env=os.environ | {"PYTHONPATH": root}, check=True)
    log, = os.listdir(scratch)
    with open(os.path.join(scratch, log)) as f:
        events = [json.loads(line) for line in f if '"SparkListenerTaskEnd"' in line]
    moved = Counter()
    for e in events:
        moved[e["Stage ID"]] += e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
    # 9,000 lists of two in buyers' hands, each with some 37 products that may follow.
    assert 1_000 < max(moved.values()) < 100_000
