"""Accounts of one person, against a union-find over the contacts."""

import re
from collections import Counter

import pytest

from shoplens.plans import jobs
from shoplens.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_persons_equal_union_find(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    parent, owner = {}, {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in tables.shop_users(spark, tables_dir).select("user_id", "email", "phone").collect():
        parent.setdefault(r.user_id, r.user_id)
        for contact in ((r.email or "").strip().casefold(), re.sub("[^0-9]", "", r.phone or "")):
            if contact:
                a, b = root(r.user_id), root(owner.setdefault(contact, r.user_id))
                parent[max(a, b)] = min(a, b)
    persons = {user: root(user) for user in parent}
    sizes = Counter(persons.values())
    assert max(sizes.values()) > 1
    paths = jobs.run_merge_accounts(spark, tables_dir, scratch)
    got = {tuple(r) for r in spark.read.parquet(paths["accounts"]).collect()}
    assert got == {(user, person, sizes[person]) for user, person in persons.items()}

    before = tables.order_lines(spark, tables_dir)
    rest = [c for c in before.columns if c != "user_id"]
    want = Counter((persons.get(r.user_id, r.user_id), *[str(r[c]) for c in rest]) for r in before.collect())
    after = spark.read.parquet(paths["order_lines"])
    assert after.columns == before.columns
    assert Counter((r.user_id, *[str(r[c]) for c in rest]) for r in after.collect()) == want
