"""Passages are found exactly where they stand, with up to one edit in 20 characters."""

import random

from shoplens.llm.decontamination import copies_within, find_leaks, plain


def test_whole_small_corpora(spark, odd, sf001):
    for folder in (odd, sf001):
        docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        items = [(r.item_id, plain(r.text)) for r in benchmark.collect() if r.text]
        rows = find_leaks(docs, benchmark).collect()
        assert len(rows) == docs.count()
        for r in rows:
            text = plain(r.text or "")
            whole = {item for item, passage in items if len(passage) >= 12 and passage in text}
            assert whole <= {x.item_id for x in r.leaks}
            for x in r.leaks:
                assert x.edits or plain(r.text[x.start : x.end]) == dict(items)[x.item_id]


def edited(rng, text, n):
    text = list(text)
    for at in rng.sample(range(len(text)), n):
        text[at] = rng.choice(["", "x", text[at] + "y"])
    return "".join(text)


def test_edited_passages(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(30) for _ in range(20)]
    docs, want = [], {}
    for k in range(200):
        item = k % 20
        letters = len(plain(passages[item]))
        n = [0, 3, letters // 20, letters // 3][k // 20 % 4]
        docs.append((k, f"{prose(50)}. {edited(rng, passages[item].upper(), n)}!\n{prose(9)}", 7))
        want[k] = [item] if n <= letters // 20 else []
    docs += [(900, None, 0), (901, "", 0), (902, "é" * 40, 0), (903, passages[0] * 2, 0), (904, passages[0][:-30], 0)]
    want |= {900: [], 901: [], 902: [], 903: [0, 0], 904: []}
    benchmark = spark.createDataFrame([*enumerate(passages), (77, None), (78, "short"), (0, passages[0])], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"), benchmark).collect()}
    assert {k: [x.item_id for x in r.leaks] for k, r in found.items()} == want
    in_parts = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"), benchmark, bytes_at_once=1000).collect()
    assert {r.doc_id: sorted(r.leaks) for r in in_parts} == {k: sorted(r.leaks) for k, r in found.items()}
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks int"), benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_alignment():
    assert copies_within(b"passage", b"xxpassagexx", 1) == [(0, 2, 9)]
    assert [c[0] for c in copies_within(b"passage", b"xxpasagexx", 1)] == [1]
    assert copies_within(b"passage", b"xxxxxx", 2) == []
    assert [c[0] for c in copies_within(b"passage", b"pasage--passage--passagge", 1)] == [1, 0, 1]


def fewest_edits(passage, text):
    cost = [0] * (len(text) + 1)
    for row, letter in enumerate(passage, 1):
        new = [row]
        for k, other in enumerate(text):
            new.append(min(new[k] + 1, cost[k + 1] + 1, cost[k] + (letter != other)))
        cost = new
    return min(cost)


def test_equals_aligning_everything(spark):
    rng = random.Random(8)
    letters = lambda n, of: "".join(rng.choice(of) for _ in range(n))
    # Short, periodic and half periodic passages among others.
    passages = [letters(n, "abcdefgh") for n in (8, 11, 19, 20, 21, 22, 23, 24, 39, 40, 60)]
    passages += ["0" * 60, "ab" * 40, "0" * 50 + "1" * 50, letters(40, "xyz") + "0" * 40, letters(5, "klm") * 12]
    docs = []
    for passage in passages:
        for n in (0, 1, 2, 3, 4, 5, 6):
            docs += [letters(30, "ghij") + edited(rng, passage, n) + letters(9, "ghij") for _ in range(6)]
    docs += ["0" * 500, "01" * 200, "0" * 45 + "1" * 300, "abab" * 9]
    benchmark = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    rows = find_leaks(spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"), benchmark).collect()
    want = {(d, p) for d, text in enumerate(docs) for p, passage in enumerate(passages) if fewest_edits(passage, text) <= len(passage) // 20}
    assert {(r.doc_id, x.item_id) for r in rows for x in r.leaks} == want
    for r in rows:
        assert all(x.edits == fewest_edits(passages[x.item_id], r.text[x.start : x.end]) for x in r.leaks)


def test_long_repetitive_texts(spark):
    benchmark = spark.createDataFrame([(0, "0" * 300), (1, "0" * 150 + "1" * 150), (2, "ab" * 150)], "item_id long, text string")
    docs = spark.createDataFrame([(0, "0" * 3_000_000), (1, "ab" * 500_000 + "c")], "doc_id long, text string")
    found = {r.doc_id: r.leaks for r in find_leaks(docs, benchmark).collect()}
    assert {k: (len(v), {x.item_id for x in v}) for k, v in found.items()} == {0: (10_000, {0}), 1: (3_333, {2})}
