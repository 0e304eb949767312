"""Base spans equal a plain reading of their patterns; labelers agree on the candidates. All personal data here is made up."""

import hashlib
import re
import time

from shoplens.llm.corpus import documents
from shoplens.llm.personal_data import corpus_personal_data, estimated_labels, find_personal_data

# Made-up addresses and numbers for the test.
TEXTS = [
    None, "", "a@b.c_d@e.f a@b a..b@c-d.e. é@x.yz \U0001f600 me@mail.example.org", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111110 12  34", "+1 (743) 555-3824 +49 30 1234567 +1 +12345678901234567 ++1 234 567 89 )",
    "4111111111111111 4111111111111111", "\x01a@b.cd\x01 x@y.zz", "phone (413) 555-2671 or order 413-555-2671", "write to jo.doe [at] example [dot] com",
    "ssn 123-45-6789", "x" * 50_000 + "@" + "a." * 20_000 + "b", "1" * 60_000, "1." * 30_000,
]


def plain_base(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]


def test_base_spans(spark, odd, tmp_path):
    short = [t for t in TEXTS if len(t or "") < 50_000]
    spark.createDataFrame(list(enumerate(short)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for folder in (odd, str(tmp_path)):
        texts = {r.doc_id: r.text or "" for r in documents(spark, folder).collect()}
        rows = corpus_personal_data(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            want = plain_base(texts[r.doc_id])
            assert r.spans.split(",")[: len(want)] == (want or r.spans.split(",")[:0]), (texts[r.doc_id][:100], want)
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)


def test_added_spans_and_long_runs(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, base int")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    added = {k: [TEXTS[k][s.start : s.end] for s in r.added] for k, r in rows.items() if r.added}
    assert added[8][0] == "(413) 555-2671" and added[9] == ["jo.doe [at] example [dot] com"] and added[10] == ["123-45-6789"]
    assert [s.kind for s in rows[11].base] == ["email"] and rows[12].base == []
    assert find_personal_data(docs.limit(0)).collect() == []


def test_context_outvotes_shape(spark):
    # Made-up numbers for the test.
    texts = [f"order 413-555-{k:04} shipped" for k in range(1000, 3000)] + [f"phone 413-555-{k:04}" for k in range(3000, 3020)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(added) > 0").collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000, 2020))


def test_many_addresses_in_one_text(spark):
    text = "me@mail.example.org " * 40_000
    start = time.time()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in row.base] == [(20 * k, 20 * k + 19) for k in range(40_000)] and time.time() - start < 60


def test_reliable_labelers_outvote_others():
    likely = estimated_labels({(1, 1, 1): 500, (-1, -1, -1): 500, (1, 1, -1): 40, (-1, -1, 1): 40})
    assert likely[1, 1, 1] > likely[1, 1, -1] > 0.5 > likely[-1, -1, 1] > likely[-1, -1, -1]
