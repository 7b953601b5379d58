"""Personal data against the plain patterns.  All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm import personal
from tidemark.session import new_work_dir

PIECES = [
    "mail a.b@mail1.example.com,", "x@y", "a@b.c@d.ee", "@only.dots", "q@-.-", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "007.08.0.255",
    "4532015112830366", "4532 0151 1283 0366", "4532-0151-1283-0367", "+1 (269) 555-3296", "+12", "++49 30 123456", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "é", "plain words here", "12", "\n", "0" * 30, "a_b%c@d-e.f_g@h.i",
]


def plain_spans(text):
    """The patterns as they are usually written, one kind after another."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_patterns_match_their_plain_form():
    pick = random.Random(3)
    for _ in range(3000):
        text = pick.choice(["", " ", "."]).join(pick.choices(PIECES, k=pick.randint(0, 8)))
        assert personal.pattern_spans(text) == plain_spans(text), text


def test_very_long_runs_take_no_longer():
    for text in ("1" * 300_000 + "@", "a" * 300_000 + " @ 1", "+1" * 100_000, "1." * 100_000, "@" * 100_000, "5 " * 100_000):
        personal.pattern_spans(text)
        personal.sequences(text)


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    data = [
        lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
        lambda: f"{word()}.{digits(2)}@{word()}.example.com",
        lambda: ".".join(str(pick.randint(0, 255)) for _ in range(4)),
        lambda: f'token = "{digits(9)}abc{digits(9)}"',
        lambda: digits(pick.randint(1, 5)),
    ]
    rows = []
    for i in range(600):
        words = [word() for _ in range(30)]
        words[pick.randint(0, 29)] = data[i % 5]()
        rows.append((i, " ".join(words), "x"))
    return spark.createDataFrame([*rows, (1000, None, "x"), (1001, "", "x")], "doc_id long, text string, kind string")


def test_the_model_agrees_with_the_patterns_on_texts_held_out(spark, corpus):
    tagger = personal.fit_tagger(personal.labelled_sequences(corpus.where("doc_id % 3 != 0")))
    rows = corpus.where("doc_id % 3 = 0").collect()
    right = wrong = 0
    for row in rows:
        truth = {(a, b) for _, a, b in personal.pattern_spans(row.text or "")}
        for spans, labels in zip(personal.sequences(row.text or ""), personal.decode(tagger, [[row.text[a:b] for a, b in s] for s in personal.sequences(row.text or "")])):
            for (a, b), label in zip(spans, labels):
                same = (label > 0) == any(a < end and b > start for start, end in truth)
                right, wrong = right + same, wrong + (not same)
    assert right > 100 and wrong <= 0.01 * right

    new = spark.createDataFrame([(1, "call abcd (269) 555-3296, or else"), (2, "it costs 1234 in all"), (3, None), (3, "a@b.cc")], "doc_id long, text string")
    found = {(r.doc_id, len(r.pattern_spans)): [tuple(s) for s in r.tagged_spans] for r in personal.find_personal_data(new, tagger).collect()}
    assert found == {(1, 0): [("phone", 10, 24)], (2, 0): [], (3, 0): [], (3, 1): []}


def test_documents_answer_with_counts_and_places(spark, corpus):
    folder = new_work_dir(spark, "test-personal")
    extra = [(2000, "é 10.0.0.1 a@b.cc, +1 (269) 555-3296 x@y.zz", "x")]
    corpus.union(spark.createDataFrame(extra, corpus.schema)).write.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: r for r in personal.document_personal_data(spark, folder).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        spans = personal.pattern_spans(text)
        row = found[doc_id]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[0] == k for s in spans) for k in personal.KINDS)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert {p for p in joined.split(",") if p} <= set(row.spans.split(","))
    assert found[2000].spans == "email:11:17,email:37:43,ip:2:10,phone:19:36"


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    tagger = personal.fit_tagger(personal.labelled_sequences(empty))
    assert personal.find_personal_data(empty, tagger).collect() == []
    assert [len(x) for x in personal.decode(tagger, [["a", "1"], ["2"]])] == [2, 1]
