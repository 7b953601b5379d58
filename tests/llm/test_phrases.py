"""Phrase mining against a direct count.  All texts are made up."""

from __future__ import annotations

import glob
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tidemark.llm import phrases
from tidemark.session import new_work_dir


def expected(rows, min_count=10, top=2000):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for size in (1, 2, 3):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        scored = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    pick = random.Random(7)
    vocabulary = ["the", "of", "New", "york", "city", "é", "ñandú", "x-ray", "a", "A", "b"]
    rows = []
    for i in range(300):
        parts = [pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "!\x0b"]) for _ in range(pick.randint(0, 60))]
        rows.append(("".join(parts), pick.choice(["en", "en", "fr", None, "und"])))
    return rows + [(None, "en"), ("", "en"), (" \t ", None), ("a a a a a a a a a a a a a", "de"), ("ha " * 40000, "long")]


def test_phrases_match_a_direct_count(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(t, lang, 1, "y") for t, lang in rows], "text string, lang string, n long, phrase string")
    assert sorted(tuple(r) for r in phrases.mine_phrases(table).collect()) == expected(rows)
    few = phrases.mine_phrases(table, min_count=3, top=5).collect()
    assert sorted(tuple(r) for r in few) == expected(rows, 3, 5)


def test_blocks_of_any_size_give_the_same_counts(monkeypatch):
    import pyarrow as pa

    text, lang = zip(*[(t, lang or "und") for t, lang in made_up_rows()])
    batch = pa.record_batch({"lang": pa.array(lang), "text": pa.array(text, pa.string())})
    found = []
    for size in (1, 1000, 1 << 24):
        monkeypatch.setattr(phrases, "BLOCK_BYTES", size)
        counts = Counter()
        for part in phrases._count_phrases(phrases._occurrences(iter([batch])), 1):
            for row in part.to_pylist():
                counts[row["lang"], row["phrase"]] += row["n"]
        found.append(counts)
    assert found[0] == found[1] == found[2]


def test_scores_of_large_counts_are_exact(spark):
    rows = [(10**15 - 1, 10**15, 10**15 + 7), (3, 3, 3), (10, 10**15, 10), (2**40 + 1, 2**41 + 3, 2**42 + 5)]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    found = table.select("a", "l", "r", phrases.association_score("a", "l", "r")).collect()
    assert [r[3] for r in found] == [1000000 * a * a // (left * right) for a, left, right in rows]


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_few_blocks_are_held_at_once(spark, monkeypatch):
    """The files of the relation, caught before they are deleted, have groups of a few blocks each."""
    monkeypatch.setattr(phrases, "delete_stage", lambda spark, path: None)
    monkeypatch.setattr(phrases, "_occurrences", lambda batches, make=phrases._occurrences: (row for batch in batches for i in range(batch.num_rows) for row in make(iter([batch.slice(i, 1)]))))
    folder = new_work_dir(spark, "test-blocks")
    texts = spark.createDataFrame([("one two three", "en")] * 30, "text string, lang string").coalesce(1)
    phrases.frequent_phrases(texts, folder)
    for stage in ("words", "occurrences-1", "occurrences-2"):
        files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{folder.removeprefix('file:')}/{stage}/*.parquet")]
        assert sum(f.num_rows for f in files) == 30
        assert all(f.row_group(i).num_rows <= phrases.BLOCKS_AT_ONCE for f in files for i in range(f.num_row_groups))
