"""Corpus operators against brute-force versions, on small rows with odd ones among them.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import contamination, embeddings, language, licences, lines, near_duplicates, packing, pages, quality, secrets
from tidemark.llm.graph import connected_components

# The extra columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, score string, passages string, component_id long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", 7) for i, text in rows], SCHEMA)


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 3000)
    near = long.split()
    near[700:720] = prose(2, 20).split()
    short = prose(3, 40)
    return [
        (1, long), (2, " ".join(near)), (3, short), (4, short.upper()), (4, short.upper()), (5, None), (6, ""), (7, " \t\n "),
        (8, "one two"), (9, "ONE  two"), (10, "one two three"), (11, short + " tail"), (None, short), (12, prose(4, 200)), (13, "é ü ñ"),
    ]


def test_near_duplicates_match_pairwise_comparison(spark):
    rows = odd_texts()
    for i in range(20):
        base = prose(50 + i // 5, 60).split()
        base[i % 5 * 9 : i % 5 * 9 + i % 5] = prose(i, i % 5).split()
        rows.append((100 + i, " ".join(base)))
    rows += [(200, prose(70, 8)), (201, prose(70, 8) + " after"), (202, prose(71, 8)), (203, "before " + prose(71, 8)), (204, prose(72, 7)), (205, prose(72, 7) + " after")]
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    expected = sorted((str(r[0]), len(s), lowest[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == expected


def test_the_last_inverted_list_of_a_batch_uses_its_own_bitmaps():
    other, same = (np.random.default_rng(i).integers(0, 1 << 62, near_duplicates.BITMAP_WORDS).tobytes() for i in (1, 2))
    ids = [1, 2, 3, 4]
    rows = {"key": [1, 1, 2, 2], "n_shingles": [50] * 4, "member": ids, "text_key": ids, "component": ids}
    batch = pa.record_batch(rows | {"bitmap": pa.array([other, same, same, same], pa.binary())})
    for every in (False, True):
        found = [row for part in near_duplicates._closest(iter([batch]), every) for row in part.to_pylist()]
        assert {(min(r["member_a"], r["member_b"]), max(r["member_a"], r["member_b"])) for r in found} == {(3, 4)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}


def test_benchmark_passages_match_every_window(spark):
    items = [(1, prose(10, 30)), (2, "short item"), (3, None), (4, "..."), (2, prose(11, 12)), (5, prose(10, 30))]
    rows = [(1, "x " + prose(10, 30).upper() + " y"), (2, "a short, item!"), (3, " ".join(prose(10, 30).split()[:9])), (4, None), (5, "")]
    rows += [(6, prose(12, 900) + " " + " ".join(prose(11, 12).split()[1:11])), (6, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in contamination.find_benchmark_passages(table(spark, rows), benchmark).collect()}
    spans = {k: [tuple(p) for p in r.passages] for k, r in found.items()}
    assert spans == {(1, 32): [(1, 30)], (2, 3): [(1, 2)], (3, 9): [], (4, 0): [], (5, 0): [], (6, 910): [(900, 909)], (6, 0): []}
    assert found[1, 32].item_ids == ["1", "5"] and found[6, 910].item_ids == ["2"]


def test_a_benchmark_in_several_blocks_gives_the_same_result(spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, prose(20 + i, 15)) for i in range(4)], "item_id long, text string")
    docs = table(spark, [(1, " ".join(prose(20 + i, 15) for i in range(4))), (2, prose(99, 50))])
    whole = contamination.find_benchmark_passages(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 50)
    found = contamination.find_benchmark_passages(docs, benchmark)
    assert found.collect() == whole
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert whole[0].item_ids == ["0", "1", "2", "3"]


def test_secrets_have_code_point_spans(spark):
    rows = [
        (1, 'é😀 token = "abcdefgh12" password: short'), (2, None), (3, ""), (4, "AKIA" + "B" * 12 + " AKIA12"),
        (5, "TOKEN=token:abcdefghijk"), (6, "0123456789abcdef" * 2 + "g"), (7, "xoxb-123456789012"),
    ]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(table(spark, rows)).collect()}
    assert found == {1: [("assign", 3, 22)], 2: [], 3: [], 4: [("access", 0, 16)], 5: [], 6: [("hex", 0, 32)], 7: [("chat", 0, 17)]}


def test_trigram_queries():
    assert secrets.trigram_query("ab(cd|ef)g?hij") == [{"abc", "bcd", "hij"}, {"abe", "bef", "hij"}]
    assert secrets.trigram_query("[0-9a-f]{32,}") == []


def test_repeated_lines_keep_their_first_occurrence(spark):
    shared, long = "first line\nsecond line\nthird line\nfourth line", prose(30, 60)
    rows = [(2, "own start\n" + shared + "\nown end"), (1, shared), (3, None), (4, ""), (5, "alone\n" + long), (6, long + "\n\nend"), (7, shared), (7, shared)]
    found = [(r.doc_id, r.text, r.removed_lines) for r in lines.remove_repeated_lines(table(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(
        [(2, "own start\nown end", 4), (1, shared, 0), (3, None, 0), (4, "", 0), (5, "alone\n" + long, 0), (6, "\nend", 1), (7, "", 4), (7, "", 4)], key=str
    )


def test_a_long_passage_on_two_lines_is_removed(spark):
    passage = prose(31, 28) + "\n" + prose(32, 39)
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\n{passage}\nfour"), (3, "five\na short\npassage\nsix"), (4, "seven\na short\npassage\neight")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("three\nfour", 2), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = odd_texts() + [(20, "a <|endoftext|> b"), (21, prose(40, 2500))]
    ids = {(i, text): Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1] for i, text in rows}
    sequences, pieces = defaultdict(list), []
    for r in packing.pack_documents(table(spark, rows), path).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces.append((str(r.doc_id), r.start, r.length, r.ids_crc32, r.doc_tokens))
    for parts in sequences.values():
        ends = [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    expected = []
    for row in rows:
        whole = ids[row]
        for start in range(0, len(whole), 2048):
            part = whole[start : start + 2048]
            expected.append((str(row[0]), start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(whole)))
    assert sorted(pieces) == sorted(expected)


def test_histogram_packing_wastes_little():
    histogram = {n: 1 + n % 7 for n in range(1, 2049)}
    packs = packing.pack_histogram(dict(histogram), 2048)
    placed = defaultdict(int)
    for count, pattern in packs:
        assert sum(pattern) <= 2048
        for n in pattern:
            placed[n] += count
    assert placed == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.98 * 2048 * sum(c for c, _ in packs)


def test_licences_are_found_where_they_stand(spark):
    notice = dict(licences.TEMPLATES[2:3])["MIT"]
    altered = notice.replace("without restriction", "with no limits")
    rows = [(1, "é before. Released under the MIT License. after"), (2, f"{prose(1, 50)} {altered} {prose(2, 50)}"), (3, None), (4, "the MIT License"), (5, "")]
    found = {r.doc_id: r.licenses for r in licences.find_licences(table(spark, rows)).collect()}
    assert [(m.license, rows[0][1][m.start : m.end], m.containment) for m in found[1]] == [("MIT", "Released under the MIT License", 1.0)]
    assert [m.license for m in found[2]] == ["MIT"] and 0.8 <= found[2][0].containment < 1
    assert found[3] == found[4] == found[5] == []


def test_related_licences_are_told_apart(spark):
    # Each notice is wrapped in made-up words.
    notices = [(name, notice) for name, notice in licences.TEMPLATES if len(notice) > 40]
    notices += [("BSD-3-Clause", notice.replace("the copyright holder", "Example Ltd.")) for name, notice in notices if name == "BSD-3-Clause"]
    rows = [(i, f"{prose(i, 40)} {notice} {prose(i + 500, 40)}") for i, (_, notice) in enumerate(notices)]
    found = {r.doc_id: [m.license for m in r.licenses] for r in licences.find_licences(table(spark, rows)).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(notices)}
    assert {"LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "GPL-2.0", "ISC", "Unlicense"} <= {name for name, _ in notices}


def test_language_and_quality_on_held_out_texts(spark):
    letters = {"aa": "abcde ", "bb": "vwxyz "}
    text = lambda kind, seed: "".join(random.Random(seed).choices(letters[kind], k=200))
    learnt = spark.createDataFrame([(i, text(k, i), k) for i in range(20) for k in letters] + [(99, None, "aa"), (98, "q", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(learnt)
    tested = table(spark, [(1, text("aa", 500)), (2, text("bb", 501)), (3, None), (4, "12 !"), (5, "")])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(tested, profiles).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"] and found[1][1] > 0.5 and found[3][1] == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, quality int")
    noisy = lambda i: prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! ")
    model = quality.fit_quality(table(spark, [(i, noisy(i)) for i in range(60)]), labels)
    scored = quality.score_quality(table(spark, [(i, noisy(i)) for i in range(100, 120)] + [(1, None), (2, "")]), model).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(100, 120)) and scores[1] == scores[2]


def test_embedding_links_match_pairwise_comparison(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + draw.normal(size=16) * 0.05 * (i >= 30)).tolist(), i % 3) for i in range(120)]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.arange(120)[:, None] % 3 == np.arange(120) % 3)
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 1), (205, [], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    answer = embeddings.similar_embeddings(vectors)
    found = {r.vec_id: r for r in answer.collect()}
    assert sum(found[i].n_links for i in range(120)) >= 0.95 * (near.sum() - 120) > 0
    assert all(found[i].n_links <= near[i].sum() - 1 for i in range(120))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(200, 206))
    assert embeddings.link_recall(vectors, answer) >= 0.9


def test_links_between_groups_of_exact_copies(spark):
    turn = lambda cosine: [cosine, (1 - cosine**2) ** 0.5, 0.0, 0.0]
    rows = [(i, turn(1.0 if i < 9 else 0.985), 1) for i in range(18)] + [(20, turn(0.9), 1)]
    found = embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r) for r in found) == [(i, 17, 0, i == 0) for i in range(18)] + [(20, 0, 20, True)]


def test_many_exact_copies_are_one_group(spark):
    rows = [(i, [0.6, 0.8], 1) for i in range(1000)]
    found = embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r) for r in found) == [(i, 999, 0, i == 0) for i in range(1000)]


PAGE = """<html><body><header><h1>Site</h1></header><div class="cookie-notice"><p>We use cookies.</p></div>
<div class="post-content"><h1>Title</h1><p>A first paragraph with &lt;tags&gt;<br>and   more &eacute;.<p>Short.</div>
<div id="comments"><p>A reader liked this article very much.</p></div><form><label>Mail</label></form><footer>c 2020</footer>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [(PAGE, "Title\nA first paragraph with <tags> and more é.\nShort."), (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""), ("Just text.", "Just text.")],
)
def test_main_text(page, text):
    assert pages.main_text(page) == text


@pytest.mark.parametrize("opening", ['<article class="post comments-open">', '<div class="post comments-open">', '<body class="has-sidebar">', "<form>"])
def test_one_word_does_not_decide_a_whole_page(opening):
    article = [prose(i, 30 + i) + "." for i in range(80, 84)]
    comments = "".join(f"<p>{prose(i, 25)}.</p>" for i in range(90, 93))
    page = f'<ul class="menu"><li><a href="/">Home</a><li><a href="/b">More</a></ul>{opening}{"".join(f"<p>{p}</p>" for p in article)}<div id="comments">{comments}</div>'
    assert pages.main_text(page) == "\n".join(article)


@pytest.mark.parametrize("box", ["comments", "sidebar", "advert", "cookie-notice", "newsletter"])
@pytest.mark.parametrize("paragraphs", [1, 3, 40])
@pytest.mark.parametrize("place", [0, 2, 4])
def test_boxes_go_whatever_their_length(box, paragraphs, place):
    article = [f"<p>{prose(i, 30)}.</p>" for i in range(4)]
    inside = "".join(f"<p>{prose(i, 40)}.</p>" for i in range(50, 50 + paragraphs))
    page = "".join([*article[:place], f'<div class="{box}"><div class="text">{inside}</div></div>', *article[place:]])
    assert pages.main_text(f"<body><h1>Title</h1>{page}") == "\n".join(["Title", *[p[3:-4] for p in article]])


def test_misnamed_frames_and_cut_off_tags():
    article = "\n".join(prose(i, 30) + "." for i in range(3))
    body = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    assert pages.main_text(f'<div class="widget-area"><nav><a href="/">Home</a></nav>{body}</div>') == article
    assert pages.main_text(f'{body}<div id="comments"><article class="comment"><p>{prose(9, 40)}.</p></article></div>') == article
    assert pages.main_text(f"{body}< 5 apples remain") == f"{article}\n< 5 apples remain"
    assert pages.main_text(f'{body}<p class="cut') == article


def test_empty_tables(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert contamination.find_benchmark_passages(table(spark, [(1, "a")]), benchmark).first().passages == []
    assert packing.pack_documents(docs, path).count() == lines.remove_repeated_lines(docs).count() == 0
    assert embeddings.similar_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_texts_of_two_million_blanks_are_packed(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no tokenizer")
    definition = open(path, encoding="utf-8").read()
    text = "a" + " " * 2_000_000 + "b"
    assert packing.token_ids(text, definition).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_two_hundred_languages(spark):
    pick = random.Random(9)
    rows, alphabet = [], "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöùúûü"
    for i in range(200):
        letters = random.Random(i).sample(alphabet, 9)
        rows += [(i * 3 + j, " ".join("".join(pick.choices(letters, k=5)) for _ in range(300)), f"l{i}") for j in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_language(table, language.learn_profiles(table), columns=("doc_id", "lang")).collect()
    assert len(found) == 600 and sum(r.lang == r.lang_pred for r in found) > 590


def test_a_notice_is_found_whatever_the_row_before_holds(spark):
    notice = dict(licences.TEMPLATES)["MIT"] if "MIT" in dict(licences.TEMPLATES) else licences.TEMPLATES[0][1]
    start = " ".join(notice.split()[:6])
    rows = [(1, "x y z " + start), (2, notice + " and more"), (3, start), (4, notice)]
    found = licences.find_licences(table(spark, rows).coalesce(1)).collect()
    assert {r.doc_id: len(r.licenses) for r in found} == {1: 0, 2: 1, 3: 0, 4: 1}


def test_the_first_of_overlapping_repeats_stays_whole(spark):
    text = "\n".join("abababa") + "\nend"
    found = lines.remove_repeated_lines(table(spark, [(1, text)])).first()
    assert found.text == "a\nb\na\nb\nend"


def test_sets_look_for_partners_in_a_few_of_their_lists(spark):
    """Set 1 is in 50 lists and set 2 in 3; the partners found must not grow with the number of lists."""
    lists = spark.createDataFrame([(k, 1, 9) for k in range(50)] + [(k, 2, 9) for k in range(3)], "key long, member long, n_shingles long")
    marked = near_duplicates.asked_lists(lists).collect()
    asked = {(member, column): {r.key for r in marked if r.member == member and r[column]} for member in (1, 2) for column in ("asks_0", "asks_1")}
    assert len(marked) == 53 and asked[2, "asks_0"] == asked[2, "asks_1"] == {0, 1, 2}
    assert len(asked[1, "asks_0"]) == len(asked[1, "asks_1"]) == near_duplicates.LISTS_ASKED
    assert not asked[1, "asks_0"] & asked[1, "asks_1"]


def test_lists_of_merged_groups_are_not_searched_again(spark):
    """Keys 1 and 2 hold the same sets, and key 3 one group only; all pairs are compared in one list."""
    keys = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2, 4]}
    lists = spark.createDataFrame([(k, m, 9 if m == 3 else 7) for k, members in keys.items() for m in members], "key long, member long, component long")
    distinct = {r.key for r in near_duplicates.distinct_lists(lists).collect()}
    assert distinct == {1, 3} and {r.key for r in near_duplicates.mixed_lists(lists).collect()} == {1, 2}


def test_near_copies_of_one_text_are_joined_set_by_set(spark):
    """No join brings a row for each entry of the inverted lists of a large group."""
    sets = spark.createDataFrame([(m, 7, np.arange(500, dtype=np.int64).tobytes()) for m in range(40)], "member long, component long, keys binary")
    entries = near_duplicates.inverted_lists(sets)
    assert entries.count() == 40 * 500
    marks = near_duplicates.key_table(near_duplicates.mixed_lists(entries))
    assert near_duplicates.inverted_lists(sets, marks).count() == 0


def test_lists_of_a_large_group_are_passed_on_in_blocks(spark):
    """Set 100 shares 50 lists with a group of 40 sets: neither rows nor comparisons may grow with both numbers."""
    bitmap, keys = bytes(near_duplicates.BITMAP_WORDS * 8), np.arange(1, 51, dtype=np.int64)
    rows = [(m, 9, m, 8 if m == 100 else 7, bitmap, (keys if m == 100 else np.append(keys, [60, 61])).tobytes()) for m in [*range(40), 100]]
    sets = spark.createDataFrame(rows, "member long, n_shingles long, text_key long, component long, bitmap binary, keys binary").coalesce(1)
    blocks = near_duplicates.mixed_blocks(sets)
    assert blocks.count() == 1
    listed = [row for part in near_duplicates._listed(iter(blocks.toArrow().to_batches())) for row in part.to_pylist()]
    assert [r["member"] for r in listed] == [*range(40), 100] and {r["component"] for r in listed} == {7, 8}
    few = near_duplicates.inverted_lists(sets.select("member", "keys"), most=16).collect()
    assert len(few) == 41 * 16


def test_closest_partners_of_each_other_are_compared_once(spark):
    pairs = spark.createDataFrame([(5, 1, 6, 2), (6, 2, 5, 1), (7, 3, 5, 1)], "text_key_a long, component_a long, text_key_b long, component_b long")
    found = {(r.text_key_a, r.component_a, r.text_key_b, r.component_b) for r in near_duplicates.each_once(pairs).collect()}
    assert found == {(5, 1, 6, 2), (5, 1, 7, 3)} and near_duplicates.each_once(pairs).count() == 2


def test_languages_take_each_text_to_python_once(spark):
    docs = spark.createDataFrame([(1, "ein Satz und noch ein Wort", "de"), (2, "one more word and the rest", "en"), (3, None, None)], "doc_id long, text string, lang string")
    found = language.identify_language(docs, language.learn_profiles(docs), columns=("doc_id", "text"))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "MapInArrow" in plan and "identified_text" not in plan
    rows = {r.doc_id: (r.text, r.lang_pred) for r in found.collect()}
    assert rows == {1: ("ein Satz und noch ein Wort", "de"), 2: ("one more word and the rest", "en"), 3: (None, "und")}
