"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in full.  A linear-chain conditional random
field over the shapes of words then finds more, such as phone numbers without their
country code.  It is trained from a small table of labelled word sequences, and
Viterbi decoding runs over all sequences of a batch at once.

A sequence holds words with a digit or an at sign and the words around them; data of
these kinds has at least one such word, so no other part of a text matters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

KINDS = ("email", "ip", "card", "phone")
# O is no personal data; B begins a piece of it and I continues it.
LABELS = ("O", *[f"B-{k}" for k in KINDS], *[f"I-{k}" for k in KINDS])
# Words on either side of a word with a digit or an at sign.
CONTEXT = 2

# The labelled table of a corpus: at most so many sequences from about so many documents.
SAMPLE_DOCUMENTS = 40_000
SAMPLE_SEQUENCES = 3_000
SAMPLE_WORDS = 20
PASSES = 80

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPANS = "array<struct<kind: string, start: long, end: long>>"


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the data that fixed patterns find, by kind and start."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        first = at
        while first > last and text[first - 1] in LOCAL_PART:
            first -= 1
        match = DOMAIN.match(text, at) if first < at else None
        if match:
            last = match.end()
            found.append(("email", first, last))
        at = text.find("@", max(at + 1, last))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".") if part.lstrip("0")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def sequences(text: str) -> list[list[tuple[int, int]]]:
    """The spans of the words in each stretch that may hold personal data."""
    if not re.search("[0-9@]", text):
        return []
    words = [m.span() for m in re.finditer(r"\S+", text)]
    starts = np.array([a for a, _ in words])
    marks = np.array([m.start() for m in re.finditer("[0-9@]", text)])
    near = np.zeros(len(words) + 2 * CONTEXT, dtype=bool)
    for shift in range(2 * CONTEXT + 1):
        near[np.unique(np.searchsorted(starts, marks, side="right") - 1) + shift] = True
    near = near[CONTEXT : len(words) + CONTEXT]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], near, [False]))))
    return [words[a:b] for a, b in edges.reshape(-1, 2)]


@lru_cache(maxsize=1 << 16)
def _shapes(word: str) -> tuple[str, str, str]:
    """The shape of a word, the same with runs cut short, and how many digits it has.

    The number of digits of a possible card number also says whether its checksum fits.
    """
    word = word.rstrip(".,;:!?\"'")[:80]
    shape = re.sub("[0-9]", "d", re.sub(r"[^\W\d_]", "x", word))
    digits = re.sub("[^0-9]", "", word)
    checksum = " valid" if len(digits) >= 13 and _passes_luhn(digits) else ""
    return shape + checksum if "d" in shape or "@" in shape else "", re.sub(r"(.)\1+", r"\1", shape), f"{len(digits)}{checksum}"


def _features(words: Sequence[str]) -> list[list[str]]:
    shapes = [("", "<", ""), *[_shapes(w) for w in words], ("", ">", "")]
    return [
        ["always", f"shape {now[0]}", f"short {now[1]}", f"digits {now[2]} {now[1]}", f"before {before[1]}", f"after {after[1]}", f"pair {before[1]} {now[1]}", f"next {now[1]} {after[1]}"]
        for before, now, after in zip(shapes, shapes[1:], shapes[2:])
    ]


class Tagger(NamedTuple):
    """Weights of each feature for each label, and of each label after another."""

    features: dict[str, int]
    weights: np.ndarray
    follows: np.ndarray


def _padded(tagger: Tagger, texts: list[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word of each sequence; number 0 has no weight."""
    lengths = np.array([len(t) for t in texts])
    numbers = np.zeros((len(texts), lengths.max(), 8), dtype=np.int32)
    for row, words in enumerate(texts):
        numbers[row, : len(words)] = [[tagger.features.get(f, 0) for f in word] for word in _features(words)]
    return numbers, lengths


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tagger(labelled: DataFrame) -> Tagger:
    """Train the random field on a small table: ``words`` and ``labels``, one array each a row.

    The table is read by the driver, so its size must be bounded.  An empty one gives
    a model that finds nothing.
    """
    rows = [(r.words, [LABELS.index(x) for x in r.labels]) for r in labelled.select("words", "labels").collect() if r.words]
    names = sorted({f for words, _ in rows for word in _features(words) for f in word})
    tagger = Tagger({f: i for i, f in enumerate(names, 1)}, np.zeros((len(names) + 1, len(LABELS))), np.zeros((len(LABELS), len(LABELS))))
    if not rows:
        return tagger
    numbers, lengths = _padded(tagger, [words for words, _ in rows])
    n, longest = numbers.shape[:2]
    truth = np.zeros((n, longest), dtype=int)
    for row, (_, labels) in enumerate(rows):
        truth[row, : len(labels)] = labels
    inside = np.arange(longest) < lengths[:, None]
    right = np.eye(len(LABELS))[truth] * inside[..., None]
    right_pairs = np.einsum("nti,ntj->ij", right[:, :-1], right[:, 1:])
    parameters = [tagger.weights, tagger.follows]
    memory = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, PASSES + 1):
        # Forward and backward sums give the expected labels under the present weights.
        scores = tagger.weights[numbers].sum(axis=2)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + tagger.follows, 1)
        for t in range(longest - 2, -1, -1):
            later = _log_sum(tagger.follows + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(inside[:, t + 1, None], later, 0)
        total = _log_sum(ahead[np.arange(n), lengths - 1], 1)
        expected = np.exp(ahead + back - total[:, None, None]) * inside[..., None]
        pairs = ahead[:, :-1, :, None] + tagger.follows + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
        expected_pairs = (np.exp(np.where(inside[:, 1:, None, None], pairs, -np.inf))).sum(axis=(0, 1))
        slope = np.zeros_like(tagger.weights)
        np.add.at(slope, numbers[inside].reshape(-1), np.repeat((right - expected)[inside], numbers.shape[2], axis=0))
        slope[0] = 0
        for value, change, (mean, square) in zip(parameters, (slope, right_pairs - expected_pairs), memory):
            change = change / n - 1e-5 * value
            mean += 0.1 * (change - mean)
            square += 0.01 * (change**2 - square)
            value += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def decode(tagger: Tagger, texts: list[Sequence[str]]) -> list[np.ndarray]:
    """The likeliest labels of each sequence of words, by Viterbi decoding."""
    answers: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(texts)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    # Sequences of like lengths share a table of bounded size.
    while order:
        longest = max(1, len(texts[order[-1]]))
        chosen = order[-max(1, 50_000 // longest) :]
        del order[-len(chosen) :]
        numbers, lengths = _padded(tagger, [texts[i] for i in chosen])
        scores = tagger.weights[numbers].sum(axis=2)
        best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
        ends = np.where((lengths == 1)[:, None], best, 0)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + tagger.follows
            came[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
            ends = np.where((lengths == t + 1)[:, None], best, ends)
        labels, now = np.zeros(scores.shape[:2], dtype=int), ends.argmax(axis=1)
        for t in range(scores.shape[1] - 1, -1, -1):
            labels[:, t] = now
            now = np.where(t < lengths, came[np.arange(len(chosen)), t, now], now)
        for row, i in enumerate(chosen):
            answers[i] = labels[row, : lengths[row]]
    return answers


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label the sequences of texts by the fixed patterns."""
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            kinds = sorted((a, b, kind) for kind, a, b in pattern_spans(text or ""))
            for spans in sequences(text or ""):
                words = [text[a:b] for a, b in spans[:SAMPLE_WORDS]]
                labels = ["O"] * len(words)
                for start, end, kind in kinds:
                    covered = [i for i, (a, b) in enumerate(spans[:SAMPLE_WORDS]) if a < end and b > start]
                    for i in covered:
                        labels[i] = f"{'B' if i == covered[0] else 'I'}-{kind}"
                rows.append((words, labels))
                # Show each phone number without its country code as well.
                codes = [i for i, w in enumerate(words) if labels[i] == "B-phone" and labels[i + 1 : i + 2] == ["I-phone"] and re.fullmatch(r"\+[0-9]+", w)]
                if codes:
                    after = ["B-phone" if i - 1 in codes else x for i, x in enumerate(labels)]
                    rows.append(tuple([x for i, x in enumerate(part) if i not in codes] for part in (words, after)))
        strings = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], strings), pa.array([x for _, x in rows], strings)], names=["words", "labels"])


def labelled_sequences(documents: DataFrame, text: str = "text") -> DataFrame:
    """A small labelled table from a sample of the documents, for :func:`fit_tagger`.

    The bounds are ``SAMPLE_DOCUMENTS``, ``SAMPLE_SEQUENCES`` and ``SAMPLE_WORDS``.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    picked = documents.select(F.col(f"`{text}`").alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    rows = picked.mapInArrow(_labelled, "words array<string>, labels array<string>")
    return rows.orderBy(F.xxhash64("words"), "words").limit(SAMPLE_SEQUENCES)


def _find(batches: Iterator[pa.RecordBatch], tagger: Tagger) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        known = [pattern_spans(t) for t in texts]
        stretches = [(row, spans) for row, text in enumerate(texts) for spans in sequences(text)]
        more: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        labels = decode(tagger, [[texts[row][a:b] for a, b in spans] for row, spans in stretches])
        for (row, spans), found in zip(stretches, labels):
            for i in np.flatnonzero((found > 0) & (found <= len(KINDS))):
                last = i
                while last + 1 < len(found) and found[last + 1] == found[i] + len(KINDS):
                    last += 1
                start, end = spans[i][0], spans[last][1]
                content = texts[row][start:end].rstrip(".,;:!?\"'")
                if re.search("[0-9@]", content):
                    more[row].append((KINDS[found[i] - 1], start, start + len(content)))
        for row, spans in enumerate(more):
            taken = sorted((a, b) for _, a, b in known[row])
            starts = [a for a, _ in taken]
            reach = np.maximum.accumulate([b for _, b in taken]) if taken else []
            free = [s for s in spans if (at := int(np.searchsorted(starts, s[2]))) == 0 or reach[at - 1] <= s[1]]
            more[row] = sorted(free, key=lambda s: (KINDS.index(s[0]), *s[1:]))
        values = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], kind) for spans in (known, more)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *values], names=[*batch.schema.names[:-1], "pattern_spans", "tagged_spans"])


def find_personal_data(documents: DataFrame, tagger: Tagger, text: str = "text", columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Where each whole text holds personal data, as ``columns`` and two lists of spans.

    ``pattern_spans`` are those of the fixed patterns, ``tagged_spans`` what the model
    finds besides; both hold kind, start and end in characters, by kind and start.  A
    null or empty text has none.  Repeated rows are each answered, and other columns
    are ignored.
    """
    rows = documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`").alias("searched_text"))
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(lambda batches: _find(batches, tagger), f"{schema}, pattern_spans {SPANS}, tagged_spans {SPANS}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = table_scan(spark, tables_dir, "documents")
    found = find_personal_data(documents, fit_tagger(labelled_sequences(documents)))
    kinds = F.col("pattern_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    place = F.array(*[F.lit(k) for k in KINDS])
    every = F.concat("pattern_spans", "tagged_spans")
    keyed = F.transform(every, lambda s: F.struct(F.array_position(place, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select("doc_id", *counts, F.sha2(joined(F.col("pattern_spans")), 256).alias("base_sha256"), joined(F.array_sort(keyed)).alias("spans"))
