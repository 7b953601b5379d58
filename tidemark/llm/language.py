"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent sequences of one to three letters,
most frequent first.  A document gets the language whose profile has the lowest
out-of-place distance: the sum, over the document's own most frequent n-grams,
of how far each one's rank lies from its rank in the profile.  Profiles are
learnt from rows whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import text as tx
from tidemark.sources.tables import table_scan

UNKNOWN = "und"
# N-grams in a profile, and ranked in a document.
PROFILE_SIZE = 300
# About how many documents of a language its profile is learnt from.
SAMPLE_ROWS = 1000
TABLE_SLOTS = 1 << 20
# Bytes of text whose n-grams are held at once; each takes about a hundred bytes of memory.
TEXT_AT_ONCE = 1 << 18


class Profiles(NamedTuple):
    """Learnt languages; ``ranks[l, g]`` is the rank of n-gram ``grams[g]`` in language ``l``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, 0 for anything but letters."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x30000):
        letter = chr(point)
        if letter.isalpha():
            low = letter.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def _letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and letter of each character, with one 0 before, between and after words."""
    texts = [t or "" for t in column.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    letters = np.insert(_letters()[points], np.cumsum(lengths), 0)
    row = np.repeat(np.arange(len(texts)), lengths + 1)
    # Every row ends with a 0 and so begins after one; longer gaps shrink to one 0.
    kept = letters != 0
    kept[1:] |= letters[:-1] != 0
    return row[kept], letters[kept].astype(np.uint64)


def _ngrams(row: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and codes of all sequences of one to three characters with a letter in them."""
    before = np.concatenate((np.zeros(1, np.uint64), letters[:-1]))
    earlier = np.concatenate((np.zeros(2, np.uint64), letters[:-2]))[: len(letters)]
    real = letters != 0
    yield row[real], letters[real]
    pair = letters | (before << np.uint64(21)) | np.uint64(1 << 63)
    some = real | (before != 0)
    yield row[some], pair[some]
    triple = letters | (before << np.uint64(21)) | (earlier << np.uint64(42))
    some = (before != 0) & (real | (earlier != 0))
    yield row[some], triple[some]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in tx.slices(whole, "text", TEXT_AT_ONCE):
            names = batch.column("lang").dictionary_encode()
            language = names.indices.to_numpy()
            row, letters = _letter_runs(batch.column("text"))
            for rows, codes in _ngrams(row, letters):
                for number, name in enumerate(names.dictionary.to_pylist()):
                    grams, counts = np.unique(codes[language[rows] == number], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})


def learn_profiles(documents: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> Profiles:
    """Profiles of the languages that label the given rows.

    About ``SAMPLE_ROWS`` documents of each language are used, picked by a hash of
    ``key``; each counts with its whole text.  Rows with a null label are ignored.
    """
    rows = documents.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{key}`").alias("pick"))
    rows = rows.where("lang is not null and text is not null")
    share = F.lit(0.0)
    for name, n in rows.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == name, min(1.0, SAMPLE_ROWS / n)).otherwise(share)
    picked = rows.where(F.pmod("pick", F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    counts = picked.mapInArrow(_count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_SIZE).collect()
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], dtype=np.int64)).view(np.uint64)
    ranks = np.full((len(languages), len(grams)), PROFILE_SIZE, dtype=np.int32)
    place = {g: i for i, g in enumerate(grams.view(np.int64).tolist())}
    for r in top:
        ranks[languages.index(r["lang"]), place[r["gram"]]] = r["place"] - 1
    return Profiles(languages, grams, ranks)


# Numbers of n-grams that are held at once: texts by n-grams of all profiles.
COUNTS_AT_ONCE = 1 << 23


@lru_cache(maxsize=4)
def _slots(grams: bytes) -> tuple[np.ndarray, np.uint64] | None:
    """A lookup table in which every n-gram has a slot of its own, unless there are too many."""
    codes = np.frombuffer(grams, dtype=np.uint64)
    for salt in range(1, 2001, 2):
        factor = np.uint64(0x9E3779B97F4A7C15 * salt % (1 << 64))
        slot = (codes * factor) >> np.uint64(44)
        if len(np.unique(slot)) == len(codes):
            table = np.zeros(TABLE_SLOTS, dtype=np.int32)
            table[slot.astype(np.int64)] = np.arange(len(codes))
            return table, factor
    return None


def _identify(batches: Iterator[pa.RecordBatch], profiles: Profiles, text: str, columns: int) -> Iterator[pa.RecordBatch]:
    """The first ``columns`` columns of each row, with the language of its ``text``."""
    grams, width = profiles.grams, len(profiles.grams)
    step = max(1, COUNTS_AT_ONCE // max(1, width))
    for whole in batches:
        for batch in (part.slice(i, step) for part in tx.slices(whole, text, TEXT_AT_ONCE) for i in range(0, part.num_rows, step)):
            rows = batch.num_rows
            row, letters = _letter_runs(batch.column(text))
            lettered = np.bincount(row[letters != 0], minlength=rows) > 0
            names, scores = np.full(rows, UNKNOWN, dtype=object), np.zeros(rows)
            if width:
                slots = _slots(grams.tobytes())
                counts = np.zeros(rows * width, dtype=np.int64)
                for at, codes in _ngrams(row, letters):
                    if slots:
                        table, factor = slots
                        known = table[((codes * factor) >> np.uint64(44)).astype(np.int64)]
                    else:
                        known = np.minimum(np.searchsorted(grams.view(np.int64), codes.view(np.int64)), width - 1)
                    same = grams[known] == codes
                    counts += np.bincount(at[same] * width + known[same], minlength=rows * width)
                counts = counts.reshape(rows, width)
                order = np.argsort(-counts, axis=1, kind="stable")[:, :PROFILE_SIZE]
                present = np.take_along_axis(counts, order, axis=1) > 0
                distance = np.stack([(np.abs(ranks[order] - np.arange(order.shape[1])) * present).sum(axis=1) for ranks in profiles.ranks], axis=1)
                best = distance.argmin(axis=1)
                names[lettered] = np.array(profiles.languages, dtype=object)[best[lettered]]
                others = np.sort(distance, axis=1)
                rival = others[:, min(1, others.shape[1] - 1)]
                scores[lettered] = np.where(rival > 0, 1 - others[:, 0] / np.maximum(rival, 1), 0.0)[lettered]
            found = [*batch.columns[:columns], pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(found, names=[*batch.schema.names[:columns], "lang_pred", "score"])


def identify_language(documents: DataFrame, profiles: Profiles, text: str = "text", columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of each whole text, as ``columns`` with ``lang_pred`` and ``score``.

    ``score`` is 0 where two profiles fit alike and nears 1 where all others fit
    much worse.  A null text or one without letters is ``und`` with score 0, as is
    every text if no language was learnt.  Equal distances go to the first language
    by name.  Repeated rows are each answered; other columns are ignored.
    """
    kept = documents.select(*[F.col(f"`{c}`") for c in columns])
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    # Texts are large: they go to Python once, and come back only if they are asked for.
    name = text if text in columns else "identified_text"
    rows = kept if text in columns else documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`").alias(name))
    return rows.mapInArrow(lambda batches: _identify(batches, profiles, name, len(columns)), schema)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    documents = table_scan(spark, tables_dir, "documents")
    tested = held_out("doc_id", 4, 2)
    profiles = learn_profiles(documents.where(~tested))
    return identify_language(documents, profiles).select("doc_id", tested.alias("held_out"), "lang_pred", "score")
