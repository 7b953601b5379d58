"""Phrases whose words belong together, mined from relations of word occurrences.

Set-oriented mining in the manner of SETM.  The texts become a stored relation of
word occurrences, sorted by position.  Each pass joins the occurrences of frequent
phrases with those at the next position, counts the groups that arise, and keeps
only occurrences of frequent groups before the next longer phrases are formed.

A row of the relation holds a block of many texts in one language: its distinct
words, the word at every position (gaps end a piece of text) and a bit for every
position at which a frequent phrase starts.  Blocks are never split, so a join by position stays inside
its row and moves no data.  Only the distinct phrases of a block are shuffled, with
their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import delete_stage, staged_at
from tidemark.llm.text import FOLD, SPACED, byte_class, mix, words
from tidemark.session import new_work_dir
from tidemark.sources.tables import table_scan

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes if a longer one makes up this percentage of its occurrences.
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

# Bytes of text in a block; bounds a task's working memory.
BLOCK_BYTES = 4 << 20
# Blocks that a task holds while it stores or reads the relation.
BLOCKS_AT_ONCE = 4
# Rows that a task hands back at once.
OUTPUT_ROWS = 1 << 15
# Bits of the filter that stands for the frequent phrases of a pass.
FILTER_BITS = 1 << 27

PIECE_ENDS = ~byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
WORD_BYTES = byte_class((0x20, 0x20), (0x09, 0x09)) & ~PIECE_ENDS
# Words are separated by blanks, positions hold 32-bit numbers of words.
RELATION = "lang string, n_words long, words string, word_at binary, starts binary"


def _block(lang: str, texts: list[bytes]) -> dict:
    """The word occurrences of some texts.  Each piece of text is followed by a gap."""
    data = FOLD[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    inside = WORD_BYTES[data]
    edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    first, length = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    offsets = np.concatenate(([0], np.cumsum(length)))
    values = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))
    coded = values.dictionary_encode()
    ends_before = np.searchsorted(np.flatnonzero(PIECE_ENDS[data]), first)
    position = np.arange(len(first)) + np.concatenate(([0], np.cumsum(np.diff(ends_before) > 0)))[: len(first)]
    word_at = np.full(position[-1] + 1 if len(position) else 0, -1, dtype=np.int32)
    word_at[position] = coded.indices.to_numpy()
    return {"lang": lang, "n_words": len(first), "words": coded.dictionary, "word_at": word_at, "starts": position}


def _row(block: dict) -> pa.RecordBatch:
    marked = np.zeros(len(block["word_at"]), dtype=bool)
    marked[block["starts"]] = True
    binary = [pa.array([block["word_at"].tobytes()], pa.binary()), pa.array([np.packbits(marked).tobytes()], pa.binary())]
    columns = [pa.array([block["lang"]], pa.string()), pa.array([block["n_words"]], pa.int64()), pa.array([" ".join(block["words"].to_pylist())]), *binary]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "n_words", "words", "word_at", "starts"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if text.is_valid:
                content = text.as_buffer().to_pybytes()
                waiting.setdefault(lang, []).append(content)
                size[lang] = size.get(lang, 0) + len(content) + 1
                if size[lang] >= BLOCK_BYTES:
                    yield _row(_block(lang, waiting.pop(lang)))
                    del size[lang]
    for lang in list(waiting):
        yield _row(_block(lang, waiting.pop(lang)))


def _blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    for row in range(batch.num_rows):
        lang, n_words, words, word_at, starts = (column[row] for column in batch.columns)
        yield {
            "lang": lang.as_py(),
            "n_words": n_words.as_py(),
            "words": pa.array(words.as_py().split(" ") if n_words.as_py() else [], pa.string()),
            "word_at": np.frombuffer(word_at.as_buffer(), dtype=np.int32),
            "starts": np.flatnonzero(np.unpackbits(np.frombuffer(starts.as_buffer(), dtype=np.uint8))),
        }


def _extended(block: dict, size: int) -> np.ndarray:
    """Where phrases of ``size`` words start whose two parts of one word less are frequent."""
    starts = block["starts"]
    return starts if size == 1 else starts[:-1][np.diff(starts) == 1]


def _groups(block: dict, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of ``size`` words: one start of each, and its count."""
    word_at, kinds = block["word_at"], len(block["words"]) + 1
    key = word_at[starts].astype(np.int64)
    for step in range(1, size):
        if step > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * kinds + word_at[starts + step]
    _, one, count = np.unique(key, return_index=True, return_counts=True)
    return starts[one], count


def _count_phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            one, count = _groups(block, _extended(block, size), size)
            for first in range(0, len(one), OUTPUT_ROWS):
                part = one[first : first + OUTPUT_ROWS]
                phrase = pc.binary_join_element_wise(*[block["words"].take(pa.array(block["word_at"][part + step])) for step in range(size)], " ")
                columns = [pa.array([block["lang"]] * len(part), pa.string()), phrase, pa.array(count[first : first + OUTPUT_ROWS], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n"])


def _phrase_codes(codes: list[np.ndarray]) -> np.ndarray:
    return reduce(lambda code, word: mix(code * np.uint64(0xD6E8FEB86659FD93) + word), codes)


def _filter_bits(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code = words(batch.column(0), SPACED).code.reshape(-1, size)
        bit = _phrase_codes(list(code.T)) % np.uint64(FILTER_BITS)
        value = np.left_shift(np.uint64(1), bit % np.uint64(64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array((bit // np.uint64(64)).astype(np.int64)), pa.array(value)], names=["slot", "bits"])


def _frequent_filter(frequent: DataFrame, size: int) -> np.ndarray:
    """A bit for the code of every frequent phrase; its size doesn't depend on their number."""
    bits = frequent.select("phrase").mapInArrow(lambda batches: _filter_bits(batches, size), "slot long, bits long")
    slots = bits.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    found[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()
    return found.view(np.uint64)


def _keep_frequent(batches: Iterator[pa.RecordBatch], size: int, frequent) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _blocks(batch):
            starts = _extended(block, size)
            code = np.append(words(block["words"], SPACED).code, np.uint64(0))
            bit = _phrase_codes([code[block["word_at"][starts + step]] for step in range(size)]) % np.uint64(FILTER_BITS)
            kept = (frequent.value[bit // np.uint64(64)] >> (bit % np.uint64(64))) & np.uint64(1) == 1
            yield _row({**block, "starts": starts[kept]})


def association_score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))`` of counts below 10^16, computed exactly."""
    a, left, right = (f"CAST({c} AS DECIMAL(16, 0))" for c in (a, left, right))
    return F.expr(f"CAST((CAST(1000000 AS DECIMAL(7, 0)) * ({a} * {a})) DIV ({left} * {right}) AS BIGINT)")


def frequent_phrases(documents: DataFrame, folder: str, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[list[DataFrame], DataFrame]:
    """All phrases found ``min_count`` times or more, one table per length, and each language's words.

    The tables have ``lang, phrase, n``; those of the languages ``lang, n_words``.
    Everything is stored under ``folder``; the occurrence relations are deleted
    after their last use.
    """
    spark = documents.sparkSession
    language = F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    rows = documents.select(language, F.col(f"`{text}`").alias("text"))
    relation = staged_at(rows.mapInArrow(_occurrences, RELATION), f"{folder}/words", BLOCKS_AT_ONCE)
    totals = staged_at(relation.groupBy("lang").agg(F.sum("n_words").alias("n_words")), f"{folder}/languages")
    path, frequent = f"{folder}/words", []
    for size in range(1, max_words + 1):
        counts = relation.mapInArrow(lambda batches, size=size: _count_phrases(batches, size), "lang string, phrase string, n long")
        # Phrases are distinct within a block, so adding up before the shuffle costs more than it saves.
        groups = counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        frequent.append(staged_at(groups, f"{folder}/phrases-{size}"))
        if size < max_words:
            bits = spark.sparkContext.broadcast(_frequent_filter(frequent[-1], size))
            kept = relation.mapInArrow(lambda batches, size=size, bits=bits: _keep_frequent(batches, size, bits), RELATION)
            relation = staged_at(kept, f"{folder}/occurrences-{size}", BLOCKS_AT_ONCE)
            bits.destroy()
            delete_stage(spark, path)
            path = f"{folder}/occurrences-{size}"
    delete_stage(spark, path)
    return frequent, totals


def _part(first: str | Column, count: str | Column) -> Column:
    return F.array_join(F.slice("parts", F.lit(first) if isinstance(first, int) else first, count), " ")


def mine_phrases(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT,
    top: int = TOP_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language whose words attract one another most.

    A phrase of 2 to ``max_words`` words is scored by its weakest cut: its count
    squared over the product of its two parts' counts, in millionths.  Phrases that
    mostly occur inside a longer one are left out.  Returns ``lang, rank, phrase, a``
    (its count), ``l, r`` (those of the parts), ``n`` (all words of the language) and
    ``score``.  Texts are compared with A-Z in lower case, and repeated rows count
    each time.  A null text has no words, a null language is ``und``, other columns
    are ignored, and a table without frequent phrases gives no rows.
    """
    folder = new_work_dir(documents.sparkSession, "phrases")
    frequent, totals = frequent_phrases(documents, folder, text, lang, max_words, min_count)
    known = reduce(DataFrame.union, frequent)
    phrases = reduce(DataFrame.union, frequent[1:]).withColumnRenamed("n", "a").withColumn("parts", F.split("phrase", " "))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.size("parts") - F.col("cut")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    weakest = F.min(F.struct(association_score("a", "l", "r").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    length = F.explode(F.sequence(F.lit(2), F.size("parts") - 1)).alias("length")
    inner = phrases.where(F.size("parts") > 2).select("lang", "parts", "a", length)
    inner = inner.select("lang", "parts", "a", "length", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("length") + 1)).alias("first"))
    inner = inner.groupBy("lang", _part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    mostly_inside = F.coalesce(100 * F.col("longer") >= contained_percent * F.col("a"), F.lit(False))
    whole = scored.join(inner, ["lang", "phrase"], "left").where(~mostly_inside)

    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    # One row per language.
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", F.col("n_words").alias("n"), "weakest.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return mine_phrases(table_scan(spark, tables_dir, "documents"))
