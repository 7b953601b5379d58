"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Every ten consecutive words of a benchmark item are a test string.  The search
steps over a document's words: a shift table of two-word blocks tells how far
the next possible match lies, a bucket of test strings is looked up by its last
block, and a direct comparison of all its words confirms the occurrence.
Words are runs of digits, letters and non-ASCII characters, with A-Z
lower-cased, compared by 64-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import text as tx
from tidemark.llm.graph import staged
from tidemark.sources.tables import table_scan

WINDOW = 10
# Benchmark text that one search holds; a larger benchmark is searched in several passes.
BLOCK_CHARS = 32_000_000
# Window positions that one cursor of the vectorised search walks over.
LANE = 512
SHIFT_SLOTS = 1 << 18

PASSAGES = T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType())]))


def _block(codes: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """The code of the block that ends at each word position: two words, or one in one-word strings."""
    if length == 1:
        return codes[last]
    return tx.mix(codes[last - 1] * np.uint64(0xD6E8FEB86659FD93) + codes[last])


class _Strings:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, codes: np.ndarray, item: np.ndarray):
        self.length = length
        block = min(2, length)
        self.shift = np.full(SHIFT_SLOTS, length - block + 1, dtype=np.int64)
        flat, base = codes.ravel(), np.arange(len(codes)) * length
        for at in range(block - 1, length):
            slots = _block(flat, base + at, length) % np.uint64(SHIFT_SLOTS)
            np.minimum.at(self.shift, slots.astype(np.int64), length - 1 - at)
        suffix = _block(flat, base + length - 1, length)
        # Within a bucket, strings are ordered by their first word.
        order = np.lexsort((codes[:, 0], suffix))
        self.codes, self.item = codes[order], item[order]
        self.key = tx.mix(suffix[order] + codes[order, 0] * np.uint64(3))
        again = np.argsort(self.key, kind="stable")
        self.codes, self.item, self.key = self.codes[again], self.item[again], self.key[again]

    def occurrences(self, found: tx.Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the last word of every occurrence, and the item of each."""
        length, codes = self.length, found.code
        counts = np.bincount(found.row, minlength=rows)
        first = np.cumsum(counts) - counts + length - 1
        lanes = np.maximum(0, -(-(counts - length + 1) // LANE))
        at = np.repeat(first, lanes) + LANE * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, np.repeat(np.cumsum(counts), lanes))
        hits = []
        while len(at):
            step = self.shift[(_block(codes, at, length) % np.uint64(SHIFT_SLOTS)).astype(np.int64)]
            hits.append(at[step == 0])
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        last = np.concatenate(hits) if hits else np.zeros(0, dtype=np.int64)
        key = tx.mix(_block(codes, last, length) + codes[last - length + 1] * np.uint64(3))
        low, high = np.searchsorted(self.key, key, "left"), np.searchsorted(self.key, key, "right")
        sizes = high - low
        last = np.repeat(last, sizes)
        string = np.repeat(low, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        same = np.ones(len(last), dtype=bool)
        for step in range(length):
            same &= codes[last - length + 1 + step] == self.codes[string, step]
        return last[same], self.item[string[same]]


def _test_strings(texts: list[str | None], window: int) -> list[_Strings]:
    """The distinct windows of each item; an item of fewer words is one window."""
    found = tx.words(pa.array(texts, pa.large_string()), tx.ALPHANUMERIC)
    counts = np.bincount(found.row, minlength=len(texts))
    first = np.cumsum(counts) - counts
    made = []
    for length in range(1, window + 1):
        chosen = np.flatnonzero(counts >= length if length == window else counts == length)
        if not len(chosen):
            continue
        runs = counts[chosen] - length + 1
        item = np.repeat(chosen, runs)
        start = np.repeat(first[chosen], runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        codes = found.code[start[:, None] + np.arange(length)]
        rows = np.unique(np.column_stack([codes, item.astype(np.uint64)]), axis=0)
        made.append(_Strings(length, np.ascontiguousarray(rows[:, :length]), rows[:, length].astype(np.int64)))
    return made


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list]]:
    """Items in blocks of bounded text, so that any benchmark fits in memory."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _runs(positions: np.ndarray) -> list[dict]:
    """Word positions as maximal runs."""
    breaks = np.flatnonzero(np.diff(positions) > 1)
    firsts = positions[np.concatenate(([0], breaks + 1))]
    lasts = positions[np.concatenate((breaks, [len(positions) - 1]))]
    return [{"first_word": int(a), "last_word": int(b)} for a, b in zip(firsts, lasts)]


def _search(batches: Iterator[pa.RecordBatch], text: str, ids: list, strings: list[_Strings]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in tx.slices(whole, text):
            found = tx.words(batch.column(text), tx.ALPHANUMERIC)
            counts = np.bincount(found.row, minlength=batch.num_rows)
            first = np.cumsum(counts) - counts
            covered: dict[int, list[np.ndarray]] = {}
            items: dict[int, set] = {}
            for group in strings:
                last, item = group.occurrences(found, batch.num_rows)
                order = np.argsort(found.row[last], kind="stable")
                last, item = last[order], item[order]
                rows, at = np.unique(found.row[last], return_index=True)
                for row, ends, owners in zip(rows.tolist(), np.split(last, at[1:]), np.split(item, at[1:])):
                    words = np.unique(np.unique(ends)[:, None] - np.arange(group.length)) - first[row]
                    covered.setdefault(row, []).append(words)
                    items.setdefault(row, set()).update(ids[i] for i in np.unique(owners))
            passages, owners = batch.column("passages").to_pylist(), batch.column("item_ids").to_pylist()
            for row, parts in covered.items():
                parts += [np.arange(p["first_word"], p["last_word"] + 1) for p in passages[row]]
                passages[row] = _runs(np.unique(np.concatenate(parts)))
                owners[row] = sorted(items[row] | set(owners[row]), key=lambda i: (i is None, i))
            new = {"n_words": pa.array(counts, pa.int64()), "passages": pa.array(passages, batch.schema.field("passages").type), "item_ids": pa.array(owners, batch.schema.field("item_ids").type)}
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)], names=batch.schema.names)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    columns: Sequence[str] = ("doc_id",),
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns one row per document with ``columns`` and ``n_words``, ``passages``
    (the covered runs of word positions, from 0) and ``item_ids`` (as strings,
    ascending).  A null or empty text has no words and no passages; items
    without words never occur; repeated rows are each answered; other columns
    of either table are ignored.  The documents are read once for every
    ``BLOCK_CHARS`` characters of benchmark text and are never shuffled; between
    blocks, the results so far are kept in the shared work folder.
    """
    empty = F.array().cast(PASSAGES)
    out = documents.select(
        *[F.col(f"`{c}`") for c in columns],
        F.col(f"`{text}`").alias("searched_text"),
        F.lit(0).cast("long").alias("n_words"),
        empty.alias("passages"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    blocks = _blocks(benchmark, item_id, item_text)
    for number, (ids, texts) in enumerate(chain([next(blocks, ([], []))], blocks)):
        # One block at a time is in memory and in the plan.
        out = staged(out, "benchmarks") if number else out
        strings = _test_strings(texts, window)
        out = out.mapInArrow(lambda it, i=ids, s=strings: _search(it, "searched_text", i, s), out.schema)
    return out.drop("searched_text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = find_benchmark_passages(table_scan(spark, tables_dir, "documents"), table_scan(spark, tables_dir, "benchmark"))
    hits = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )
