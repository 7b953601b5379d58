"""Pack tokenised documents into training sequences by shortest pack first.

A document is cut into full sequences and a rest.  The rests are packed by their
length histogram alone: lengths are placed longest first, each on the shortest
packs that still have room, and only the number of packs of each pattern is
kept.  The patterns are then joined back to the pieces by their rank among pieces
of equal length.  The driver sees the histogram, never the documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import staged
from tidemark.sources.tables import table_scan

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Parts in which pieces of equal length are ranked.
RANK_PARTS = 64
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file, as an encoder that gives the same ids several times faster."""
    parts = json.loads(definition)
    # Such files write a byte as a visible character: itself, or the next one from 256 on.
    visible = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _plain_encoder(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def token_ids(text: str, definition: str) -> np.ndarray:
    """The ids of a text, without special ones of the tokenizer's own."""
    try:
        return byte_level_encoding(definition).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The fast encoder can't split off about a million blanks in a row.
        return np.array(_plain_encoder(definition).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, start, length, check, total = [], [], [], [], []
        for at, text in enumerate(batch.column(1)):
            ids = np.append(token_ids(text.as_py() or "", definition), END_OF_DOCUMENT).astype("<u4")
            for first in range(0, len(ids), size):
                part = ids[first : first + size]
                row.append(at)
                start.append(first)
                length.append(len(part))
                check.append(zlib.crc32(part.tobytes()))
                total.append(len(ids))
        numbers = [pa.array(c, pa.int64()) for c in (start, length, check, total)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *numbers], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fill packs of ``size``, each with its number of packs."""
    # Open packs by the room they have left; a pattern lists its lengths, longest first.
    packs: dict[int, dict[tuple[int, ...], int]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in sorted((r for r in packs if r >= length), reverse=True):
            for pattern in list(packs[room]):
                if not left:
                    break
                used = min(left, packs[room][pattern])
                packs[room][pattern] -= used
                if not packs[room][pattern]:
                    del packs[room][pattern]
                wider = packs.setdefault(room - length, {})
                wider[(*pattern, length)] = wider.get((*pattern, length), 0) + used
                left -= used
        # What found no room opens packs, and fills them with more of the same length.
        each = size // length
        for count, packed in ((left // each, each), (1, left % each)):
            if count and packed:
                fresh = packs.setdefault(size - length * packed, {})
                fresh[(length,) * packed] = fresh.get((length,) * packed, 0) + count
    return [(count, pattern) for by_room in packs.values() for pattern, count in by_room.items()]


def pack_documents(documents: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, read by the driver.  Returns
    one row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  Every
    document ends with one extra token, so a null or empty text has one.  Repeated
    rows are packed each; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    spark = documents.sparkSession
    rows = documents.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = staged(rows.mapInArrow(lambda batches: _pieces(batches, definition, size), schema), "packing")
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_PARTS)))
    counts = pieces.groupBy("length", "part").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}
    slots, ranked, first = [], dict.fromkeys(histogram, 0), 0
    for count, pattern in pack_histogram(histogram, size):
        offset = 0
        for length in pattern:
            slots.append((length, ranked[length], ranked[length] + count, first - ranked[length], offset))
            ranked[length] += count
            offset += length
        first += count
    places = spark.createDataFrame(slots, "length long, low long, high long, shift long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32"))
    # Both joined tables are bounded by the lengths, whatever the number of documents.
    rank = pieces.withColumn("within", within - 1).join(F.broadcast(counts), ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    placed = rank.join(F.broadcast(places), "length").where("rank >= low and rank < high")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table_scan(spark, tables_dir, "documents"), tokenizer)
