"""Remove passages that repeat across documents, by windows of lines.

Every three consecutive lines form a window.  Windows that occur more than once
in the whole corpus keep their first occurrence; the lines that all later ones
cover are merged and removed.  A line of fifty words or more is a window of its
own, and so are two consecutive lines that have fifty words together, so that a
long passage on one or two lines counts too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

WINDOW_LINES = 3
LONG_PASSAGE_WORDS = 50


def _windows(text: str) -> Iterator[tuple[bytes, int, int]]:
    """Content, first line and last line of each window; blank lines are passed over."""
    lines = [(at, line.strip()) for at, line in enumerate(text.split("\n"))]
    lines = [(at, line) for at, line in lines if line]
    size = min(WINDOW_LINES, len(lines))
    for i in range(len(lines) - size + 1 if lines else 0):
        part = lines[i : i + size]
        yield "\n".join(line for _, line in part).encode(), part[0][0], part[-1][0]
    words = [len(line.split()) for _, line in lines]
    for length in range(1, size):
        for i in range(len(lines) - length + 1):
            if sum(words[i : i + length]) >= LONG_PASSAGE_WORDS:
                part = lines[i : i + length]
                yield "\n".join(line for _, line in part).encode(), part[0][0], part[-1][0]


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, key, first, last = [], [], [], []
        for at, text in enumerate(batch.column("text")):
            for content, low, high in _windows(text.as_py() or ""):
                row.append(at)
                key.append(int.from_bytes(hashlib.blake2b(content, digest_size=8).digest(), "little", signed=True))
                first.append(low)
                last.append(high)
        ids = [batch.column(n).take(pa.array(row, pa.int64())) for n in ("doc_id", "row_key")]
        yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), *ids, pa.array(first, pa.int64()), pa.array(last, pa.int64())], names=["window", "doc_id", "row_key", "first_line", "last_line"])


def _drop_lines(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, covered = batch.schema.get_field_index(text), batch.column(batch.num_columns - 1)
        texts, removed = batch.column(at).to_pylist(), []
        for row, ranges in enumerate(covered.to_pylist()):
            lines = {again: {line for r in ranges or () if r["again"] == again for line in range(r["first_line"], r["last_line"] + 1)} for again in (True, False)}
            gone = lines[True] - lines[False]
            if gone:
                texts[row] = "\n".join(line for i, line in enumerate(texts[row].split("\n")) if i not in gone)
            removed.append(len(gone))
        columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], names=[*batch.schema.names[:-1], "removed_lines"])


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``removed_lines``.

    The first occurrence, by ``key`` and position, stays whole.  A document of fewer than
    three lines is one window.  A null or empty text stays as it is.  Rows that
    repeat both key and text are one document and are treated alike.  All other
    columns are kept; one that is already named ``removed_lines`` is replaced.
    """
    kept = [c for c in documents.columns if c != "removed_lines"]
    rows = documents.select(*[F.col(f"`{c}`") for c in kept])
    row_key = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    kind = rows.schema[key].dataType.simpleString()
    windows = rows.select(F.col(f"`{key}`").alias("doc_id"), row_key.alias("row_key"), F.col(f"`{text}`").alias("text")).where("text is not null")
    windows = windows.mapInArrow(_hash_windows, f"window long, doc_id {kind}, row_key long, first_line long, last_line long")
    place = F.struct("doc_id", "row_key", "first_line", "last_line")
    repeated = windows.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept != other").select("window", "kept")
    # First occurrences come along, as later ones in the same text may overlap them.
    found = windows.join(repeated, "window").withColumn("again", ~F.col("kept").eqNullSafe(place))
    covered = found.groupBy("row_key").agg(F.collect_set(F.struct("first_line", "last_line", "again")).alias("covered_lines"))
    joined = rows.withColumn("covered_row_key", row_key).join(covered.withColumnRenamed("row_key", "covered_row_key"), "covered_row_key", "left")
    joined = joined.select(*[rows.schema[c].name for c in kept], "covered_lines")
    schema = rows.withColumn("removed_lines", F.lit(0).cast("long")).schema
    return joined.mapInArrow(lambda batches: _drop_lines(batches, text), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier one holds."""
    cleaned = remove_repeated_lines(table_scan(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "removed_lines")
