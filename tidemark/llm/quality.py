"""Text quality from compression with dictionaries of good and bad text.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text that compresses better with the good dictionary resembles
the good texts.  Each text is compressed as it is, and as its shape, in which all
letters are alike, so that habits of punctuation, capitals and layout count in
any language.  The normalised differences of the compressed sizes, and how far
the text compresses at all, are turned into a probability by a logistic curve
fitted on labelled texts that the dictionaries were not built from.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.language import held_out
from tidemark.sources.tables import table_scan

# About how many labelled documents of each class the model is fitted on.
SAMPLE_ROWS = 2000
DICTIONARY_BYTES = 256 << 10
# Texts are compressed in blocks, so that the dictionaries count throughout a long text.
BLOCK_BYTES = 512
LEVEL = 3


# Letters become one lower or upper case letter, digits one digit.
SHAPES = bytes(97 if b in range(97, 123) or b > 127 else 65 if b in range(65, 91) else 48 if b in range(48, 58) else b for b in range(256))


class QualityModel(NamedTuple):
    """A good and a bad dictionary for texts and for shapes, and the weights of the logistic curve."""

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]


def _shape(text: bytes) -> bytes:
    """The text with its letters alike and words shortened to two letters."""
    return re.sub(b"a{3,}", b"aa", text.translate(SHAPES))


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A raw-content dictionary: blocks spread evenly over all the texts, as many as fit."""
    blocks = [b for t in texts for b in _blocks(t)]
    step = max(1, math.ceil(len(blocks) * BLOCK_BYTES / DICTIONARY_BYTES))
    return b"\n".join(blocks[::step])[:DICTIONARY_BYTES]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=False, write_content_size=False)


def _measures(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """For the text and its shape: which dictionary suits it better (-1 to 1), and the log of its compressed share."""
    values = []
    for view, good, bad in ((text, *compressors[:2]), (_shape(text), *compressors[2:])):
        one = two = 0
        for block in _blocks(view):
            one += len(good.compress(block))
            two += len(bad.compress(block))
        values += [(two - one) / max(1, two + one), math.log((one + two + 1) / (2 * len(view) + 1))]
    return [*values, 1.0]


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a weak penalty, by Newton's method; the last column is constant."""
    middle, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    middle[-1], scale[-1] = 0, 1
    rows, weight = (x - middle) / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(weight))
        weight += np.linalg.solve(curve, rows.T @ (y - p) - 1e-2 * weight)
    weight = weight / scale
    weight[-1] -= weight[:-1] @ middle[:-1]
    return tuple(float(w) for w in weight)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the model on labelled documents (1 good, 0 bad).

    About ``SAMPLE_ROWS`` documents of each class are used, picked by a hash of
    ``key``.  Rows with a null key, label or text are ignored.  If a class has no
    documents, every score is the share of good labels, or 0.5 without labels.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).alias("label")).distinct()
    share = F.lit(0.0)
    for value, n in known.groupBy("label").count().collect():
        share = F.when(F.col("label") == value, min(1.0, SAMPLE_ROWS / n)).otherwise(share)
    picked = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded, so it can be broadcast and collected.
    rows = documents.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(picked), key)
    rows = sorted((r[key], r["label"], r["text"].encode()) for r in rows.select(key, "label", "text").collect())
    texts = {value: [t for _, v, t in rows if v == value] for value in (0, 1)}
    if not texts[0] or not texts[1]:
        share = (len(texts[1]) + 1) / (len(rows) + 2)
        return QualityModel((), (math.log(share / (1 - share)),))
    views = [[view(t) for t in texts[v][::2]] for view in (bytes, _shape) for v in (1, 0)]
    dictionaries = tuple(_dictionary(view) for view in views)
    compressors = [_compressor(d) for d in dictionaries]
    rest = [(_measures(t, compressors), v) for v in (0, 1) for t in (texts[v][1::2] or texts[v])]
    x, y = (np.array(c, dtype=float) for c in zip(*rest))
    return QualityModel(dictionaries, _fit_curve(x, y))


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    compressors, weights = [_compressor(d) for d in model.dictionaries], np.array(model.weights)
    for batch in batches:
        at = batch.schema.get_field_index("scored_text")
        measures = np.ones((batch.num_rows, len(weights)))
        if compressors:
            for row, value in enumerate(batch.column(at)):
                measures[row] = _measures(value.as_buffer().to_pybytes() if value.is_valid else b"", compressors)
        score = 1 / (1 + np.exp(-np.clip(measures @ weights, -30, 30)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(score)], names=[n for n in batch.schema.names if n != "scored_text"])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The probability that each whole text is good, as ``columns`` with ``score``.

    A null text is scored like an empty one, which suits both dictionaries alike.  Repeated rows are each answered; other
    columns are ignored.
    """
    rows = documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`").alias("scored_text"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(lambda batches: _score(batches, model), rows.drop("scored_text").schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of them is held out from fitting."""
    documents, labels = table_scan(spark, tables_dir, "documents"), table_scan(spark, tables_dir, "labels")
    tested = held_out("doc_id", 3, 1)
    scored = score_quality(documents, fit_quality(documents, labels.where(~tested)))
    return scored.select("doc_id", tested.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
