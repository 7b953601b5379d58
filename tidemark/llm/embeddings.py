"""Near-duplicate embeddings by random cells.

Exact copies count as one vector with a weight.  Random hyperplanes divide the
vectors of a label into cells, anew for each of ``PROJECTIONS`` projections, and
all vectors of a cell are compared with one another.  Two vectors at the threshold
share the cell of one projection with probability 0.45, and closer ones more
often, so a link is missed by all projections with a probability below 10^-6,
whatever the data.  The links found join vectors into groups, and the members of a
group are compared in blocks, so that every link within a group is counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components, staged
from tidemark.sources.tables import table_scan

SIMILAR = 0.98
PROJECTIONS = 24
# Hyperplanes of a projection.
PLANES = 12
# Vectors whose cosines with others are held at once; a block has four times as many.
BLOCK = 512
SEED = 20
UNITS = "vec_id long, label string, size int, unit binary, copy binary, cells array<long>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a binary column as unit rows in double precision."""
    size = len(column[0].as_buffer()) // 8
    return np.frombuffer(b"".join(v.as_buffer() for v in column), dtype=np.float64).reshape(-1, size)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors at length 1, with a digest that exact copies share and the cell of each projection."""
    directions: dict[int, np.ndarray] = {}
    for batch in batches:
        for size in sorted({len(v) for v in batch.column("embedding") if v.is_valid} - {0}):
            rows = [i for i, v in enumerate(batch.column("embedding")) if v.is_valid and len(v) == size]
            values = batch.column("embedding").take(pa.array(rows)).flatten()
            whole = np.asarray(values.to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, size)
            with np.errstate(all="ignore"):
                largest = np.abs(whole).max(axis=1, keepdims=True)
                scaled = whole / largest
                units = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
            good = np.isfinite(units).all(axis=1)
            units, rows = np.ascontiguousarray(units[good]) + 0.0, np.array(rows)[good]
            if not len(rows):
                continue
            if size not in directions:
                directions[size] = np.random.default_rng(SEED).normal(size=(size, PROJECTIONS * PLANES))
            signs = (units @ directions[size] > 0).reshape(len(units), PROJECTIONS, PLANES)
            cells = (signs * (1 << np.arange(PLANES))).sum(axis=2)
            taken = batch.take(pa.array(rows))
            yield pa.record_batch(
                {
                    "vec_id": taken.column("vec_id"),
                    "label": taken.column("label"),
                    "size": pa.array(np.full(len(rows), size), pa.int32()),
                    "unit": pa.array([u.tobytes() for u in units], pa.binary()),
                    "copy": pa.array([hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units], pa.binary()),
                    "cells": pa.array(cells.tolist(), pa.list_(pa.int64())),
                }
            )


def _block_pairs(members: DataFrame, sizes: DataFrame, units: DataFrame) -> DataFrame:
    """Vectors by pairs of blocks of their group, each pair once in each direction.

    Groups are split into blocks of bounded size.  ``mine`` marks the vectors of
    block ``one``, ``theirs`` those of block ``two``.
    """
    blocks = sizes.select("group", F.ceil(F.col("n") / (4 * BLOCK)).alias("blocks"))
    placed = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    side = lambda one, two, mine, theirs: F.struct(one.alias("one"), two.alias("two"), F.lit(mine).alias("mine"), F.lit(theirs).alias("theirs"))
    own = F.col("block")
    sides = F.transform(every, lambda other: F.when(other == own, F.array(side(own, other, True, True))).otherwise(F.array(side(own, other, True, False), side(other, own, False, True))))
    return placed.join(units, "vec_id").select("group", "vec_id", "unit", "weight", F.inline(F.flatten(sides)))


def _compared(pairs: DataFrame, compare, schema: str) -> DataFrame:
    """Apply a function to the vectors of each pair of blocks."""
    keys = ["group", "one", "two"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda batches: (compare(rows) for rows in _whole_pairs(batches)), schema)


def _whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each pair of blocks together.  Rows come sorted by pair."""
    held: list[pa.RecordBatch] = []
    whole = lambda: held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [batch.column(k).to_numpy() for k in ("group", "one", "two")]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in codes], axis=0)) + 1
        for start, stop in zip([0, *change.tolist()], [*change.tolist(), batch.num_rows]):
            now = tuple(int(c[start]) for c in codes)
            if held and now != key:
                yield whole()
                held = []
            held.append(batch.slice(start, stop - start))
            key = now
    if held:
        yield whole()


def _joining_links(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Links that join the same vectors as all links among the rows do, one a vector at most."""
    ids, units = rows.column("vec_id").to_numpy(), _matrix(rows.column("unit"))
    near = np.concatenate([units[start : start + BLOCK] @ units.T >= SIMILAR for start in range(0, len(ids), BLOCK)])
    np.fill_diagonal(near, False)
    left, one, two = near.any(axis=1), [], []
    for first in np.flatnonzero(left).tolist():
        reached = np.array([first]) if left[first] else np.zeros(0, dtype=np.int64)
        left[first] = False
        while len(reached):
            reached = np.flatnonzero(near[reached].any(axis=0) & left)
            left[reached] = False
            one.append(np.full(len(reached), ids[first]))
            two.append(ids[reached])
    none = np.zeros(0, dtype=np.int64)
    return pa.record_batch({"vec_id": np.concatenate([none, *one]), "other": np.concatenate([none, *two])})


def _count_links(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Links of the vectors of one block to those of another, where copies count each."""
    mine = np.flatnonzero(rows.column("mine").to_numpy(zero_copy_only=False))
    theirs = rows.column("theirs").to_numpy(zero_copy_only=False)
    units, weight = _matrix(rows.column("unit")), rows.column("weight").to_numpy()[theirs]
    links = np.zeros(len(mine), dtype=np.int64)
    for start in range(0, len(mine), BLOCK):
        part = mine[start : start + BLOCK]
        # No vector is a link of its own.
        links[start : start + BLOCK] = (units[part] @ units[theirs].T >= SIMILAR) @ weight - theirs[part]
    return pa.record_batch({"vec_id": rows.column("vec_id").to_numpy()[mine], "links": links})


def similar_embeddings(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label whose cosine is 0.98 or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row per
    vector: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (lowest ``vec_id`` reachable over links) and ``kept`` (whether that is the
    vector itself).  Vectors that are null, empty, zero or hold null or non-finite
    values, and those without a label, link with nothing; neither do vectors of
    different lengths.  Rows that repeat a ``vec_id`` are one vector for the search
    and each get its answer.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label"))
    usable = rows.where("vec_id is not null and label is not null and not exists(embedding, x -> x is null)")
    units = staged(usable.mapInArrow(_units, UNITS).dropDuplicates(["vec_id"]), "embeddings")
    copies = staged(units.groupBy("label", "copy").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")), "embeddings")
    distinct = staged(units.drop("copy").join(copies.select("vec_id", "weight"), "vec_id"), "embeddings")
    vectors = distinct.select("vec_id", "unit", "weight")
    cells = distinct.select("vec_id", F.posexplode("cells"), "label", "size").select("vec_id", F.xxhash64("label", "size", "pos", "col").alias("group"))
    shared = cells.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    found = _compared(_block_pairs(cells, shared, vectors).where("one <= two"), _joining_links, "vec_id long, other long")
    groups = staged(connected_components(found, "vec_id", "other").toDF("vec_id", "group"), "embeddings")
    pairs = _block_pairs(groups, groups.groupBy("group").agg(F.count("*").alias("n")), vectors)
    links = _compared(pairs, _count_links, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    answers = copies.join(links, "vec_id", "left").join(groups, "vec_id", "left")
    answers = answers.select("label", "copy", F.coalesce("links", F.col("weight") - 1).alias("links"), F.coalesce("group", "vec_id").alias("component"))
    answers = units.select("vec_id", "label", "copy").join(answers, ["label", "copy"]).select("vec_id", "links", "component")
    answer = rows.select("vec_id").join(answers, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return answer.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def link_recall(vectors: DataFrame, answer: DataFrame, queries: int = 500) -> float:
    """The share of true links that an answer counts, audited on about ``queries`` vectors.

    The audited vectors are picked by a hash and compared with all rows of their label.
    """
    share = min(1.0, queries / max(1, vectors.count()))
    rows = vectors.where("vec_id is not null and label is not null and not exists(embedding, x -> x is null)").dropDuplicates(["vec_id"])
    units = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("string").alias("label")).mapInArrow(_units, UNITS)
    picked = units.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).select("vec_id", "label", "unit").collect()
    if not picked:
        return 1.0
    ids, labels = np.array([r[0] for r in picked]), np.array([r[1] for r in picked])
    sizes = np.array([len(r[2]) for r in picked])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, theirs = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
            lengths = np.array([len(u.as_buffer()) for u in batch.column("unit")])
            for size in np.unique(lengths):
                near, chosen = np.flatnonzero(lengths == size), np.flatnonzero(sizes == size)
                if len(chosen):
                    queried = np.stack([np.frombuffer(picked[i][2]) for i in chosen])
                    linked = queried @ _matrix(batch.column("unit").take(pa.array(near))).T >= SIMILAR
                    linked &= (labels[chosen][:, None] == theirs[near]) & (ids[chosen][:, None] != mine[near])
                    yield pa.record_batch({"vec_id": ids[chosen], "true_links": linked.sum(axis=1)})

    true = units.select("vec_id", "label", "unit").mapInArrow(count, "vec_id long, true_links long").groupBy("vec_id").agg(F.sum("true_links").alias("true_links"))
    both = true.join(answer.select("vec_id", "n_links").distinct(), "vec_id")
    found, all_links = both.agg(F.sum(F.least("n_links", "true_links")), F.sum("true_links")).first()
    return found / all_links if all_links else 1.0


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_embeddings(table_scan(spark, tables_dir, "embeddings"))
