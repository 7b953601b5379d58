"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

The join is size-aware.  Shingles are ordered from rare to frequent, and two
sets that reach the threshold must share elements among the first ones of that
order.  Small ("light") sets are matched by enumerating the two-element subsets
of these first elements.  Large ("heavy") sets scan the inverted list of each
single element.  The size that separates them is where the estimated cost of
the subsets passes that of the lists.

Exact copies are one set from the start.  Within a list, bitmaps rule out pairs
that cannot reach the threshold; what is left is confirmed on the texts.
Groups of near copies are merged through each set's closest partner first, so
that no step writes out all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import text as tx
from tidemark.llm.graph import connected_components, delete_stage, staged, staged_at
from tidemark.session import hand_over_small_batches, new_work_dir
from tidemark.sources.tables import table_scan

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Slots of the frequency sketch that orders the shingles; the order affects speed only.
SLOTS = 1 << 21
SLOT_PARTS = 64
# Slots of the bit table of shared keys; it affects the amount shuffled only.
KEY_SLOTS = 1 << 25
# Bytes of prefixes or keys whose list entries a task holds at once.
KEY_BYTES = 1 << 18
# Bytes of keys among which a task looks for those that sets of a group share.
GROUP_KEY_BYTES = 1 << 20
# Parity bits of a set's bitmap.
BITMAP_WORDS = 16
# A set as it stands in a block of an inverted list.
SET = np.dtype([(name, np.int64) for name in ("n_shingles", "member", "text_key", "component")] + [("bitmap", np.uint64, (BITMAP_WORDS,))])
# Largest set size that the boundary between light and heavy sets can take.
LARGEST_LIGHT = 256
# Cost of comparing one member of an inverted list, in written list entries.
COMPARISON_COST = 0.05
# Members of a list that a set is compared with while groups are merged.
NEIGHBOURS = 128
# Lists in which a set looks for its closest partner, in each search that merges groups.
LISTS_ASKED = 8
# Candidate pairs that a task holds before it passes them on.
PAIRS_AT_ONCE = 1 << 20
# Buckets of text keys by which the texts to confirm are picked from the table.
TEXT_BUCKETS = 1 << 20


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets, codes = tx.shingles(tx.words(batch.column("text"), tx.SPACED), batch.num_rows, SHINGLE_WORDS)
    return offsets, np.repeat(np.arange(batch.num_rows), np.diff(offsets)), codes


def _needed(size: np.ndarray) -> np.ndarray:
    """Elements that a set of this size shares with any partner."""
    return -(-size * SIMILAR_PERCENT // 100)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, waiting, size = np.zeros(SLOTS, dtype=np.int64), [], 0
    for whole in batches:
        for batch in tx.slices(whole, "text"):
            waiting.append((_sets(batch)[2] % np.uint64(SLOTS)).astype(np.int32))
            size += len(waiting[-1])
            if size > SLOTS:
                total += np.bincount(np.concatenate(waiting), minlength=SLOTS)
                waiting, size = [], 0
    if waiting:
        total += np.bincount(np.concatenate(waiting), minlength=SLOTS)
    yield from _slot_parts(dict(enumerate(total.reshape(SLOT_PARTS, -1))))


def _slot_parts(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part, counts in parts.items():
        if counts.any():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": pa.array([counts.astype(np.uint32).tobytes()], pa.binary())})


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts[part] = parts.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
    yield from _slot_parts({k: np.minimum(v, 2**32 - 1) for k, v in parts.items()})


def shingle_levels(documents: DataFrame) -> np.ndarray:
    """How frequent the shingles of each slot are, on a logarithmic scale; 0 for one occurrence at most.

    The sketch has a fixed size, whatever the size of the table.
    """
    schema = "part int, counts binary"
    counted = documents.select("text").mapInArrow(_count_slots, schema).repartition(SLOT_PARTS, "part").mapInArrow(_add_parts, schema)
    total = np.zeros((SLOT_PARTS, SLOTS // SLOT_PARTS))
    for part, counts in counted.collect():
        total[part] = np.frombuffer(counts, np.uint32)
    return np.minimum(255, np.round(6 * np.log2(np.maximum(total.ravel(), 1)))).astype(np.uint8)


def _signatures(batches: Iterator[pa.RecordBatch], levels: np.ndarray, usual: float) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in tx.slices(whole, "text"):
            offsets, row, codes = _sets(batch)
            rows, size = batch.num_rows, np.diff(offsets)
            level = levels[(codes % np.uint64(SLOTS)).astype(np.int64)]
            bits = np.zeros((rows, BITMAP_WORDS * 64), dtype=np.uint8)
            slot = row * (BITMAP_WORDS * 64) + (codes >> np.uint64(54)).astype(np.int64)
            bits.ravel()[:] = np.bincount(slot, minlength=bits.size) & 1
            parity = np.packbits(bits, axis=1)
            filled = size > 0
            member = np.zeros(rows, dtype=np.uint64)
            if len(codes):
                member[filled] = np.add.reduceat(tx.mix(codes ^ np.uint64(0xA5A5A5A5)), offsets[:-1][filled])
            order = np.lexsort((codes, level, row))
            rank = np.arange(len(codes)) - offsets[:-1][row]
            first = rank < (size - _needed(size) + 2)[row]
            # Sets that no larger set can be a partner of have only exact copies as partners.
            first &= (size * 100 // SIMILAR_PERCENT > size)[row]
            lists = np.maximum(0, 2.0 ** (level[order][first] / 6) - usual)
            scan = np.bincount(row[first], weights=1 + COMPARISON_COST * lists, minlength=rows)
            chosen = codes[order][first]
            ends = np.concatenate(([0], np.cumsum(np.bincount(row[first], minlength=rows)))) * 8
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(size, pa.int64()),
                    pa.array(member.view(np.int64)),
                    pa.array([p.tobytes() for p in parity], pa.binary()),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(chosen))]),
                    pa.array(scan, pa.float64()),
                ],
                names=["doc_id", "text_key", "n_shingles", "member", "bitmap", "prefix", "scan_cost"],
            )


def light_boundary(signatures: DataFrame) -> int:
    """The set size from which scanning inverted lists costs less than enumerating subsets."""
    sizes = signatures.where(F.col("n_shingles") <= LARGEST_LIGHT).groupBy("n_shingles")
    costs = {r[0]: (r[1], r[2]) for r in sizes.agg(F.sum("scan_cost"), F.sum(F.length("prefix") / 8 * (F.length("prefix") / 8 - 1) / 2)).collect()}
    best, boundary, total = 0.0, 0, 0.0
    for size in sorted(costs):
        scan, subsets = costs[size]
        total += subsets - scan
        if total < best:
            best, boundary = total, size + 1
    return boundary


def _keys(batch: pa.RecordBatch, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of inverted lists and the row of each: subsets of light sets, single elements of heavy sets and of light ones near the boundary."""
    ends, data = tx.string_bytes(batch.column("prefix"))
    ends, codes = ends // 8, np.frombuffer(data, np.uint64)
    size, length = batch.column("n_shingles").to_numpy(), np.diff(ends)
    row = np.repeat(np.arange(batch.num_rows), length)
    rank = np.arange(len(row)) - ends[:-1][row]
    single = (rank < length[row] - 1) & (size[row] * 100 >= boundary * SIMILAR_PERCENT)
    keys, owners = [codes[single]], [row[single]]
    light = size < boundary
    for step in range(1, int(length[light].max(initial=0))):
        one = np.flatnonzero(light[row] & (rank + step < length[row]))
        keys.append(tx.mix(codes[one] * np.uint64(0x9E3779B97F4A7C15) + codes[one + step]))
        owners.append(row[one])
    return np.concatenate(keys), np.concatenate(owners)


def _entries(batches: Iterator[pa.RecordBatch], boundary: int) -> Iterator[pa.RecordBatch]:
    """All entries of inverted lists."""
    for whole in batches:
        for batch in tx.slices(whole, "prefix", KEY_BYTES):
            key, owner = _keys(batch, boundary)
            yield pa.record_batch({"key": pa.array(key.view(np.int64)), "member": pa.array(batch.column("member").to_numpy()[owner])})


def _mark_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots that occur among the keys, as parts of one bit table."""
    marks = np.zeros(KEY_SLOTS, dtype=bool)
    for batch in batches:
        marks[(batch.column(0).to_numpy().view(np.uint64) % np.uint64(KEY_SLOTS)).astype(np.int64)] = True
    for part, bits in enumerate(np.packbits(marks).reshape(SLOT_PARTS, -1)):
        if bits.any():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})


def _any_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts[part] = parts.get(part, np.uint8(0)) | np.frombuffer(bits.as_buffer(), np.uint8)
    for part, bits in parts.items():
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "bits": pa.array([bits.tobytes()], pa.binary())})


def key_table(keys: DataFrame) -> np.ndarray:
    """The slots of the given keys, as a bit table of fixed size.

    The keys are written out first, so that Spark can delete what it shuffled to find them.
    """
    schema, folder = "part int, bits binary", new_work_dir(keys.sparkSession, "near-duplicate-keys")
    marked = staged_at(keys.select("key"), folder).mapInArrow(_mark_keys, schema).repartition(SLOT_PARTS, "part").mapInArrow(_any_part, schema)
    marks = np.zeros((SLOT_PARTS, KEY_SLOTS // 8 // SLOT_PARTS), dtype=np.uint8)
    for part, bits in marked.collect():
        marks[part] = np.frombuffer(bits, np.uint8)
    delete_stage(keys.sparkSession, folder)
    return marks.ravel()


def _is_marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slot = (keys % np.uint64(KEY_SLOTS)).astype(np.int64)
    return (marks[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def _marked_keys(batches: Iterator[pa.RecordBatch], boundary: int, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets that have keys among the marked ones, each with these keys."""
    for whole in batches:
        for batch in tx.slices(whole, "prefix", KEY_BYTES):
            key, owner = _keys(batch, boundary)
            chosen = np.flatnonzero(_is_marked(key, marks))
            chosen = chosen[np.argsort(owner[chosen], kind="stable")]
            counts = np.bincount(owner[chosen], minlength=batch.num_rows)
            ends = np.concatenate(([0], np.cumsum(counts))) * 8
            keys = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(key[chosen])])
            yield pa.record_batch({"member": batch.column("member"), "keys": keys}).filter(pa.array(counts > 0))


def shared_keys(signatures: DataFrame, boundary: int) -> DataFrame:
    """Each set with its keys of inverted lists that hold at least two different sets.

    Most lists hold one set.  They are found by a pre-aggregated pass over all
    keys; a bit table of fixed size then tells nearly all of their keys from the others.
    """
    signed = signatures.where("length(prefix) > 0").select("n_shingles", "member", "prefix")
    keys = signed.mapInArrow(lambda batches: _entries(batches, boundary), "key long, member long").groupBy("key")
    marks = key_table(keys.agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low != high"))
    marked = signed.mapInArrow(lambda batches: _marked_keys(batches, boundary, marks), "member long, keys binary")
    return marked.groupBy("member").agg(F.first("keys").alias("keys"))


def _few_keys(key: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` keys of each row that come first by a hash, so that similar sets keep the same ones."""
    order = np.lexsort((tx.mix(key), row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < most]


def _spread(batches: Iterator[pa.RecordBatch], marks: np.ndarray | None, most: int | None) -> Iterator[pa.RecordBatch]:
    """A row for each key of a set, with the set's other columns; of marked keys or ``most`` keys only, if these are given."""
    for whole in batches:
        for batch in tx.slices(whole, "keys", KEY_BYTES):
            ends, data = tx.string_bytes(batch.column("keys"))
            key, row = np.frombuffer(data, np.uint64), np.repeat(np.arange(batch.num_rows), np.diff(ends) // 8)
            if marks is not None:
                chosen = _is_marked(key, marks)
                key, row = key[chosen], row[chosen]
            if most is not None:
                chosen = _few_keys(key, row, most)
                key, row = key[chosen], row[chosen]
            others = batch.select([name for name in batch.schema.names if name != "keys"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *others.columns], names=["key", *others.schema.names])


def inverted_lists(sets: DataFrame, marks: np.ndarray | None = None, most: int | None = None) -> DataFrame:
    """The entries of inverted lists: ``key`` and the columns of each set but its ``keys``."""
    others = [f for f in sets.schema.fields if f.name != "keys"]
    schema = T.StructType([T.StructField("key", T.LongType()), *others])
    return sets.select(*[f.name for f in others], "keys").mapInArrow(lambda batches: _spread(batches, marks, most), schema)


def _list_parts(batches: Iterator[pa.RecordBatch], marks: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The parts of inverted lists whose sets come together: the sets, each list's key and first entry, and the set of each entry."""
    for whole in batches:
        for batch in tx.slices(whole, "keys", GROUP_KEY_BYTES):
            ends, data = tx.string_bytes(batch.column("keys"))
            key, row = np.frombuffer(data, np.uint64), np.repeat(np.arange(batch.num_rows), np.diff(ends) // 8)
            if marks is not None:
                chosen = _is_marked(key, marks)
                key, row = key[chosen], row[chosen]
            if len(key):
                order = np.argsort(key, kind="stable")
                key, row = key[order], row[order]
                first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
                yield batch, key[first].view(np.int64), first, row


def _list_groups(batches: Iterator[pa.RecordBatch], marks: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The lowest and the highest group in each part of a list."""
    for batch, key, first, row in _list_parts(batches, marks):
        group = batch.column("component").to_numpy()[row]
        low, high = np.minimum.reduceat(group, first), np.maximum.reduceat(group, first)
        keys, groups = np.concatenate([key, key[low != high]]), np.concatenate([low, high[low != high]])
        yield pa.record_batch({"key": pa.array(keys), "component": pa.array(groups)})


def _list_contents(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What tells the parts of lists apart: the lowest set, and a code of all sets if there are more."""
    for batch, key, first, row in _list_parts(batches, marks):
        member = batch.column("member").to_numpy()[row]
        more = np.diff(np.append(first, len(row))) > 1
        code = np.add.reduceat(tx.mix(member.view(np.uint64)), first).view(np.int64)
        keys, members = np.concatenate([key, key[more]]), np.concatenate([np.minimum.reduceat(member, first), code[more]])
        yield pa.record_batch({"key": pa.array(keys), "member": pa.array(members)})


def _list_blocks(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of lists with all that a search needs of their sets, a row each."""
    for batch, key, first, row in _list_parts(batches, marks):
        sets = np.empty(batch.num_rows, SET)
        for name in SET.names[:-1]:
            sets[name] = batch.column(name).to_numpy()
        sets["bitmap"] = np.frombuffer(tx.string_bytes(batch.column("bitmap"))[1], np.uint64).reshape(-1, BITMAP_WORDS)
        yield pa.record_batch({"key": pa.array(key), "sets": _binary(sets[row], np.append(first, len(row)) * SET.itemsize)})


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values.tobytes())])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of sorted blocks, a row each, by ascending size within a list."""
    for batch in _whole_lists(batches):
        ends, data = tx.string_bytes(batch.column("sets"))
        sets, key = np.frombuffer(data, SET), np.repeat(batch.column("key").to_numpy(), np.diff(ends) // SET.itemsize)
        order = np.lexsort((sets["member"], sets["n_shingles"], key))
        key, sets = key[order], sets[order]
        columns = {name: pa.array(np.ascontiguousarray(sets[name])) for name in SET.names[:-1]}
        yield pa.record_batch({"key": pa.array(key), **columns, "bitmap": _binary(sets["bitmap"], np.arange(len(sets) + 1) * BITMAP_WORDS * 8)})


def mixed_blocks(placed: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """The inverted lists that hold different groups, in blocks: ``key, sets``; of marked keys only, if there are marks.

    Takes the sets with their groups, those of a group next to each other.  They share
    most of their lists, so a task passes on a row for each list and not for each
    set in it.  Of lists that hold the same sets, one is kept.
    """
    groups = placed.select("component", "keys").mapInArrow(lambda batches: _list_groups(batches, marks), "key long, component long")
    mixed = key_table(mixed_lists(groups))
    if marks is not None:
        mixed &= marks
    contents = placed.select("member", "keys").mapInArrow(lambda batches: _list_contents(batches, mixed), "key long, member long")
    kept = mixed & key_table(distinct_lists(contents))
    return placed.select(*SET.names, "keys").mapInArrow(lambda batches: _list_blocks(batches, kept), "key long, sets binary")


def distinct_lists(lists: DataFrame) -> DataFrame:
    """The key of one of each group of inverted lists that hold the same sets.

    Near copies share most of their keys, so most lists repeat another one.
    Contents are told apart by their size, ends and a 128-bit hash.
    """
    content = [F.count(F.lit(1)), F.min("member"), F.max("member"), F.bit_xor(F.xxhash64("member")), F.bit_xor(F.xxhash64("member", F.lit(1)))]
    names = ["sets", "lowest", "highest", "hash_one", "hash_two"]
    held = lists.groupBy("key").agg(*[c.alias(name) for c, name in zip(content, names)])
    return held.where("sets > 1").groupBy(*names).agg(F.min("key").alias("key")).select("key")


def mixed_lists(lists: DataFrame) -> DataFrame:
    """The keys of the inverted lists that hold sets of different groups; the others have nothing left to find."""
    return lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")


def asked_lists(lists: DataFrame) -> DataFrame:
    """Mark the lists in which a set looks for its closest partner, as ``asks_0`` and ``asks_1``.

    The lists of a large group of near copies hold nearly the same sets, so a few
    of them tell as much as all.  They are picked by a hash, so that both searches
    of a set with many lists use different ones.
    """
    own = Window.partitionBy("member")
    place = F.row_number().over(own.orderBy(F.xxhash64("key"), "key"))
    placed = lists.withColumns({"place": place, "lists": F.count(F.lit(1)).over(own)})
    return placed.select("key", "member", "n_shingles", (F.col("place") <= LISTS_ASKED).alias("asks_0"), (F.col("place") > F.col("lists") - LISTS_ASKED).alias("asks_1"))


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows so that no list is divided between two batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1], side="left"))
        if cut or (held and held[-1].column("key")[-1].as_py() != key[0]):
            done = [*held, batch.slice(0, cut)]
            yield pa.Table.from_batches(done).combine_chunks().to_batches(max_chunksize=None)[0]
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches(max_chunksize=None)[0]


def _partners(rows: pa.RecordBatch, one: np.ndarray, two: np.ndarray, differ: np.ndarray) -> pa.RecordBatch:
    """Candidate pairs by row number: both sets, their texts' keys and the groups they are in."""
    columns = {"differ": differ}
    for end, at in (("a", one), ("b", two)):
        columns |= {f"{name}_{end}": rows.column(name).to_numpy()[at] for name in ("member", "text_key", "component")}
    return pa.record_batch(columns)


def _once(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """Candidates that several lists of a task bring, once: each pair, or the closest partner of each set."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows > PAIRS_AT_ONCE:
            held = [_fresh(held, every)]
            rows = held[0].num_rows
            if rows > PAIRS_AT_ONCE // 2:
                yield held[0]
                held, rows = [], 0
    if held:
        yield _fresh(held, every)


def _fresh(batches: list[pa.RecordBatch], every: bool) -> pa.RecordBatch:
    pairs = pa.concat_batches(batches)
    one, two, differ = (pairs.column(c).to_numpy() for c in ("member_a", "member_b", "differ"))
    order = np.lexsort((two, differ, one))
    one, two = one[order], two[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (one[1:] != one[:-1]) | (every & (two[1:] != two[:-1]))
    return pairs.take(pa.array(order[fresh]))


def _closest(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """Partners in other groups that a bitmap does not rule out: the closest of each set, or every one.

    Two sets that reach the threshold differ in at most (a + b) * (100 - p) / (100 + p)
    elements, and their bitmaps in no more bits than that.
    """
    for batch in _whole_lists(batches):
        key, size = batch.column("key").to_numpy(), batch.column("n_shingles").to_numpy()
        member, group = batch.column("member").to_numpy(), batch.column("component").to_numpy()
        bitmap = np.frombuffer(tx.string_bytes(batch.column("bitmap"))[1], np.uint64).reshape(-1, BITMAP_WORDS)
        stop = np.searchsorted(key, key, side="right")
        at, step = np.arange(len(key)), 1
        best, partner = np.full(len(key), 1 << 40), np.zeros(len(key), dtype=np.int64)
        while every or step <= NEIGHBOURS:
            # Rows of a list ascend by size: beyond the first partner that is too large, all are.
            at = at[at + step < stop[at]]
            at = at[size[at] * 100 >= size[at + step] * SIMILAR_PERCENT]
            if not len(at):
                break
            one = at[group[at] != group[at + step]]
            differ = np.bitwise_count(bitmap[one] ^ bitmap[one + step]).sum(axis=1, dtype=np.int64)
            possible = differ * (100 + SIMILAR_PERCENT) <= (size[one] + size[one + step]) * (100 - SIMILAR_PERCENT)
            one, differ = one[possible], differ[possible]
            if every:
                swap = member[one] > member[one + step]
                if len(one):
                    yield _partners(batch, np.where(swap, one + step, one), np.where(swap, one, one + step), differ)
            else:
                for x, y in ((one, one + step), (one + step, one)):
                    closer = differ < best[x]
                    best[x[closer]], partner[x[closer]] = differ[closer], y[closer]
            step += 1
        if not every:
            found = np.flatnonzero(best < 1 << 40)
            yield _partners(batch, found, partner[found], best[found])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of pairs of texts whose shingle sets reach the threshold."""
    for whole in batches:
        for batch in tx.slices(whole, "text_a"):
            one, two = (tx.shingles(tx.words(batch.column(c), tx.SPACED), batch.num_rows, SHINGLE_WORDS) for c in ("text_a", "text_b"))
            size_one, size_two = np.diff(one[0]), np.diff(two[0])
            row = np.concatenate([np.repeat(np.arange(batch.num_rows), s) for s in (size_one, size_two)])
            codes = np.concatenate([one[1], two[1]])
            order = np.lexsort((codes, row))
            row, codes = row[order], codes[order]
            both = np.bincount(row[1:][(codes[1:] == codes[:-1]) & (row[1:] == row[:-1])], minlength=batch.num_rows)
            linked = 100 * both >= SIMILAR_PERCENT * (size_one + size_two - both)
            yield batch.select(["component_a", "component_b"]).filter(pa.array(linked))


def each_once(pairs: DataFrame) -> DataFrame:
    """Pairs without their repeats the other way round: two sets are often the closest partners of each other."""
    one, two = (F.struct(F.col(f"text_key_{end}").alias("text_key"), F.col(f"component_{end}").alias("component")) for end in "ab")
    ordered = pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()
    return ordered.select(*[F.col(f"{end}.{name}").alias(f"{name}_{end}") for end in "ab" for name in ("text_key", "component")])


def _confirm(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of candidate pairs; only texts that occur in a pair are shuffled."""
    bucket = lambda c: F.pmod(F.col(c), F.lit(TEXT_BUCKETS)).alias("bucket")
    buckets = keyed.select(F.explode(F.array("text_key_a", "text_key_b")).alias("k")).select(bucket("k")).distinct()
    # At most TEXT_BUCKETS numbers are broadcast.
    picked = texts.withColumn("bucket", bucket("text_key")).join(F.broadcast(buckets), "bucket", "left_semi")
    picked = picked.groupBy("text_key").agg(F.first("text").alias("text"))
    with_texts = keyed.join(picked.toDF("text_key_a", "text_a"), "text_key_a").join(picked.toDF("text_key_b", "text_b"), "text_key_b")
    return with_texts.select("component_a", "component_b", "text_a", "text_b").mapInArrow(_confirmed, "component_a long, component_b long")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``,
    the lowest ``doc_id`` reachable over links between documents.  Words lie
    between white space, with A-Z lower-cased; a text of fewer than five words is
    one shingle.  A null text or one without words is linked with nothing, and its
    component is its own id.  Repeated rows are linked like any two copies; rows
    with a null ``doc_id`` take part, but cannot name a component unless alone.
    Other columns are ignored.
    """
    texts = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), F.col(f"`{text}`").alias("text"))
    levels = shingle_levels(texts)
    usual = 2.0 ** (float(np.median(levels)) / 6) * 1.5
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, member long, bitmap binary, prefix binary, scan_cost double"
    signed = staged(texts.mapInArrow(lambda batches: _signatures(batches, levels, usual), schema), "near-duplicates")
    members = staged(
        signed.where("n_shingles > 0").groupBy("member", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("bitmap").alias("bitmap")),
        "near-duplicates",
    )
    boundary = light_boundary(signed)
    folder = new_work_dir(documents.sparkSession, "near-duplicate-groups")
    sets = staged_at(members.drop("doc_id").join(shared_keys(signed, boundary), "member"), f"{folder}/sets")
    marks = key_table(distinct_lists(inverted_lists(sets.select("member", "keys"))))
    few = inverted_lists(sets.select("member", "n_shingles", "keys"), marks, most=2 * LISTS_ASKED)
    asked = staged_at(asked_lists(few), f"{folder}/asked-lists")
    groups = members.select("member", F.col("member").alias("component"))
    ends = ["text_key_a", "component_a", "text_key_b", "component_b"]
    schema = "differ long, member_a long, text_key_a long, component_a long, member_b long, text_key_b long, component_b long"
    for step, every in enumerate((False, False, True)):
        placed = sets.join(groups, "member")
        if every:
            # A large group is divided among several tasks.
            placed = staged_at(placed.repartitionByRange("component", "member").sortWithinPartitions("component", "member"), f"{folder}/placed")
            lists = mixed_blocks(placed, marks).repartition("key").sortWithinPartitions("key")
            pairs = lists.mapInArrow(lambda batches: _once(_closest(_listed(batches), True), True), schema)
        else:
            entries = asked.where(f"asks_{step}").select("key", "member").join(placed.drop("keys"), "member")
            lists = entries.repartition("key").sortWithinPartitions("key", "n_shingles", "member")
            pairs = lists.select("key", *SET.names).mapInArrow(lambda batches: _once(_closest(batches, False), False), schema)
        if every:
            pairs = pairs.drop("differ").distinct()
        else:
            pairs = each_once(pairs.groupBy("member_a").agg(F.min_by(F.struct(*ends), F.struct("differ", "member_b")).alias("closest")).select("closest.*"))
        # Links join whole groups, so each search adds to a graph of the groups that are left.
        pairs = staged_at(pairs, f"{folder}/pairs-{step}")
        linked = connected_components(_confirm(pairs, texts), "component_a", "component_b").toDF("component", "linked")
        groups = groups.join(linked, "component", "left").select("member", F.coalesce("linked", "component").alias("component"))
        groups = staged_at(groups, f"{folder}/groups-{step}")
        for done in (f"pairs-{step}", f"groups-{step - 1}"):
            delete_stage(documents.sparkSession, f"{folder}/{done}")
    for done in ("asked-lists", "sets", "placed"):
        delete_stage(documents.sparkSession, f"{folder}/{done}")
    named = members.join(groups, "member")
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(lowest, "component").select("member", "n_shingles", "component_id")
    answer = signed.select("doc_id", "n_shingles", "member").join(named, ["member", "n_shingles"], "left")
    return answer.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    hand_over_small_batches(spark)
    return near_duplicate_groups(table_scan(spark, tables_dir, "documents"))
