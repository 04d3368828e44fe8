"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Two fingerprints are linked when they differ in at
most ``max_bits`` bits; the links' connected components are the duplicate groups.

Finding the links needs no comparison of all pairs:

1. Distinct fingerprints are routed by parts of their bits.  Fingerprints within
   ``max_bits`` agree on one of ``max_bits + 1`` disjoint parts, so each link meets
   in at least one route.  A route that holds too many is routed again by parts of
   its remaining bits, until every route fits a task.
2. In a route, fingerprints are sorted by their rank in the Gray sequence, which
   puts codes with few differing bits side by side.  Runs of neighbours become the
   nodes of a tree; a node keeps the bits that all below it share.
3. The tree is joined with itself from the top.  A pair of nodes whose shared bits
   already differ in more than ``max_bits`` places is dropped with all below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join, encoded
from punchflow.llm.components import connected_components

BITS = 64
SEED = 42
FANOUT = 8
#: Fingerprints in one route before it is divided further, and node pairs compared at once.
ROUTE_ROWS = 50_000
PAIR_ROWS = 1_000_000
#: Routes whose codes differ in no more bits than this are small enough in any case.
SMALL_BITS = 16


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words, ASCII letters in lower case; of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(length, len(words)) - 1:].tolist())]


def fingerprint(hashes: list[int]) -> int:
    """The bits set in over half of the hashes; zero without hashes."""
    counts = np.zeros(BITS, np.int64)
    values = np.array(hashes, "<u8")
    for start in range(0, len(values), 1 << 16):
        block = values[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(values), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, code``: each document's fingerprint as a signed 64-bit number; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(shingle_hashes(t, shingle_words)) for t in encoded(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(codes, "<u8").view("<i8"))],
                                             names=["doc_id", "code"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
                            ).mapInArrow(hashed, "doc_id long, code long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _divided(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` even shares of the bits it lacks."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in share.tolist()) for share in np.array_split(free, parts)]


def _gray_rank(code: Column) -> Column:
    """A code's rank in the Gray sequence, shifted so that signed order is the rank's order."""
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code.bitwiseXOR(F.lit(-(1 << (BITS - 1))))


def _routes(codes: DataFrame, max_bits: int, route_rows: int) -> DataFrame:
    """``mask, part, code, id``: each code once for every route it takes."""
    masks = [0]
    open_rows = codes.withColumn("mask", F.lit(0).cast("long"))
    closed: DataFrame | None = None
    while True:
        children = {mask: _divided(mask, max_bits + 1) for mask in masks}
        below = F.create_map(*(F.lit(x) for mask, kids in children.items()
                               for x in (_signed(mask), [_signed(kid) for kid in kids])))
        rows = open_rows.select("code", "id", F.explode(F.element_at(below, F.col("mask"))).alias("mask"))
        rows = rows.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
        masks = sorted({kid for kids in children.values() for kid in kids})
        full = rows.groupBy("mask", "part").count().where(F.col("count") > route_rows).drop("count").checkpoint()
        if full.isEmpty() or min(mask.bit_count() for mask in masks) >= BITS - SMALL_BITS:
            return rows if closed is None else closed.unionByName(rows)
        fits = rows.join(full, ["mask", "part"], "left_anti")
        closed = fits if closed is None else closed.unionByName(fits)
        open_rows = rows.join(full, ["mask", "part"], "left_semi").select("code", "id", "mask")
        masks = [row["mask"] % (1 << BITS) for row in full.select("mask").distinct().collect()]


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + size[i] - 1`` of every i, in a row."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def close_pairs(group: np.ndarray, codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in a group whose codes differ in at most ``max_bits`` bits.

    ``codes`` are in Gray order within each group.  The levels of the index hold
    for each node its shared bits (``mask``), their values and its first child.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), np.arange(len(codes) + 1))]
    owner = group
    while True:
        edge = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(edge, np.diff(np.r_[edge, len(owner)]))
        if not place.any() and len(levels) > 1:
            break
        first = np.flatnonzero(place % FANOUT == 0)
        value, mask, _ = levels[-1]
        agree = ~(np.bitwise_or.reduceat(value, first) ^ np.bitwise_and.reduceat(value, first))
        levels.append((value[first], agree & np.bitwise_and.reduceat(mask, first), np.r_[first, len(owner)]))
        owner = owner[first]
    roots = np.arange(len(owner))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            apart = a != b
            yield a[apart], b[apart]
            continue
        first = levels[level][2]
        size_a, size_b = first[a + 1] - first[a], first[b + 1] - first[b]
        total = np.cumsum(size_a * size_b)
        if total[-1] > PAIR_ROWS and len(a) > 1:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        left = np.repeat(_spans(first[a], size_a), np.repeat(size_b, size_a))
        right = _spans(np.repeat(first[b], size_a), np.repeat(size_b, size_a))
        value, mask, _ = levels[level - 1]
        near = np.bitwise_count((value[left] ^ value[right]) & mask[left] & mask[right]) <= max_bits
        near &= left <= right
        if near.any():
            stack.append((level - 1, left[near], right[near]))


def _lowest_linked(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position the lowest position it is linked to, directly or through others."""
    low = np.arange(size)
    for a, b in pairs:
        while len(a):
            least = np.minimum(low[a], low[b])
            np.minimum.at(low, low[a], least)
            np.minimum.at(low, low[b], least)
            while (deeper := low[low]).tolist() != low.tolist():
                low = deeper
            open_pairs = low[a] != low[b]
            a, b = a[open_pairs], b[open_pairs]
    return low


def links(codes: DataFrame, max_bits: int = 3, route_rows: int = ROUTE_ROWS) -> DataFrame:
    """Edges ``a, b`` between ids that connect all codes within ``max_bits`` of each other.

    ``codes`` has distinct ``code`` values, each with an ``id``.  Within a route the
    edges form a star for each group of linked codes, not all its pairs.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush(rows: np.ndarray) -> pa.RecordBatch:
            route = np.cumsum(np.r_[0, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            low = _lowest_linked(len(rows), close_pairs(route, rows[:, 2].copy().view(np.uint64), max_bits))
            moved = np.flatnonzero(low != np.arange(len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(rows[moved, 3]), pa.array(rows[low[moved], 3])],
                                              names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            rows = np.concatenate(held)
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield flush(rows[:cut])
            held = [rows[cut:]]
        if held:
            yield flush(np.concatenate(held))

    routed = _routes(codes, max_bits, route_rows).select("mask", "part", "code", "id")
    placed = routed.repartition("mask", "part").sortWithinPartitions("mask", "part", _gray_rank(F.col("code")))
    return placed.mapInArrow(searched, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the duplicate group of every document.

    The group is named by the smallest doc_id that links reach.  A null or empty
    text has fingerprint zero and is linked like any other; repeated rows stay
    repeated; an empty table gives no rows.  Other columns are ignored.
    """
    hashed = with_fingerprint(documents, text, shingle_words).checkpoint()
    codes = hashed.groupBy("code").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(links(codes.where("id is not null"), max_bits))
    named = codes.join(groups, F.col("id") == F.col("node"), "left").select(
        "code", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents that name their duplicate group: one of each, the smallest doc_id.

    Columns stay as they are.  Rows that repeat one doc_id stand or go together,
    and rows without a doc_id all stay.
    """
    copies = near_duplicates(documents, shingle_words=shingle_words, max_bits=max_bits)
    dropped = counted_for_join(copies.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")
