"""A prefix tree of all conversations, built as one double-array trie for each range of them.

Equal conversations are counted first.  The distinct ones are dealt out by ranges of their
turns, so that conversations with a common beginning lie together and a beginning that very
many share is split.  Each task packs its range into a trie over dense turn ids: the child of
state ``s`` by turn ``t`` is ``BASE[s] + t``, and is valid if ``CHECK`` has ``s`` there.

Only nodes on the first and the last path of a range can belong to other ranges too.  Their
figures are added up over all ranges.  What neighbouring ranges both counted lies on the common
beginning of the last path of one and the first path of the next, and is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join, text_of, words_of

#: A turn's bytes in a path: a digest of role and text, and the number of words in the text.
TURN = np.dtype([("digest", "S16"), ("words", ">u4")])
#: Turns of distinct conversations in one trie, on average, and conversation ids joined into one text.
TRIE_TURNS, JOINED_IDS = 1 << 18, 4096
#: Places that are tried for a node with several children before they go to the end.
TRIED_PLACES = 64
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
PART = f"{NODE}, first binary, last binary"


def turn_key(role: Column, text: Column) -> Column:
    """A turn as 40 hexadecimal digits, equal for turns with equal role and text; null is empty."""
    role, text = text_of(role), text_of(text)
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)),
                    F.lpad(F.hex(F.size(words_of(text))), 8, "0"))


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of every conversation: its turns' keys in order of ``turn``, null first.

    Turns with the same number are in order of their keys.  Rows without a conv_id take no part.
    """
    listed = F.sort_array(F.collect_list(F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key"))))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(listed.getField("key").alias("turns"))


class DoubleArray:
    """BASE and CHECK, growing as nodes come in level by level; state 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check, self.free = np.zeros(1, np.int64), np.full(1, -1), 1

    def _reserve(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base, self.check = np.r_[self.base, np.zeros(more, np.int64)], np.r_[self.check, np.full(more, -1)]

    def add(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Adds children, ascending in parent and label, and returns their states; parents are new here."""
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        count = np.diff(np.r_[first, len(parents)])
        for at, size in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            self._place(parents[at], labels[at:at + size])
        lone = first[count == 1]
        self._reserve(self.free + 2 * len(lone))
        places = self.free + np.flatnonzero(self.check[self.free:] < 0)
        if len(places) < len(lone):
            places = np.r_[places, np.arange(len(self.check), len(self.check) + len(lone) - len(places))]
            self._reserve(len(self.check) + len(lone))
        places = places[:len(lone)]
        self.base[parents[lone]] = places - labels[lone]
        self.check[places] = parents[lone]
        return self.base[parents] + labels

    def _place(self, parent: int, labels: np.ndarray) -> None:
        """Finds a base that leads all children of one node to free places."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        spread = labels - labels[0]
        self._reserve(self.free + TRIED_PLACES + int(spread[-1]) + 1)
        starts = self.free + np.flatnonzero(self.check[self.free:self.free + TRIED_PLACES] < 0)
        self._reserve(self.free + TRIED_PLACES + int(spread[-1]) + 1)
        fits = (self.check[starts[:, None] + spread] < 0).all(axis=1)
        start = int(starts[fits.argmax()]) if fits.any() else int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self._reserve(start + int(spread[-1]) + 1)
        self.base[parent] = start - labels[0]
        self.check[start + spread] = parent


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path, the empty one included."""
    sums, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, TURN.itemsize):
        keys.append(sums.digest())
        sums.update(path[at:at + TURN.itemsize])
    return keys


def trie_nodes(paths: list[bytes], counts: list[int], firsts: list[int], ends: list[str]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of distinct paths in ascending order, and one row with its first and last path."""
    turns = np.frombuffer(b"".join(paths), TURN)
    _, seen, label = np.unique(turns["digest"], return_index=True, return_inverse=True)
    label = np.argsort(np.argsort(seen))[label]  # in order of appearance, so that siblings are close
    length = np.array([len(path) // TURN.itemsize for path in paths])
    start = np.cumsum(length) - length
    trie, state, levels, words = DoubleArray(), np.zeros(len(paths), np.int64), [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    alive = np.arange(len(paths))
    visits = [(alive, state.copy())]
    for depth in range(int(length.max())):
        alive = alive[length[alive] > depth]
        parent, turn = state[alive], label[start[alive] + depth]
        new = np.r_[True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])]
        order = np.lexsort((turn[new], parent[new]))
        states = trie.add(parent[new][order], turn[new][order])
        levels.append(states)
        words.append(turns["words"][start[alive] + depth][new][order].astype(np.int64))
        state[alive] = trie.base[parent] + turn
        visits.append((alive, state[alive]))

    size = len(trie.check)
    n_convs, n_children, n_leaves, saved = (np.zeros(size, np.int64) for _ in range(4))
    first, ended = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
    count, least = np.array(counts), np.array(firsts)
    for rows, states in visits:
        np.add.at(n_convs, states, count[rows])
        np.minimum.at(first, states, least[rows])
    ended[state] = np.arange(len(paths))
    for depth in range(len(levels) - 1, -1, -1):
        states = levels[depth]
        n_leaves[states] += n_children[states] == 0
        saved[states] += (n_convs[states] - 1) * words[depth]
        if depth:
            for total, part in ((n_children, 1), (n_leaves, n_leaves[states]), (saved, saved[states])):
                np.add.at(total, trie.check[states], part)

    shared, keys = np.full(size, -1), []
    for path in (0, len(paths) - 1):
        rows = [0]
        for turn in label[start[path]:start[path] + length[path]].tolist():
            rows.append(int(trie.base[rows[-1]]) + turn)
        shared[rows] = np.arange(len(keys), len(keys) + len(rows))
        keys += prefix_keys(paths[path])

    def picked(values: list, at: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.array(values, kind).take(pa.array(at, mask=at < 0))

    for depth, states in enumerate(levels):
        parent = np.maximum(trie.check[states], 0)
        known = pa.array(first[parent], mask=np.full(len(states), depth == 0))
        yield from pa.Table.from_arrays(
            [pa.array(first[states]), pa.array(np.full(len(states), depth)), known]
            + [pa.array(x[states]) for x in (n_convs, n_children, n_leaves, saved)]
            + [picked(ends, ended[states], pa.string()), picked(keys, shared[states], pa.binary()),
               picked(keys, shared[parent] if depth else np.array([-1]), pa.binary()),
               pa.nulls(len(states), pa.binary()), pa.nulls(len(states), pa.binary())],
            [field.split()[0] for field in PART.split(", ")]).to_batches(1 << 16)
    yield pa.RecordBatch.from_pylist([{"first": paths[0], "last": paths[-1]}], PART_SCHEMA)


NODE_SCHEMA = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                         for name, kind in (field.split() for field in NODE.split(", "))])
PART_SCHEMA = NODE_SCHEMA.append(pa.field("first", pa.binary())).append(pa.field("last", pa.binary()))


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One trie of a task's rows; a path's ids may come in several rows and are digested as they pass."""
    paths, counts, firsts, ends, sums = [], [], [], [], None
    for batch in batches:
        for path, count, first, ids in zip(*(batch.column(k).to_pylist() for k in ("path", "n", "first", "ids"))):
            if paths and path == paths[-1]:
                sums.update(b",")
                counts[-1] += count
                firsts[-1] = min(first, firsts[-1])
            else:
                if sums:
                    ends.append(sums.hexdigest())
                sums = hashlib.sha256()
                paths.append(path)
                counts.append(count)
                firsts.append(first)
            sums.update(ids.encode())
    if paths:
        yield from trie_nodes(paths, counts, firsts, [*ends, sums.hexdigest()])


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes off what two neighbouring ranges both counted on their common beginning."""
    for batch in batches:
        for last, following in zip(batch.column("last").to_pylist(), batch.column("following").to_pylist()):
            ours, theirs = np.frombuffer(last, TURN), np.frombuffer(following, TURN)
            size = min(len(ours), len(theirs))
            differ = np.flatnonzero(ours["digest"][:size] != theirs["digest"][:size])
            common = int(differ[0]) if len(differ) else size
            words = np.r_[0, ours["words"][:common].astype(np.int64)]
            rest = np.cumsum(words[::-1])[::-1]
            leaf = -int(common == len(ours))
            yield pa.RecordBatch.from_pylist(
                [{"depth": depth, "n_convs": 0, "n_children": -int(depth < common), "n_leaves": leaf, "saved_tokens": int(rest[depth]),
                  "key": key} for depth, key in enumerate(prefix_keys(last[:common * TURN.itemsize]))], NODE_SCHEMA)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, with figures of its subtree.

    ``conversations`` has a distinct ``conv_id`` and its ``turns`` as keys (``turn_lists``);
    no turns or null make it end at the root.  A node has ``conv_id``, its smallest member;
    ``depth``; ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``
    below or at it; ``saved_tokens``, the words that its members need not repeat, over its subtree;
    and ``ends_sha256``, the digest of the ids that end at it.  No conversations give no nodes.
    """
    paths = conversations.select("conv_id", F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), "")).alias("path"))
    part = F.floor(F.col("conv_id") / JOINED_IDS)
    distinct = paths.groupBy("path", part.alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")).checkpoint()
    turns = distinct.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    ranges = max(conversations.sparkSession.sparkContext.defaultParallelism, turns // TURN.itemsize // TRIE_TURNS)
    parts = distinct.repartitionByRange(ranges, "path").sortWithinPartitions("path", "part").mapInArrow(_tries, PART).checkpoint()

    # One row for each range, not for each conversation.
    following = F.lead("first").over(Window.orderBy("first"))
    edges = parts.where("first is not null").select("last", following.alias("following")).where("following is not null")
    shared = parts.where("key is not null").drop("first", "last").union(edges.mapInArrow(_counted_twice, NODE))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = counted_for_join(shared.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(name).alias(name) for name in sums),
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")))

    def finished(nodes: DataFrame, parent: str) -> DataFrame:
        return nodes.select("conv_id", "depth", F.expr(parent).cast("long").alias("parent_conv_id"), *sums,
                            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))

    own = parts.where("key is null and first is null")
    columns = ["conv_id", "depth", *sums, "ends_sha256", "parent_key"]
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = own.where("parent_key is not null").select(columns).union(shared.where("parent_key is not null").select(columns))
    return finished(own.where("parent_key is null"), "parent_conv_id").union(
        finished(shared.where("parent_key is null"), "null")).union(finished(below.join(above, "parent_key"), "above"))
