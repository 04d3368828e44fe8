"""Benchmark passages in a corpus, found by their rare words and judged by word order.

1. Terms are counted in all documents.
2. A text is cut into overlapping stretches of three times an item's length.  A stretch
   that has enough of the item's words has at least ``RARE_HITS`` of its rarest ones,
   whatever else was put in, left out or changed.  So only the rarest words are looked
   up, and no stretch that the next step would accept is passed over.
3. A stretch counts if the item's words appear in it in their order: most of them (a
   copy), or many of them together with the item's answer (a paraphrase).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import InitVar, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join, encoded, text_of
from punchflow.llm.word_terms import TERM_BITS, word_terms

TERMS = 1 << TERM_BITS
#: Stretches begin at every item's length from a text's start and are so many times as long.
STRETCH = 3
#: How many of an item's rarest words a stretch must have: more of them are looked up, and fewer stretches compared.
RARE_HITS = 4
#: Shares of an item's words that a copy holds in order, and a paraphrase that also has the answer.
COPY, PARAPHRASE = 0.8, 0.6
ANSWER_WORDS = 5
#: Items with fewer words say too little to be recognised.
LEAST_WORDS = 5
#: Items that are compared, and broadcast, at once.
ITEMS_AT_ONCE = 5000
BLOCK_TEXTS = 200
FOUND = "doc_id long, item_id long, share double, kind string, text_hash long"


def term_counts(documents: DataFrame, text: str = "text") -> np.ndarray:
    """How often every hashed term occurs in all documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                terms, _ = word_terms(encoded(batch.column(0).slice(start, BLOCK_TEXTS)))
                total += np.bincount(terms, minlength=TERMS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    counts = documents.select(F.lower(text_of(F.col(text)))).mapInArrow(counted, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toPandas()  # one row for each hashed term at most
    total = np.zeros(TERMS, np.int64)
    total[counts["term"].to_numpy(np.int64)] = counts["n"]
    return total


def common_in_order(item: list[int], words: list[int]) -> int:
    """The length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for at, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << at
    whole = (1 << len(item)) - 1
    row = whole
    for word in words:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & whole
    return len(item) - row.bit_count()


def _contains(words: list[int], run: list[int]) -> bool:
    return any(words[at:at + len(run)] == run for at in range(len(words) - len(run) + 1))


@dataclass
class Benchmark:
    """Items with their answers and rarest words, ready to search documents."""

    ids: list[int]
    items: list[list[int]]
    answers: list[list[int]]
    counts: InitVar[np.ndarray]

    def __post_init__(self, counts: np.ndarray) -> None:
        self.sizes = np.array([len(item) for item in self.items])
        needed = np.ceil(PARAPHRASE * self.sizes - 1e-9).astype(np.int64)
        self.hits = np.minimum(RARE_HITS, needed)
        # At most size - needed words are missing, so of size - needed + hits words at least ``hits`` are there.
        looked_up = (self.sizes - needed + self.hits).tolist()
        rarest = sorted({(term, place) for place, item in enumerate(self.items)
                         for term in sorted(item, key=lambda term: (counts[term], term))[:looked_up[place]]})
        terms, self.holders = np.array(rarest, np.int64).T
        self.first = np.searchsorted(terms, np.arange(TERMS + 1))

    def candidates(self, terms: np.ndarray, starts: np.ndarray) -> list[tuple[int, int, int]]:
        """``(text, item's place, stretch's start)`` of all stretches that may have enough of an item's words."""
        count = self.first[terms + 1] - self.first[terms]
        at = np.repeat(np.arange(len(terms)), count)
        holder = self.holders[self.first[terms[at]] + np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)]
        text = np.searchsorted(starts, at, "right") - 1
        size = self.sizes[holder]
        last = np.maximum(-(-(starts[text + 1] - starts[text]) // size) - STRETCH, 0)
        owner = text * len(self.items) + holder
        stretch = (at - starts[text]) // size - np.arange(STRETCH)[:, None]
        inside = (stretch >= 0) & (stretch <= last)
        keys, hits = np.unique(np.broadcast_to(owner, stretch.shape)[inside] << 32 | stretch[inside], return_counts=True)
        text, holder = np.divmod(keys >> 32, len(self.items))
        near = hits >= self.hits[holder]
        text, holder, stretch = text[near], holder[near], keys[near] & 0xFFFFFFFF
        return list(zip(text.tolist(), holder.tolist(), (starts[text] + stretch * self.sizes[holder]).tolist()))

    def search(self, texts: list[bytes]) -> dict[tuple[int, int], tuple[float, str]]:
        """``(text, item's place)`` of the items that texts hold, with the share of words in order and the kind."""
        terms, starts = word_terms(texts)
        found: dict[tuple[int, int], tuple[float, str]] = {}
        for text, place, start in self.candidates(terms, starts):
            item, answer = self.items[place], self.answers[place]
            before = found.get((text, place), (0.0, ""))[0]
            if before == 1:
                continue
            stretch = terms[start:min(start + STRETCH * len(item), starts[text + 1])].tolist()
            share = common_in_order(item, stretch) / len(item)
            if share > before and (share >= COPY or share >= PARAPHRASE and _contains(stretch, answer)):
                found[text, place] = share, "copy" if share >= COPY else "paraphrase"
        return found


def _text_hash(doc_id: Column, text: Column) -> Column:
    """What tells documents without a doc_id apart; null for the others."""
    return F.when(doc_id.cast("long").isNull(), F.xxhash64(text_of(text)))


def contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", answer: str | None = None) -> DataFrame:
    """``doc_id, item_id, share, kind`` for every document that holds a benchmark item.

    ``share`` is how much of the item's words a stretch of the document has in their
    order.  Words between them do not count, up to as many as the item has.
    Without an ``answer`` column an item's last words stand for its answer.  Case
    and punctuation do not count.  Null and empty texts hold nothing, and items of
    fewer than ``LEAST_WORDS`` words are not looked for.  Rows may repeat.
    """
    return _held(documents, benchmark, text, answer).drop("text_hash")


def _held(documents: DataFrame, benchmark: DataFrame, text: str = "text", answer: str | None = None) -> DataFrame:
    """The rows of ``contaminated`` with the ``text_hash`` of documents that have no doc_id."""
    session = documents.sparkSession

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for name in ("text", "answer"):
                terms, starts = word_terms(encoded(batch.column(name)))
                columns.append(pa.array([terms[a:b].tolist() for a, b in zip(starts, starts[1:])], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), *columns], names=["item_id", "terms", "answer"])

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower(text_of(F.col(text))).alias("text"),
                             F.lower(text_of(F.col(answer) if answer else F.lit(""))).alias("answer")).mapInArrow(
        numbered, "item_id long, terms array<int>, answer array<int>").where(F.size("terms") >= LEAST_WORDS).distinct().checkpoint()
    found = session.createDataFrame([], FOUND)
    parts = -(-items.count() // ITEMS_AT_ONCE)
    if not parts:
        return found
    counts = term_counts(documents, text)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("terms"), F.lit(parts)) == part).orderBy("item_id", "terms").collect()
        if not rows:
            continue
        searched = session.sparkContext.broadcast(Benchmark(
            [r["item_id"] for r in rows], [r["terms"] for r in rows],
            [r["answer"] or r["terms"][-ANSWER_WORDS:] for r in rows], counts))

        def search(batches: Iterator[pa.RecordBatch], searched=searched) -> Iterator[pa.RecordBatch]:
            known = searched.value
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_TEXTS):
                    ids = batch.column("doc_id").slice(start, BLOCK_TEXTS).to_pylist()
                    found = known.search(encoded(batch.column("text").slice(start, BLOCK_TEXTS)))
                    hashes = batch.column("text_hash").slice(start, BLOCK_TEXTS).to_pylist()
                    rows = [(ids[text], known.ids[place], *how, hashes[text]) for (text, place), how in found.items()]
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                                     names=["doc_id", "item_id", "share", "kind", "text_hash"])

        lower = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(text_of(F.col(text))).alias("text"),
                                 _text_hash(F.col("doc_id"), F.col(text)).alias("text_hash"))
        found = found.unionByName(lower.mapInArrow(search, FOUND))
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged.

    Documents without a doc_id are told apart by their texts.
    """
    held = counted_for_join(_held(documents, benchmark).select(
        F.col("doc_id").alias("_held"), F.col("text_hash").alias("_text_hash")).distinct())
    same = documents["doc_id"].cast("long").eqNullSafe(held["_held"]) & _text_hash(
        documents["doc_id"], documents["text"]).eqNullSafe(held["_text_hash"])
    return documents.join(held, same, "left_anti")
