"""Hard negatives for anchor vectors: rows of another label that score almost as high as a positive.

The search keeps a summary of each vector: the mean and the deviation of each of its
segments.  For two segments of n components, n times the product of the means, plus or
minus the product of the deviations, bounds the inner product.  Rows whose bounds can't
reach what an anchor needs are passed over, first by long segments, then by short ones;
only the others are scored exactly.

Anchors lie in files in the session's shared folder.  Every task reads them block by
block for its own rows, so that neither anchors nor rows are ever held whole anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchflow.llm.files import new_folder, opened

#: Components become whole numbers by this factor, within this limit, so that scores are exact.
SCALE, LARGEST = 256, 1 << 20
#: Segments of a vector's summary, from coarse to fine; a level that passes over less than this share of pairs rests.
LEVELS, LEAST_PASSED = (2, 8), 0.2
#: Rows and queries that a task compares at once, and bytes of rows that it holds.
BLOCK_ROWS, BLOCK_QUERIES, HELD_BYTES = 8192, 512, 1 << 25
HITS = "anchor long, place int, id long, score long"


def whole_vectors(rows: DataFrame, id: str, vector: str, label: str) -> DataFrame:
    """``id, label, vector`` of the rows that take part, components as whole numbers: floor(256 * x).

    Rows without an id, a label or a vector, and vectors with a null or non-finite
    component take no part.  Components beyond 4,096 count as 4,096.
    """
    x = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * SCALE))).cast("int"))
    return rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))


def matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means times the root of the segment's length, and deviations, so that both just multiply."""
    cut = np.linspace(0, vectors.shape[1], segments + 1).astype(int)[:-1]
    size = np.diff([*cut, vectors.shape[1]])
    if not size.all():
        return vectors, np.zeros_like(vectors)
    mean = np.add.reduceat(vectors, cut, axis=1) / size
    rest = vectors - np.repeat(mean, size, axis=1)
    return mean * np.sqrt(size), np.sqrt(np.add.reduceat(rest * rest, cut, axis=1))


class Best:
    """The ``most`` best rows of each query of a block, among the rows seen so far.

    A query takes rows with the same label as its own (or another one), another id,
    and a score from ``low`` to ``high``.  Rows come in ascending order of id, so that
    of equal scores the first one stays.
    """

    def __init__(self, queries: pa.RecordBatch, width: int, same_label: bool, most: int) -> None:
        self.vectors, self.same_label, self.most = matrix(queries.column("vector"), width), same_label, most
        self.anchor, self.place, self.label, self.low, self.high = (
            queries.column(name).to_numpy() for name in ("anchor", "place", "label", "low", "high"))
        self.summaries = [summary(self.vectors, segments) for segments in LEVELS]
        self.scores = np.full((len(self.anchor), most), -np.inf)
        self.ids = np.zeros((len(self.anchor), most), np.int64)
        self.resting = [False] * len(LEVELS)

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list) -> None:
        need = np.maximum(self.low, np.nextafter(self.scores[:, -1], np.inf))[:, None]
        possible = ((self.label[:, None] == labels) == self.same_label) & (self.anchor[:, None] != ids)
        rows, asked = np.arange(len(ids)), np.arange(len(self.anchor))
        for level, ((mean, deviation), (its_mean, its_deviation)) in enumerate(zip(self.summaries, summaries)):
            if self.resting[level] or not possible.any():
                continue
            middle, spread = mean[asked] @ its_mean[rows].T, deviation[asked] @ its_deviation[rows].T + 1
            before = np.count_nonzero(possible)
            possible &= (middle + spread >= need[asked]) & (middle - spread <= self.high[asked, None])
            self.resting[level] = np.count_nonzero(possible) > (1 - LEAST_PASSED) * before
            left, kept = possible.any(axis=1), possible.any(axis=0)
            asked, rows, possible = asked[left], rows[kept], possible[left][:, kept]
        scores = self.vectors[asked] @ vectors[rows].T
        one, other = np.nonzero(possible & (scores >= need[asked]) & (scores <= self.high[asked, None]))
        self._add(asked[one], ids[rows[other]], scores[one, other])

    def _add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        held = np.repeat(changed, self.most)
        query, ids = np.r_[held, query], np.r_[self.ids[changed].ravel(), ids]
        scores = np.r_[self.scores[changed].ravel(), scores]
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.most
        self.ids[query[top], place[top]], self.scores[query[top], place[top]] = ids[top], scores[top]

    def hits(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.anchor[query], self.place[query], self.ids[query, place],
                                   self.scores[query, place].astype(np.int64))], ["anchor", "place", "id", "score"])


def best_rows(rows: DataFrame, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor, place, id, score, rank`` of each query's ``most`` best rows: by score, of equal ones the smallest id.

    A query is one of an anchor's: ``anchor, place, label, vector, low, high``, where the last two bound
    the score.  ``rows`` are whole vectors.
    """
    folder = new_folder(rows.sparkSession, "queries")
    queries.write.mode("append").parquet(folder)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_BYTES:
                yield from compared(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from compared(pa.Table.from_batches(held))

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by("id").combine_chunks()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        vectors = matrix(table["vector"].combine_chunks())
        files, path = opened(folder)
        for file in sorted(info.path for info in files.get_file_info(fs.FileSelector(path)) if info.path.endswith(".parquet")):
            with files.open_input_file(file) as source:
                for block in pq.ParquetFile(source).iter_batches(BLOCK_QUERIES):
                    width = max(vectors.shape[1], int(block.column("vector").value_lengths().to_numpy(zero_copy_only=False).max(initial=0)))
                    if width > vectors.shape[1]:
                        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                    best = Best(block, width, same_label, most)
                    start, end = 0, 64
                    # Few rows at first: their scores spare many of the later ones.
                    while start < len(ids):
                        part = vectors[start:end]
                        best.see(ids[start:end], labels[start:end], part, [summary(part, segments) for segments in LEVELS])
                        start, end = end, end + min(end, BLOCK_ROWS)
                    yield best.hits()

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(searched, HITS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``rows`` are whole vectors (``id, label, vector``).  An anchor's positives are its
    best other rows of the same label.  For each of them, the negatives are the best rows
    of other labels that score no more than it, and at least ``least_percent`` of it.
    Equal scores go by the smaller id.  Of anchors that share an id, the one with the
    smallest label and vector counts; other rows with a repeated id each count.  Positives
    with a negative score have no negatives.  Without anchors or rows the result is empty.
    """
    rows = rows.checkpoint()
    anchors = rows.where(is_anchor).groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "anchor", "row.*").checkpoint()
    alike = best_rows(rows, anchors.select("*", F.lit(0).alias("place"), F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")),
                      same_label=True, most=positives)
    alike = alike.where("score >= 0").select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive"),
                                             F.col("score").alias("positive_score")).checkpoint()
    high = F.col("positive_score")
    windows = alike.join(anchors, "anchor").select(
        "anchor", "place", "label", "vector", F.expr(f"({least_percent} * positive_score + 99) div 100").cast("double").alias("low"),
        high.cast("double").alias("high"))
    return best_rows(rows, windows, same_label=False, most=negatives).join(alike, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
