"""Text quality by the votes of the nearest labelled texts in a latent-semantic space.

A text becomes a TF-IDF vector over hashed letter trigrams, with its share of
repeated words beside them, which is projected on the leading singular vectors of
the labelled sample.  The labelled vectors are
broadcast, and every document is compared with all of them by blocked matrix
products.  The closest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import encoded, text_blocks

#: Hashed trigrams; two more columns count the words and those that repeat the word before.
TERMS = 2046
COLUMNS = TERMS + 2
#: Documents projected and compared at once.
BLOCK_ROWS = 256


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of each text's trigrams by hash, of its words, and of words that repeat the word before."""
    counts = np.zeros((len(texts), COLUMNS), np.float32)
    for rows, pieces in text_blocks(texts):
        data = np.frombuffer(b"".join([*pieces, b"  "]), np.uint8).astype(np.uint32)
        code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(8)
        term = (code % np.uint32(TERMS)).astype(np.int64)
        ends = np.cumsum([len(piece) for piece in pieces])
        for row, piece, end in zip(rows, pieces, ends.tolist()):
            counts[row] += np.bincount(term[end - len(piece):end], minlength=COLUMNS)
            words = piece.split()
            counts[row, TERMS:] += len(words), sum(map(eq, words, words[1:]))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit TF-IDF rows, followed by the share of repeated words."""
    repeated = counts[:, -1:] / np.maximum(counts[:, -2:-1], 1)
    return np.hstack([_unit(np.log1p(counts[:, :TERMS]) * weights), repeated])


@dataclass
class LabelledSpace:
    """Term weights, the latent axes, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, seed: int = 7) -> LabelledSpace:
        """The space of labelled term counts, by a randomised singular value decomposition."""
        weights = np.log((1 + len(counts)) / (1 + (counts[:, :TERMS] > 0).sum(axis=0))).astype(np.float32) + 1
        rows = _weighted(counts, weights)
        basis = np.random.default_rng(seed).standard_normal((rows.shape[1], dimensions + 10), np.float32)
        for _ in range(4):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        axes = basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T[:, :dimensions]
        return cls(weights, axes, _unit(rows @ axes), labels.astype(np.float32))

    def votes(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """For each text the labels of its nearest neighbours, averaged by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = _unit(_weighted(counts, self.weights) @ self.axes) @ self.vectors.T
        top = np.argpartition(-near, min(neighbours, near.shape[1]) - 1, axis=1)[:, :neighbours]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                  rows_per_label: int = 800, dimensions: int = 48) -> LabelledSpace:
    """The labelled space from at most ``rows_per_label`` documents of label 0 and as many of label 1.

    They are the same ones on every run.  Rows whose label is neither 0 nor 1 teach nothing.
    """
    picked = [labels.where(F.col(label) == value).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows_per_label) for value in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # no more than twice rows_per_label rows

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [row.astype(np.uint32).tobytes() for row in term_counts(encoded(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("label"), pa.array(counts, pa.binary())],
                                             names=["_id", "label", "counts"])

    rows = documents.join(sample, documents["doc_id"] == sample["_id"]).select(
        "_id", "label", F.col(text).cast("string").alias("text")).mapInArrow(counted, "_id long, label int, counts binary")
    found = rows.toPandas().sort_values(["_id", "label", "counts"])
    counts = np.frombuffer(b"".join(found["counts"]), np.uint32).reshape(-1, COLUMNS).astype(np.float32)
    return LabelledSpace.of(counts, found["label"].to_numpy(), dimensions)


def score_quality(documents: DataFrame, space: LabelledSpace, text: str = "text", neighbours: int = 15) -> DataFrame:
    """``doc_id, score``: how much of its neighbours' votes each document gets for label 1, 0 to 1.

    Null and empty texts are compared like any other; without labelled texts every
    score is 0.5.  Repeated rows stay repeated and other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(space)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                score = shared.value.votes(term_counts(encoded(part.column("text"))), neighbours)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score, pa.float64())],
                                                 names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
                            ).mapInArrow(voted, "doc_id long, score double")
