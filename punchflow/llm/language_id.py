"""Language of a text by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its most frequent letter n-grams.  The
filters are stored bit-sliced: a slot holds one bit per language, so that one
lookup returns every language that contains an n-gram.  A text's score for a
language is the number of its n-grams found there, less the number that the
filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join, encoded, text_blocks

LENGTHS = (3, 5)
SLOT_BITS = 18
#: Odd multipliers, one for each of a filter's hash functions.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
UNDETERMINED = "und"

#: ASCII bytes that are no letters count as white space; bytes of other letters stay.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def ngrams(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of lower-case texts as numbers, and where each text's begin; one starts at every byte."""
    data = LETTERS[np.frombuffer(b" ".join([*pieces, b" " * length]), np.uint8)].astype(np.uint64)
    starts = np.cumsum([0, *(len(piece) + 1 for piece in pieces[:-1])])
    size = starts[-1] + len(pieces[-1]) + 1
    code = np.full(size, length, np.uint64)
    for place in range(length):
        code = code << np.uint64(8) | data[place:place + size]
    return code, starts


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``slots[w, s]`` holds the bits of languages ``64 w`` to ``64 w + 63``."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], members: list[tuple[int, int]]) -> LanguageFilters:
        """Filters that hold the ``(language's place, n-gram)`` members."""
        slots = np.zeros((-(-len(languages) // 64) or 1, 1 << SLOT_BITS), np.uint64)
        if members:
            place, code = np.array(members, np.int64).T
            for multiplier in MULTIPLIERS:
                slot = code.view(np.uint64) * multiplier >> np.uint64(64 - SLOT_BITS)
                np.bitwise_or.at(slots, (place // 64, slot.astype(np.int64)), np.uint64(1) << (place % 64).astype(np.uint64))
        return cls(languages, slots)

    def _bits(self, language: int) -> tuple[np.ndarray, np.uint64]:
        return self.slots[language // 64], np.uint64(language % 64)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language the n-grams found, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros((len(texts), 1))
        for rows, pieces in text_blocks(texts):
            for length in LENGTHS:
                code, starts = ngrams(pieces, length)
                np.add.at(total, (rows, 0), np.diff(np.r_[starts, len(code)]))
                slots = [(code * m >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for m in MULTIPLIERS]
                for word, sliced in enumerate(self.slots):
                    found = sliced[slots[0]] & sliced[slots[1]]
                    for bit in range(min(64, len(self.languages) - 64 * word)):
                        here = (found >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
                        np.add.at(hits, (rows, 64 * word + bit), np.add.reduceat(here, starts, dtype=np.int64))
        filled = [np.mean(slots >> bit & np.uint64(1)) for slots, bit in map(self._bits, range(len(self.languages)))]
        by_chance = np.array(filled) ** len(MULTIPLIERS)
        return np.maximum(hits - total * by_chance, 0) / np.maximum(1 - by_chance, 1e-9)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 1000,
                    ngrams_per_language: int = 20_000) -> LanguageFilters:
    """Filters of each language's most frequent n-grams.

    They are counted in at most ``rows_per_language`` different texts of each language,
    the same ones on every run.  Rows without a language or text teach nothing.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.lower(text).alias("text")).where(
        "lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    # Copies are told by their hashes, so that only the sample's texts are moved.
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = counted_for_join(rows.select("lang", "hash").distinct().withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= rows_per_language).select("lang", "hash"))
    sample = rows.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = encoded(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
                for _, pieces in text_blocks(texts):
                    for length in LENGTHS:
                        code, times = np.unique(ngrams(pieces, length)[0], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code)), pa.array(code.view(np.int64)),
                                                          pa.array(times)], names=["lang", "code", "times"])

    counts = sample.select("lang", "text").mapInArrow(counted, "lang string, code long, times long").groupBy(
        "lang", "code").agg(F.sum("times").alias("times"))
    often = Window.partitionBy("lang").orderBy(F.desc("times"), "code")
    top = counts.withColumn("place", F.row_number().over(often)).where(F.col("place") <= ngrams_per_language)
    members = top.select("lang", "code").toPandas()
    languages = sorted(set(members["lang"]))
    places = members["lang"].map({lang: place for place, lang in enumerate(languages)})
    return LanguageFilters.of(languages, list(zip(places.tolist(), members["code"].tolist())))


def identify_language(documents: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``doc_id, language, score``: the language whose filter explains most of each text.

    The score is that language's share of all languages' finds, 0 to 1.  A text
    that is null or has no letter gets ``und`` and 0, and so does every text if no
    language was learned.  Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    has_letter = F.col(text).cast("string").rlike(r"\p{L}")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            judge = np.asarray(batch.column("text").is_valid()) & bool(known.languages)
            names, score = np.full(len(judge), UNDETERMINED, object), np.zeros(len(judge))
            if judge.any():
                found = known.scores(encoded(batch.column("text").filter(pa.array(judge))))
                names[judge] = np.array(known.languages, object)[found.argmax(axis=1)]
                score[judge] = found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "language", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.when(has_letter, F.col(text))).alias("text")
                            ).mapInArrow(judged, "doc_id long, language string, score double")
