"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The white space that separates words: the space and the control characters tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bytes of text handled at once by the array code; bounds a task's memory whatever the Arrow batch size.
BLOCK_BYTES = 1 << 20

#: Rows that a join may broadcast: with a few short columns they take some tens of megabytes.
BROADCAST_ROWS = 200_000


def counted_for_join(rows: DataFrame) -> DataFrame:
    """The rows, written once and counted: few are broadcast, so that the texts beside them stay where they are."""
    kept = rows.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def text_of(column: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(column.cast("string"), F.lit(""))


def words_of(column: Column) -> Column:
    """The words of a text in order: its longest runs without white space; null has none."""
    return F.filter(F.split(text_of(column), WHITE_SPACE), lambda word: word != "")


def encoded(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, empty where it is null."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_blocks(texts: list[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in blocks of about ``limit`` bytes, each piece with the row it belongs to.

    A text longer than the limit is spread over several blocks, so that code
    which adds up counts per row needs bounded memory for any length.
    """
    rows: list[int] = []
    pieces: list[bytes] = []
    held = 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text), 1), limit):
            piece = text[start:start + limit]
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= limit:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces
