"""SentencePiece ids of whole texts by rounds of merges on flat symbol arrays.

A byte-pair model joins the neighbouring symbols whose union is its best piece, the
leftmost first, until no union is a piece.  Here the symbols of many words lie in one
array.  Each round finds every word's best pair, joins it wherever it stands in the
word, and closes the gaps; words without a pair leave the array.

The model must be a byte-pair model with byte fallback and without symbols of the
user's own.  Its pieces are in the order in which training made them, so that a union
never beats the pair it was made from; that allows all places of a pair in one round.
Pieces of nothing but spaces are the exception, and are made one at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: A text may be cut before a space that follows another character, if no piece reaches over such a place.
WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
#: Characters of a text that are split into words at once, and of the new words that are merged at once.
BLOCK_CHARS = 1 << 20
#: Words whose ids a task remembers, and the longest of them.
MEMORY_WORDS, LONGEST_REMEMBERED = 250_000, 64
#: Documents that go in and out at once.
BLOCK_ROWS = 500
NO_PAIR = np.iinfo(np.int32).max
IDS = "doc_id long, ids binary"
TEXTS = "doc_id long, ids binary, decoded string"


class Merges:
    """Encodes texts exactly as the library does, without sampling."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(len(library))
                  if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        symbols = {library.id_to_piece(i): i for i in normal}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in symbols)
        # Spaces join from the left up to the longest piece of them, so that a long run falls into such pieces.
        run = max((len(piece) for piece in symbols if not piece.strip(SPACE)), default=1)
        self.word = re.compile(f"{SPACE}{{{run}}}(?={SPACE}{{{run}}})|{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.spaces = np.array([i for i in normal if not library.id_to_piece(i).strip(SPACE)])
        # Characters that occur only inside of pieces are symbols too, behind the model's own.
        for letter in sorted(set("".join(symbols)) - set(symbols)):
            symbols[letter] = len(library) + len(symbols)
        self.size = max(symbols.values(), default=0) + 1
        # Any other character stands for itself and never merges.
        self.of_char = np.arange(0x110000) + self.size
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = symbol
        self.char_of = np.zeros(self.size, np.int64)
        self.char_of[self.of_char[self.of_char < self.size]] = np.flatnonzero(self.of_char < self.size)

        better = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in normal}, reverse=True))}
        pairs = sorted((symbols[piece[:k]] * self.size + symbols[piece[k:]], better[library.get_score(i)], i)
                       for i in normal for piece in [library.id_to_piece(i)] for k in range(1, len(piece))
                       if piece[:k] in symbols and piece[k:] in symbols)
        self.pairs, self.ranks, self.unions = (np.array([row[k] for row in [*pairs, (1 << 62, NO_PAIR, 0)]]) for k in range(3))
        self.ranks = self.ranks.astype(np.int32)
        self.bytes = np.array([library.piece_to_id(f"<0x{value:02X}>") for value in range(256)])
        self.memory: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair's union, the smaller the better, and its symbol."""
        wanted = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_PAIR), self.unions[at]

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The final symbols of all words in order, and the word that each belongs to."""
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), list(map(len, words)))
        done = []
        rank, union = self._pairs(symbols, np.r_[symbols[1:], -1])
        rank[np.r_[word[1:] != word[:-1], True][:len(rank)]] = NO_PAIR
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            at = np.flatnonzero((rank == best) & (best < NO_PAIR))
            # Of places that overlap, every second one from the left is joined; of spaces, a word's first place.
            runs = np.flatnonzero(np.r_[True, np.diff(at) > 1][:len(at)])
            joined = (np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 0
            joined &= ~np.isin(union[at], self.spaces) | np.r_[True, word[at[1:]] != word[at[:-1]]][:len(at)]
            at = at[joined]
            symbols[at] = union[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            finished = best == NO_PAIR
            done.append((word[finished], symbols[finished]))
            stay &= ~finished
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, rank, union, changed = (x[stay] for x in (symbols, word, rank, union, changed))
            # Only pairs with a new symbol on either side have another union than before.
            changed = np.flatnonzero(changed | np.r_[changed[1:], False][:len(changed)])
            right = np.minimum(changed + 1, len(symbols) - 1)
            rank[changed], union[changed] = self._pairs(symbols[changed], symbols[right])
            rank[changed[(right == changed) | (word[right] != word[changed])]] = NO_PAIR
        owner, found = (np.concatenate([x[k] for x in done] or [np.zeros(0, np.int64)]) for k in range(2))
        order = np.argsort(owner, kind="stable")
        return found[order], owner[order]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word; characters that are no piece become their UTF-8 bytes."""
        found, owner = self.merged(words)
        unknown = found >= len(self.library)
        letters = np.where(found < self.size, self.char_of[np.minimum(found, self.size - 1)], found - self.size)[unknown]
        width = np.ones(len(found), np.int64)
        width[unknown] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        ids = np.repeat(found, width)
        ids[np.repeat(unknown, width)] = self.bytes[np.frombuffer(
            letters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.cumsum(np.bincount(owner, width, len(words)).astype(np.int64)) * 4
        data = ids.astype("<u4").tobytes()
        return (data[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist()))

    def _blocks(self, texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
        """The texts' words in blocks of bounded size, each list with the row it belongs to."""
        rows, words, held = [], [], 0
        for row, text in enumerate(texts):
            text, start = self.library.normalize(text), 0
            while start < len(text):
                cut = WORD_START.search(text, start + BLOCK_CHARS) if self.by_word else None
                end = cut.start() if cut else len(text)
                rows.append(row)
                words.append(self.word.findall(text, start, end) if self.by_word else [text])
                held += end - start
                start = end
                if held >= BLOCK_CHARS:
                    yield rows, words
                    rows, words, held = [], [], 0
        yield rows, words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian 32-bit numbers, each between the model's begin and end id."""
        parts = [[self.library.bos_id().to_bytes(4, "little")] for _ in texts]
        for rows, lists in self._blocks(texts):
            if len(self.memory) > MEMORY_WORDS:
                # The most frequent words are mostly those that came first.
                self.memory = dict(islice(self.memory.items(), MEMORY_WORDS // 2))
            new = list(set().union(*lists).difference(self.memory))
            self.memory.update(zip(new, self._encode_words(new)))
            for row, words in zip(rows, lists):
                parts[row].append(b"".join(map(self.memory.__getitem__, words)))
            for word in new:
                if len(word) > LONGEST_REMEMBERED:
                    del self.memory[word]
        end = self.library.eos_id().to_bytes(4, "little")
        return [b"".join([*part, end]) for part in parts]


@cache
def merges(model: bytes) -> Merges:
    """The encoder of a Python worker, which keeps its memory from task to task."""
    return Merges(model)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that a task holds few texts with their ids at a time."""
    return (batch.slice(start, BLOCK_ROWS) for batch in batches for start in range(0, batch.num_rows, BLOCK_ROWS))


def encode_texts(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``doc_id, ids`` of every document: its ids with begin and end id, as little-endian 32-bit numbers.

    ``model`` is the path of a SentencePiece model.  Null texts are empty and have
    only the two ids.  Repeated rows and rows without a doc_id are encoded like all
    others; other columns are left out.  No documents give no rows.
    """
    with open(model, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = merges(content.value).encode
        for part in _parts(batches):
            ids = encode([text or "" for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.col(text).cast("string").alias("text")).mapInArrow(encoded, IDS)


def decode_ids(rows: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` with the text that the library's own decoder makes of the ids."""
    with open(model, "rb") as file:
        content = rows.sparkSession.sparkContext.broadcast(file.read())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = SentencePieceProcessor(model_proto=content.value).decode
        for part in _parts(batches):
            texts = [decode(np.frombuffer(value.as_py(), "<u4").tolist()) for value in part.column("ids")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return rows.select("doc_id", "ids").mapInArrow(decoded, TEXTS)
