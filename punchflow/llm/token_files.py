"""Token ids in files of patched frame-of-reference blocks.

A file holds the ids of documents in ascending doc_id order.  Ids are cut into
blocks.  A block stores its smallest id, and the differences to it in as many bits
as ``PACKED_SHARE`` of them need; the others leave their upper bits in a list of
exceptions.  An index of block starts gives access to any id.

    file:   blocks, block starts, doc_ids, ids per document, footer
    block:  smallest id, bits per value, number of values and exceptions,
            packed values, places of exceptions, their upper bits
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from punchflow.llm.files import new_folder, new_name, opened

BLOCK_IDS = 4096
PACKED_SHARE = 0.9
HEAD, FOOTER = struct.Struct("<IBHH"), struct.Struct("<QQQ4s")
MARK = b"PFR1"
#: Stands for a null doc_id.
NO_ID = -(1 << 63)
#: Pieces of text whose ids a task remembers, the longest of them in characters, and blocks it reads at once.
MEMORY_PIECES = 400_000
LONGEST_KEPT = 100
#: Bytes of text that a task encodes at once.
PORTION_BYTES = 16 << 20
READ_BLOCKS = 256
MANIFEST = "file string, first long, documents long, tokens long"
TOKENS = "doc_id long, start long, ids binary"

#: Pieces that a byte-level tokenizer treats on their own: a run of letters and digits
#: with the white space before it, or what lies between two of these.
FINE_PIECES = re.compile(r"\s?[^\W_]+|(?:\s(?![^\W_])|[^\w\s]|_)+")
WORD = re.compile(r"[^\W_]*")
#: The same for texts with characters that may join a word to its neighbours: pieces end
#: before a space that a visible character follows.
COARSE_PIECES = re.compile(r"(?s:.)[^ ]*(?: (?!\S)[^ ]*)*")
JOINING = "'\x1c\x1d\x1e\x1f"
#: A byte-level tokenizer's own characters for the bytes of a text: visible Latin-1 characters
#: stand for themselves, the others for what follows U+0100, in order.
BYTE_CHARS = {byte: chr(256 + rank) for rank, byte in enumerate([*range(33), *range(127, 161), 173])}


def pack(ids: np.ndarray) -> bytes:
    """One block."""
    low = int(ids.min())
    rest = (ids - low).astype("<u4")
    width = int(np.partition(rest, int(PACKED_SHARE * (len(rest) - 1)))[int(PACKED_SHARE * (len(rest) - 1))]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    upper = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    places = np.flatnonzero(upper)
    return b"".join([HEAD.pack(low, width, len(ids), len(places)), np.packbits(bits, bitorder="little").tobytes(),
                     places.astype("<u2").tobytes(), upper[places].astype("<u4").tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """The ids of one block."""
    low, width, size, exceptions = HEAD.unpack_from(data)
    packed = -(-size * width // 8)
    groups = -(-size // 8)
    # Eight values fill a whole number of bytes, so each place in a group has its own fixed bytes.
    rows = np.zeros((groups, width + 5), np.uint64)
    whole = np.zeros(groups * width, np.uint8)
    whole[:packed] = np.frombuffer(data, np.uint8, packed, HEAD.size)
    rows[:, :width] = whole.reshape(groups, width)
    ids = np.empty((groups, 8), "<u4")
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        value = rows[:, byte].copy()
        for more in range(1, -(-(shift + width) // 8)):
            value |= rows[:, byte + more] << np.uint64(8 * more)
        ids[:, place] = value >> np.uint64(shift) & np.uint64((1 << width) - 1)
    ids = ids.ravel()[:size]
    places = np.frombuffer(data, "<u2", exceptions, HEAD.size + packed)
    ids[places] |= np.frombuffer(data, "<u4", exceptions, HEAD.size + packed + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


class TokenWriter:
    """Writes documents' ids to one file."""

    def __init__(self, out) -> None:
        self.out, self.starts, self.held, self.ids, self.sizes = out, [0], [], [], []
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.sizes.append(len(ids))
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= 64 * BLOCK_IDS:
            self._flush(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, size: int) -> None:
        ids = np.concatenate([np.zeros(0, "<u4"), *self.held])
        for start in range(0, size, BLOCK_IDS):
            block = pack(ids[start:min(start + BLOCK_IDS, size)])
            self.out.write(block)
            self.starts.append(self.starts[-1] + len(block))
        self.held, self.waiting = [ids[size:]], len(ids) - size

    def close(self) -> None:
        self._flush(self.waiting)
        for values, kind in ((self.starts, "<u8"), (self.ids, "<i8"), (self.sizes, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(FOOTER.pack(self.starts[-1], len(self.starts), len(self.ids), MARK))


def read_documents(file) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file with their ids, in order, some blocks at a time."""
    end, blocks, documents, mark = FOOTER.unpack(file.read_at(FOOTER.size, file.size() - FOOTER.size))
    if mark != MARK:
        raise ValueError("this is no token file")
    starts = np.frombuffer(file.read_at(8 * blocks, end), "<u8").tolist()
    doc_ids = np.frombuffer(file.read_at(8 * documents, end + 8 * blocks), "<i8").tolist()
    sizes = np.frombuffer(file.read_at(8 * documents, end + 8 * (blocks + documents)), "<u8").tolist()
    held, waiting, at = [np.zeros(0, "<u4")], 0, 0
    for doc_id, size in zip(doc_ids, sizes):
        while waiting < size:
            until = min(at + READ_BLOCKS, blocks - 1)
            data = memoryview(file.read_at(starts[until] - starts[at], starts[at]))
            held += [unpack(data[a - starts[at]:b - starts[at]]) for a, b in zip(starts[at:until], starts[at + 1:until + 1])]
            waiting, at = sum(map(len, held)), until
        ids = np.concatenate(held) if len(held) > 1 else held[0]
        yield (None if doc_id == NO_ID else doc_id), ids[:size]
        held, waiting = [ids[size:]], len(ids) - size


@cache
def encoder(definition: str) -> Encoder:
    """The encoder of a Python worker, which keeps its memory from task to task."""
    return Encoder(definition)


class Memory(dict):
    """What a function returns for a text, kept for texts that are not long; when full, the half that came first stays."""

    def __init__(self, of: Callable[[str], bytes]) -> None:
        super().__init__()
        self.of = of

    def __missing__(self, text: str) -> bytes:
        found = self.of(text)
        if len(text) <= LONGEST_KEPT:
            if len(self) >= MEMORY_PIECES:
                # The most frequent pieces are mostly those that came first.
                for late in list(islice(self, MEMORY_PIECES // 2, None)):
                    del self[late]
            self[text] = found
        return found


class Encoder:
    """Encodes whole texts with a tokenizer, remembering the ids of frequent pieces.

    Byte-level tokenizers never join a word with the one after the next space, so
    a text's ids are those of its pieces in a row.  Most texts are cut at their spaces
    alone; each different part is then cut further once for a portion of texts.  Other tokenizers get
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        before = re.sub(r"\s", "", str(self.tokenizer.pre_tokenizer))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.joins = re.compile("|".join(map(re.escape, [*JOINING, *(token.content for token in added)]))).search
        self.by_piece = (self.tokenizer.normalizer is None and before.startswith("ByteLevel(add_prefix_space=False")
                         and "use_regex=False" not in before
                         and not any(token.lstrip or token.rstrip or " " in token.content for token in added))
        self.of_word = self.tokenizer.model.tokenize
        self.pieces, self.words = Memory(self._piece), Memory(lambda word: self._piece(f" {word}"))

    def _piece(self, piece: str) -> bytes:
        """The ids of one piece; a byte-level tokenizer takes a word with a space before it as one, so its model suffices."""
        if piece.removeprefix(" ").isalpha():
            chars = piece.replace(" ", BYTE_CHARS[32]) if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_CHARS)
            return array("I", [token.id for token in self.of_word(chars)]).tobytes()
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _by_piece(self, text: str) -> bytes:
        split = COARSE_PIECES if self.joins(text) else FINE_PIECES
        return b"".join(map(self.pieces.__getitem__, split.findall(text)))

    def _after_space(self, part: str) -> bytes:
        """The ids of a space and the part of a text that follows it, up to the next space."""
        if part.isalpha():
            return self.words[part]
        word = WORD.match(part)[0]
        if not word.isalpha() or self.joins(part):
            return self._by_piece(f" {part}")
        return self.words[word] + b"".join(map(self.pieces.__getitem__, FINE_PIECES.findall(part, len(word))))

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; each different part between spaces is looked up once."""
        if not self.by_piece:
            return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        split = pc.split_pattern(texts, " ")
        starts, parts = split.offsets.to_numpy(), split.values.dictionary_encode()
        known, which = parts.dictionary.to_pylist(), parts.indices.to_numpy().astype(np.int64)
        # White space in a row belongs together, so texts that have some are not cut at spaces.
        in_row = np.array([not part or part[0].isspace() for part in known], bool)
        uncut = np.logical_or.reduceat(in_row[which], starts[:-1])
        found = [b"" if skip else self._after_space(part) for part, skip in zip(known, in_row.tolist())]
        # No space comes before a text's first part.
        found += [self._by_piece(texts[row].as_py() if whole else known[first])
                  for row, (first, whole) in enumerate(zip(which[starts[:-1]].tolist(), uncut.tolist()))]
        which[np.repeat(uncut, np.diff(starts))] = len(found)
        which[starts[:-1]] = np.arange(len(known), len(found))
        ids = pa.array([*found, b""], pa.large_binary()).take(pa.array(which))
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, 8 * ids.offset)[starts] // 4
        return np.split(np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1]), ends[1:-1])


def in_portions(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """The texts in order, in slices of about ``PORTION_BYTES``; a longer text may end a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // PORTION_BYTES)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts[start:end]


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, text: str = "text", end_id: int = 0) -> DataFrame:
    """Writes all documents' ids, each document closed by ``end_id``, in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizer's definition.  Returns the manifest
    ``file, first, documents, tokens``, one row for each file; ``first`` is its first
    doc_id.  Null texts are empty, and documents with a null doc_id come first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        encode, files = encoder(definition.value).encode, opened(folder)
        end, name, writer, tokens = np.array([end_id], "<u4"), new_name(".tokens"), None, 0
        for batch in batches:
            if writer is None and batch.num_rows:
                out = files[0].open_output_stream(f"{files[1]}/{name}", compression=None)
                writer = TokenWriter(out)
            if batch.num_rows:
                texts = batch.column("text").fill_null("")
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), chain.from_iterable(map(encode, in_portions(texts)))):
                    writer.add(doc_id, np.concatenate([ids, end]))
                    tokens += len(ids) + 1
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first": writer.ids[0], "documents": len(writer.ids), "tokens": tokens}])

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(written, MANIFEST).checkpoint()


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files: its ids as little-endian 32-bit numbers.

    ``start`` counts the ids of all documents before it, in all files.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = opened(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                rows, held = [], 0
                for doc_id, ids in read_documents(files.open_input_file(f"{path}/{name}")):
                    rows.append((doc_id, start, ids.tobytes()))
                    start += len(ids)
                    held += len(ids)
                    if held >= 1 << 20:
                        yield packed(rows)
                        rows, held = [], 0
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                                          names=["doc_id", "start", "ids"])

    # One row for each file, not for each document.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(manifest.count(), 1)).mapInArrow(read, TOKENS)


def tokenized(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the documents' ids to a new shared folder and reads them back."""
    folder = new_folder(documents.sparkSession, "tokens")
    return read_tokens(write_tokens(documents, tokenizer, folder), folder)
