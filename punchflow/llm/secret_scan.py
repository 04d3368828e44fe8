"""Secrets in texts, found through a trigram inverted index.

A regular expression can match only texts that hold certain runs of three
characters.  For every rule these are derived from the expression itself, as an
AND of ORs.  Each block of texts is indexed by the trigrams that any rule asks
for; intersecting the postings gives a rule's candidates, and only these are
searched with the expression.  A rule without mandatory trigrams searches all.

Blocks are indexed where they are read: nothing is shuffled, and a lost task
repeats its own block only.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import BLOCK_BYTES, encoded

#: Texts that a part of an expression may stand for before it counts as unknown.
MOST_TEXTS = 64
SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assignments to telling names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that their issuers document.
ISSUED_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + ISSUED_RULES

#: One clause: the trigrams of each text that could stand at a place; one of them must be there whole.
Clause = frozenset[frozenset[bytes]]


def _texts(parsed: Sequence) -> tuple[set[str] | None, list[set[str]]]:
    """What a parsed expression can match, if that is a short list, and the lists of texts it must contain."""
    now: set[str] | None = {""}
    needed: list[set[str]] = []
    exact = True
    for op, arg in parsed:
        inner: list[set[str]] = []
        if op is ops.LITERAL:
            here = {chr(arg)}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
            here = {chr(value) for _, value in arg}
        elif op is ops.SUBPATTERN:
            here, inner = _texts(arg[-1])
        elif op is ops.BRANCH:
            ways = [_texts(way)[0] for way in arg[1]]
            here = None if None in ways else set().union(*ways)
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            here = _texts(arg[2])[0]
            here = None if here is None else here | {""}
        else:
            here = None
        if here is not None and len(now) * len(here) <= MOST_TEXTS:
            now = {a + b for a, b in product(now, here)}
        else:
            exact = False
            needed += [now, *inner]
            now = here if here is not None else {""}
    return (now if exact else None), (needed if exact else [*needed, now])


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that a text must all meet to match; none if any text might.  ASCII letters count in lower case."""
    exact, needed = _texts(_parser.parse(pattern))
    clauses = []
    for texts in [exact] if exact is not None else needed:
        ways = frozenset(frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in (x.encode().lower() for x in texts))
        if all(ways):
            clauses.append(ways)
    return clauses


def _postings(texts: list[bytes], wanted: np.ndarray) -> dict[bytes, set[int]]:
    """For each wanted trigram the texts that hold it, letters in lower case."""
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    found: dict[bytes, set[int]] = defaultdict(set)
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        hits = np.flatnonzero(wanted[code])
        rows = np.searchsorted(starts, hits + at, "right") - 1
        for row, trigram in set(zip(rows.tolist(), code[hits].tolist())):
            found[trigram.to_bytes(3)].add(row)
    return found


def scan(texts: list[bytes], rules: Sequence[Rule], queries: list[list[Clause]], wanted: np.ndarray) -> list[list[tuple]]:
    """The spans ``(start, rule's place, end)`` of each text, in order."""
    postings = _postings(texts, wanted)
    spans: list[list[tuple]] = [[] for _ in texts]
    for place, (rule, query) in enumerate(zip(rules, queries)):
        rows = set(range(len(texts)))
        for clause in query:
            rows &= set().union(*(set.intersection(*(postings.get(t, set()) for t in way)) for way in clause))
        search = re.compile(rule.pattern, re.ASCII).finditer
        for row in rows:
            spans[row] += [(m.start(), place, m.end()) for m in search(texts[row].decode())
                           if len(m[rule.group]) >= rule.least]
    return [sorted(found) for found in spans]


def find_secrets(documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, secrets``: the spans of every document's secrets, by start and then in the rules' order.

    Starts and ends count characters, the end is exclusive, and spans of one kind
    never overlap.  Null and empty texts have none.  Repeated rows stay repeated,
    an empty table gives no rows, and other columns are ignored.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for way in clause for t in way})

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(t) for t in trigrams]] = True
        for batch in batches:
            spans = [[{"kind": rules[place].kind, "start": start, "end": end} for start, place, end in found]
                     for found in scan(encoded(batch.column("text")), rules, queries, wanted)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
                            ).mapInArrow(scanned, f"doc_id long, secrets {SPANS}")
