"""Prefix nodes of conversations against a plain dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from punchflow.llm import conversation_tries
from punchflow.llm.conversation_tries import prefix_nodes, turn_lists

TURNS = "conv_id long, turn long, role string, text string, key string, depth string"


def nodes(spark, rows):
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS)
    return sorted(tuple(r) for r in prefix_nodes(turn_lists(table)).collect())


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {conv: tuple(row[1:] for row in sorted(found)) for conv, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * len(node[-1][1].split() if node else ())
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(paths[conv]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda row: row[:2])


@pytest.mark.parametrize("trie_turns", [1 << 18, 40])
def test_equals_plain_tree(spark, monkeypatch, trie_turns):
    """Also with so many small tries that common beginnings reach over several of them."""
    monkeypatch.setattr(conversation_tries, "TRIE_TURNS", trie_turns)
    monkeypatch.setattr(conversation_tries, "JOINED_IDS", 16)
    pick = random.Random(7)
    rows = []
    for conv in range(400):
        size = 4 if conv % 3 == 0 else pick.randint(1, 7)
        said = ["same words"] * 4 if conv % 3 == 0 else [pick.choice(("yes", "no, not at all", "well")) for _ in range(size)]
        rows += [(conv * 5, turn, pick.choice("ab") if conv % 3 else "a", text) for turn, text in enumerate(said)]
    assert nodes(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 1, None, None), (1, 2, "user", ""), (2, 1, "user", "first"), (None, 1, "user", "x"),
            (3, 1, "user", "first"), (3, 2, "", ""), (-4, 5, "user", "word " * 50_000), (9, 0, "user first", ""), (9, 0, "user first", "")]
    assert nodes(spark, rows) == expected(rows)
    assert nodes(spark, []) == []


def test_conversation_without_turns_ends_at_the_root(spark):
    found = prefix_nodes(spark.createDataFrame([(4, []), (5, None)], "conv_id long, turns array<string>")).collect()
    assert [tuple(r) for r in found] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]
