"""Hard negatives against a plain search over all rows."""

import math
import random

from pyspark.sql import functions as F

from punchflow.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, id string, score string"


def found(spark, rows, **settings):
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], ROWS)
    vectors = hard_negatives.whole_vectors(table, "vec_id", "embedding", "label")
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("id") % 10 == 0, **settings).collect())


def expected(rows, positives=5, negatives=5):
    valid = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in valid:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, its) for i, other, its in valid if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [row for row in scored if row[2] != label and -80 * score <= -100 * row[0] <= -100 * score]
            out += [(anchor, positive, rank + 1, i, -score, -its) for rank, (its, i, _) in enumerate(fitting[:negatives])]
    return sorted(out)


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 7)
    pick = random.Random(5)
    # Vectors near few centres, so that summaries pass over many of them; a third are copies of one vector.
    centres = [[pick.choice((-0.5, 0.0, 0.5))] * 4 + [pick.choice((-0.5, 0.5))] * 8 for _ in range(6)]
    rows = []
    for i in range(600):
        vector = [0.25] * 12 if i % 3 == 0 else [x + pick.randint(-20, 20) / 256 for x in pick.choice(centres)]
        rows.append((i, vector, pick.randrange(3)))
    assert found(spark, rows) == expected(rows) != []
    assert found(spark, rows, positives=2, negatives=9) == expected(rows, 2, 9)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0], 1), (2, [0.9, 0.25, 7.0], 2), (3, [], 2), (4, None, 1), (5, [1.0, None], 1),
            (6, [math.inf, 1.0], 2), (7, [math.nan], 2), (8, [1.0, 0.5], None), (None, [1.0, 0.5], 1), (10, [-1.0, -0.5], 1),
            (20, [0.0, 0.0], 1), (21, [1e30, 0.0], 3)]
    limited = [(i, v and [min(x, 4096.0) if x is not None and x < math.inf else x for x in v], label) for i, v, label in rows]
    assert found(spark, rows) == expected(limited)
    assert found(spark, []) == []


def test_anchor_with_repeated_id_counts_once(spark):
    rows = [(0, [1.0, 0.0], 2), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2)]
    assert [row[:4] for row in found(spark, rows)] == [(0, 1, 1, 2), (0, 1, 2, 2)]
