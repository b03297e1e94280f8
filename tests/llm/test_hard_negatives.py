"""Hard negatives against a search of all rows for every window, on rows made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from facetspark.llm import hard_negatives as module
from facetspark.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, slot int"
ANCHOR = "vec_id % 10 = 0"


def searched(rows: list[tuple]) -> list[tuple]:
    whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, *_ in rows]
    found = []
    for a, vector, label in whole:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, own) for i, v, own in whole if i != a)
        for score, p, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            found += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(found)


def made(n: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, with labels that often don't fit, and copies under other ids."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.2, (4, 8))
    vectors = [(centres[i % 4] + random.normal(0, 0.05, 8)).tolist() for i in range(n)]
    return [(i, vectors[i // 3 * 3 if i % 5 == 0 else 1 if i % 4 == 0 else i], int(random.integers(3)), 7, 7) for i in range(n)]


def test_equals_a_search_of_every_window(spark, monkeypatch):
    rows = made(300, 1)
    got = lambda: sorted(tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.expr(ANCHOR)).collect())
    expected = searched(rows)
    assert len(expected) > 300 and got() == expected
    monkeypatch.setattr(module, "ANCHORS_AT_ONCE", 8)
    assert got() == expected


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9, 5.0], 2), (2, [0.9, 5.0], 2), (3, [0.5, 0.0], 2), (4, [1.0, 1.0], None), (5, None, 2), (6, [nan, 1.0], 2), (7, [None, 1.0], 2), (None, [1.0, 0.0], 2), (10, [-1.0, 0.0], 2), (20, None, 1)]
    table = spark.createDataFrame([(*r, 7, 7) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(table, F.expr(ANCHOR)).collect())
    assert got == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert hard_negatives(table.limit(0), F.expr(ANCHOR)).count() == 0
