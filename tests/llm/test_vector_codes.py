"""Vector codes against plain loops over every part and entry, on rows made up for these tests."""

import numpy as np
import pytest

from facetspark.llm.vector_codes import BLOCK, compress_vectors, hilbert_order, nearest, shortlists

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def coded(vectors: dict[int, list[float]], entries: int, rounds: int = 2):
    """Codes, errors and codebooks, one part at a time."""
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in vectors.items()}
    width = -(-max(map(len, whole.values())) // 16)
    parts = {i: np.array(v + [0] * (16 * width - len(v))).reshape(16, width).tolist() for i, v in whole.items()}
    books = [[parts[i][k] for i in sorted(parts)[:entries]] for k in range(16)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for k, book in enumerate(books):
            own: dict[int, list] = {}
            for p in parts.values():
                own.setdefault(best(p[k], book)[1], []).append(p[k])
            books[k] = [[sum(c) // len(c) for c in zip(*own[n], strict=True)] if n in own else e for n, e in enumerate(book)]
    picked = {i: [best(p[k], books[k]) for k in range(16)] for i, p in parts.items()}
    return {i: ("".join(f"{n:02x}" for _, n in x), sum(d for d, _ in x)) for i, x in picked.items()}, books


@pytest.mark.parametrize("entries, spread", [(8, 0.2), (64, 0.2), (5, 3.0)])
def test_codes_equal_a_full_search(spark, entries, spread):
    random = np.random.default_rng(entries)
    centres = random.normal(0, spread, (6, 32))
    vectors = {3 * i: (centres[i % 6] + random.normal(0, spread / 4, 32)).tolist() for i in range(400)}
    # Ties and a vector that is very common.
    vectors |= {3 * i + 1: vectors[0] for i in range(150)}
    rows = spark.createDataFrame([(i, v, i % 3, "x") for i, v in vectors.items()], SCHEMA).repartition(3)
    codes, books = compress_vectors(rows, entries=entries)
    expected, expected_books = coded(vectors, entries)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 16, None, "x"), (1, [0.5] * 16, None, "x"), (2, None, 1, "x"), (3, [nan] + [0.1] * 15, 1, "x"), (4, [inf] * 16, 1, "x"), (5, [None] * 16, 1, "x"), (6, [0.25, -1.0], 2, "x"), (7, [], 2, "x"), (8, [3e38] * 16, 2, "x")]
    codes, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    got = codes.collect()
    assert sorted((r.vec_id, r.label, r.error) for r in got if r.vec_id != 1) == [(6, "2", 0), (7, "2", 0), (8, "2", 0)]
    assert [(r.label, r.error) for r in got if r.vec_id == 1] == [(None, 0)] * 2
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_shortlists_keep_the_nearest_entry():
    random = np.random.default_rng(1)
    points = random.normal(0, 100, (600 * BLOCK, 4)).astype(int)
    blocks = points[hilbert_order(points)].reshape(600, BLOCK, 4)
    entries = random.integers(-300, 300, (64, 4))
    full = ((blocks[:, :, None] - entries) ** 2).sum(axis=3)
    compared = 0
    for which, short in shortlists(blocks.min(axis=1), blocks.max(axis=1), entries):
        entry, gap = nearest(blocks[which], short, entries)
        assert (entry == full[which].argmin(axis=2)).all() and (gap == full[which].min(axis=2)).all()
        compared += len(which) * short.shape[1]
    assert compared < 600 * 64 / 2


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
