"""Links and components of embeddings against all pairs by brute force."""

import numpy as np
import pytest

from chargeflow.llm.embedding_duplicates import near_duplicate_embeddings

SCHEMA = "vec_id long, label int, embedding array<float>, row int"


def expected(rows):
    """Per row (n_links, smallest vec_id reachable)."""
    places = [i for i, (vec_id, label, v, _) in enumerate(rows)
              if vec_id is not None and label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    n_links, parent = [0] * len(rows), {r[0]: r[0] for r in rows}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for label in {rows[i][1] for i in places}:
        own = [i for i in places if rows[i][1] == label]
        points = np.array([rows[i][2] for i in own], dtype=np.float32).astype(float)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        linked = points @ points.T >= 0.93
        np.fill_diagonal(linked, False)
        for i, row in zip(own, linked):
            n_links[i] = int(row.sum())
            for k in np.flatnonzero(row):
                low, high = sorted((root(rows[i][0]), root(rows[own[k]][0])))
                parent[high] = low
    return [(r[0], n, root(r[0]), root(r[0]) == r[0]) for r, n in zip(rows, n_links)]


def found(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted((tuple(r) for r in near_duplicate_embeddings(table).collect()), key=str)


def test_links_equal_brute_force(spark):
    rng, rows = np.random.default_rng(3), []
    for _ in range(150):
        base = rng.normal(size=20)
        for copy in range(rng.integers(1, 6)):  # from equal to barely alike
            rows.append((len(rows) * 3 + 5, int(rng.integers(0, 2)), (base + rng.normal(size=20) * 0.12 * copy).tolist(), 0))
    rows += [(r[0] + 1, r[1], r[2], 0) for r in rows[:40]]  # equal vectors
    odd = [None, [], [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [1.0] * 19]
    rows += [(100_000 + i, 1, v, 0) for i, v in enumerate(odd)]
    rows += [(None, 1, rows[0][2], 0), (100_100, None, rows[0][2], 0), rows[3], rows[3]]
    assert found(spark, rows) == sorted(expected(rows), key=str)


def test_a_group_of_copies_longer_than_one_block(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=8)
    rows = [(i, 1, (base * (1 + i % 7) + rng.normal(size=8) * 0.02).tolist(), 0) for i in range(9000)]
    rows += [(9000 + i, 1, rng.normal(size=8).tolist(), 0) for i in range(300)]
    n_links = {r[0]: r[1:] for r in found(spark, rows)}
    points = np.array([r[2] for r in rows], dtype=np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    counts = (points @ points.T >= 0.93).sum(axis=1) - 1
    assert [n_links[i][0] for i in range(len(rows))] == counts.tolist()
    assert all(n_links[i][1:] == (0, i == 0) for i in range(9000))


@pytest.mark.parametrize("rows", [[], [(1, 1, None, 0)]])
def test_tables_without_vectors(spark, rows):
    assert found(spark, rows) == [(1, 0, 1, True)] * len(rows)
