"""Near duplicates against all pairs by brute force."""

import random

import numpy as np
import pytest

from chargeflow.llm.near_duplicates import least_difference, near_duplicate_components, outline

SCHEMA = "doc_id long, text string, component string"


def runs(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts):
    sets = [runs(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(a), root(i)) for i, a in enumerate(sets)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d", "a b c d"]
    passage = rng.choices(words, k=60)
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 8, 30, 80]))
        if rng.random() < 0.4:
            base = passage + base
        for _ in range(rng.randrange(1, 9)):  # drifting copies: neighbours alike, ends not
            base = list(base)
            if rng.random() < 0.7:
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = near_duplicate_components(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(texts)


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicate_components(spark.createDataFrame([(None, "a", "x"), (3, "a", "x"), (3, "a", "x")], SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, None), (3, 3), (3, 3)]


def test_rows_that_all_occur_twice_are_linked_like_single_ones(spark):
    # Only 3 and 4 are alike. Their rare run is also in 1, and 1, 2 and 4 share another one.
    texts = {1: "s c p i b i b a e w", 2: "i b a e w", 3: "z s c p i b a e", 4: "z s c p i b a e w",
             11: "c p i b i", 12: "p i b i b", 13: "i b i b a", 14: "b i b a e"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] * 2, SCHEMA).coalesce(1)
    found = near_duplicate_components(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == sorted([(i, 3 if i == 4 else i) for i in texts] * 2)


def test_outlines_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for n, m, shared in [(0, 3, 0), (1, 1, 1), (40, 33, 30), (500, 620, 490), (900, 900, 0), (5000, 60, 60)]:
        runs = rng.integers(0, 2**63, n + m - shared, dtype=np.int64).astype(np.uint64)
        a, b = runs[:n], runs[n - shared:]
        found = least_difference(outline(a), outline(b))
        assert found <= n + m - 2 * shared
        if n == m == 900:
            assert found > (n + m) / 4  # unlike sets of one size look unlike
