"""Removal of repeated passages against a direct search for every 400-byte string."""

import random
from collections import Counter

from chargeflow.llm.repeated_passages import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, id string"


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def test_kept_bytes_equal_a_direct_search(spark):
    rng = random.Random(3)
    words = ["alpha", "béta", "gamma", "dé", "e", "zeta."]
    prose = lambda n: " ".join(rng.choices(words, k=n) + [str(rng.random())])
    passages = [prose(n) for n in (95, 100, 120, 200, 60)] + [("x" * 399), ("y" * 400), ("z" * 401), "ab" * 300]
    texts = [None, "", "short", *passages[-4:], passages[0], passages[0]]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.randrange(1, 90)) for _ in range(rng.randrange(1, 6))]
        text = "\n".join(parts)
        at = rng.randrange(len(text))
        texts += [text, text[:at] + rng.choice("QX é") + text[at + 1:]][: rng.randrange(1, 3)]
    exact = rng.choices("abcdefgh", k=2000)  # shared strings of exactly 399, 400 and 401 bytes
    texts += ["".join(exact)] + ["<" + "".join(exact[i:i + n]) + ">" for i, n in ((0, 399), (500, 400), (1200, 401))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(rows).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=500))
    rows = remove_repeats(spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, "a", "x")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 1), (1, 0), (1, 0)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
