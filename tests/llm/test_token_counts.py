"""Edit-aware token counts against encoding the whole edited text."""

import random

from pyspark.sql import functions as F

from chargeflow.llm.token_counts import _encoding, count_after_edits, read_ranks, token_tree


def test_counts_after_edits_equal_a_full_encoding(spark):
    ranks, rng = read_ranks(), random.Random(4)
    encoding = _encoding(ranks)
    pieces = [" ", "  ", "\n", "word", "é", "'s", "12", "...", " the", " a", "😀", "_", " ", "don't "]
    prose = lambda n: "".join(rng.choices(pieces, [9, 1, 1, 5, 1, 1, 1, 1, 9, 9, 1, 1, 1, 1], k=n))
    rows, wanted = [(0, None, None), (1, "", [(0, 5, "new text")]), (2, "x" * 3000, [(10, 20, " ")])], {0: "", 1: "new text", 2: "x" * 10 + " " + "x" * 2980}
    for i in range(3, 200):
        text = new = prose(rng.randrange(1, 900))
        places = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(0, 5)))
        edits = [(a, b, prose(rng.randrange(0, 4))) for a, b in zip(places[0::2], places[1::2])]
        for a, b, put in reversed(edits):
            new = new[:a] + put + new[b:]
        distinct = len({e[0] for e in edits}) == len(edits)
        rows.append((i, text, edits if distinct else []))
        wanted[i] = new if distinct else text
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, end int, text string>>")
    counted = df.withColumn("tree", token_tree(F.col("text"), ranks))
    after = counted.select("doc_id", "text", "tree", count_after_edits(F.col("text"), F.col("tree"), F.col("edits"), ranks).alias("a"))
    for r in after.collect():
        assert sum(r.tree.counts) == len(encoding.encode_ordinary(r.text or ""))
        assert r.a.n_tokens == sum(r.a.tree.counts) == len(encoding.encode_ordinary(wanted[r.doc_id])), r.doc_id
        assert sum(r.a.tree.lengths) == len(wanted[r.doc_id])
