"""Stages of the corpus pipeline on rows with missing and repeated ids, made up for the tests."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


def test_each_row_is_mixed_by_itself(spark):
    rows = [(None, "a", f"missing id {i}") for i in range(40)] + [(7, "a", f"repeated id {i}") for i in range(40)]
    rows += [(8, "a", "same row")] * 20 + [(100 + i, "b", "word " * 30) for i in range(40)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    copies = Counter((r.doc_id, r.source, r.text) for r in mixed)
    # Source a has 280 words and b 1,200: a is taken three times, its most, and b fills up the rest.
    assert {k: n for k, n in copies.items() if k[1] == "a"} == {k: 3 * n for k, n in Counter(rows).items() if k[1] == "a"}
    assert all(r.copy <= 3 for r in mixed)
    assert abs(sum(len(r.text.split()) for r in mixed) - 1480) <= 30


def test_a_repeated_row_stays_once(spark):
    rows = [(1, "a", "one two three")] * 3 + [(1, "a", "another text"), (2, "a", "one two three"), (None, "a", "x"), (None, "a", "x")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, kept)) == {(1, "a", "one two three"): 1, (1, "a", "another text"): 1, (None, "a", "x"): 2}


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, "a", f"x {item}"), (None, "a", "clean"), (5, "a", item), (5, "a", "clean too"), (5, "b", None), (6, "b", ""), (7, None, item)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/docs")
    kept = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{scratch}/docs"), scratch).collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if item not in (r[2] or ""))


def test_toxic_documents_go_and_private_data_is_masked(spark, scratch):
    # Made-up insults in every fifth document; labels exist for all of them.
    rows = [(i, "a", f"some plain words {i % 7}. and more of them {i % 3}" + " you grumbleton" * (i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "a", "plain words"), (401, "a", None)], SCHEMA)
    spark.createDataFrame([(r[0], int(r[0] % 5 == 0)) for r in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch).collect()}
    assert kept == {r[0] for r in rows if r[0] % 5} | {None, 401}

    private = spark.createDataFrame([(1, "write to ann@example.com now", 9), (2, None, 0)], "doc_id long, text string, n_chars int")
    masked = {r.doc_id: r for r in corpus_pipeline.mask_private(spark, private, "").collect()}
    assert "ann@" not in masked[1].text and masked[1].n_chars == len(masked[1].text) and len(masked) == 2
