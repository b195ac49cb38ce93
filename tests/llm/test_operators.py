"""Decontamination, search, mixing, toxicity and archives on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow.llm import decontamination, hamming_search, mixing, toxicity, warc


def test_reordered_benchmark_items_are_found(spark):
    words = [f"w{i}" for i in range(30)]
    item = " ".join(words)
    moved = " ".join(words[15:] + ["and"] + words[:15]).upper()
    texts = [f"before {item}, after", f"x {moved} y", " ".join(words[:12]), None, "", "other words of no item at all"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.coverage, r.n_tiles) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {0: (7, 1.0, 1), 1: (7, 1.0, 2)}
    assert decontamination.find_contamination(docs.limit(0), benchmark).count() == 0


def test_an_item_that_repeats_itself_is_found(spark):
    item = "again " * 12
    docs = spark.createDataFrame([(1, f"so {item} it goes"), (2, "again " * 6)], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in found] == [(1, 7, 1.0)]


def test_search_equals_brute_force(spark):
    rng = random.Random(2)
    codes = {i: rng.choice([rng.randbytes(4), b"\0\0\0\0", b"\0\1\0\0"]) for i in range(300)}
    rows = spark.createDataFrame([*codes.items(), (999, None)], "vec_id long, code binary")
    found = {}
    for r in hamming_search.search_codes(rows, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.vec_id))
    far = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    assert found == {q: sorted((far(codes[q], c), i) for i, c in codes.items() if i != q)[:7] for q in range(0, 300, 20)}


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    code = lambda n: bytes([0, (1 << n) - 1])
    rows = [(0, code(0))] + [(1, code(1))] * 10 + [(2, code(2)), (2, bytes([3, 0])), (3, code(3)), (4, code(4))]
    found = hamming_search.search_codes(spark.createDataFrame(rows, "vec_id long, code binary"), F.col("vec_id") == 0, k=4)
    assert [(r.vec_id, r.distance) for r in found.orderBy("rank").collect()] == [(1, 1), (2, 2), (2, 2), (3, 3)]


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), "w " * rng.randrange(0, 60), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    once, again = (sorted(map(tuple, mixing.mix_sources(d).collect())) for d in (docs, docs.repartition(5)))
    assert once == again
    taken, target, size = {}, {}, {}
    for doc_id, n, source_size, goal, copies, words in once:
        source = rows[doc_id][1]
        assert words == n * copies and 0 <= copies <= 3
        taken[source], target[source], size[source] = taken.get(source, 0) + words, goal, source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_short_documents_make_up_for_a_very_long_one(spark):
    rows = [(10 * s + i, source, "w " * (400 if i == 0 else 7 + 5 * i)) for s, source in enumerate("abcdef") for i in range(10)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for s in range(6):
        own = [r for r in mixed if r.doc_id // 10 == s]
        assert len(own) == 10 and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 12


def test_the_choice_nearer_to_the_target_stands():
    sizes = np.array([100.0, 30.0, 20.0, 3.0])
    # 40 words are wanted of the long document: 30 + 3 * 3 come nearest to them.
    assert mixing.take_up(np.zeros(4, dtype=int), sizes, 0, 0.4, 3).tolist() == [0, 1, 0, 3]
    # Alone, a document is taken if more than half of it is wanted.
    assert [mixing.take_up(np.zeros(1, dtype=int), sizes[:1], 0, f, 3).tolist() for f in (0.4, 0.6)] == [[0], [1]]


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 800, "c": 270})


def test_toxicity_is_learned_from_document_labels(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choices([f"word{chr(97 + i)}" for i in range(20)], k=8))
    rows = []
    for i in range(400):
        sentences = [plain() for _ in range(4)]
        if i % 5 == 0:  # made-up insult
            sentences[i % 4] += " grumbleton"
        rows.append((i, ". ".join(sentences), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic").where("doc_id < 300"))
    unseen = docs.where("doc_id >= 300").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], docs.schema))
    for r in unseen.select("doc_id", "text", "toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect():
        assert (r.t.score >= toxicity.THRESHOLD) == bool(r.toxic)
        assert [("grumbleton" in r.text[s.start:s.start + s.length]) for s in r.t.sentences] == [True] * r.toxic


def test_archives_give_back_every_page(spark, scratch):
    large = "é" * 700
    pages = [(1, "http://a.example/\r\nx", large), (2, None, large), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", large + "!")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), scratch)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 2) if i == 1 else ("response", None) for i in range(1, 7)}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert bytes(found[page_id].payload) == (b"" if page_id == 1 else data)


def test_pages_without_an_id_keep_their_payload(spark, scratch):
    pages = [(None, "u", "long " * 300), (None, None, "short"), (4, "u", "long " * 300), (3, "u", "long " * 300), (4, "u", "long " * 300)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_records(index).collect())
    assert found == [(0, "response", None, 5), (0, "response", None, 1500), (3, "revisit", 4, 1500), (4, "response", None, 1500), (4, "response", None, 1500)]
