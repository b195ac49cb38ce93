"""Benchmark decontamination by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the seeds that pair
the two. Each pair is then tiled: the longest common runs are marked first, none overlaps
another, and their order does not matter, so a reordered passage is covered as fully as
a verbatim one. A document is contaminated when the tiles cover enough of an item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.llm.bit_map import bit_map, marked
from chargeflow.llm.text_hashes import PUNCTUATION, prefix_hashes, range_hashes, run_hashes, word_hashes
from chargeflow.session import work_dir

ship_by_value(__name__)

LEAST_WORDS = 5
LEAST_COVERAGE = 0.6


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (place in item, place in text, length), longest first.

    Runs of the current length are found by comparing Karp-Rabin hashes, and extended.
    The length halves from the item's down to `least`.
    """
    tiles, length = [], max(len(item), least)
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    sums_item, sums_text = prefix_hashes(item), prefix_hashes(text)

    def free_runs(sums, free):
        used = np.concatenate([[0], np.cumsum(~free)])
        starts = np.flatnonzero(used[length:] == used[:-length]) if len(free) >= length else np.array([], dtype=int)
        return starts, range_hashes(sums, starts, starts + length)

    while True:
        (a, hashes_a), (b, hashes_b) = free_runs(sums_item, free_item), free_runs(sums_text, free_text)
        order = np.argsort(hashes_b, kind="stable")
        low, high = (np.searchsorted(hashes_b[order], hashes_a, side) for side in ("left", "right"))
        found = []
        for i, lo, hi in zip(a, low, high):
            for j in b[order[lo:hi]]:
                if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                    continue  # the run that starts one word earlier has this one in it
                n = length
                while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                    n += 1
                found.append((n, i, j))
        for n, i, j in sorted(found, key=lambda t: (-t[0], t[1], t[2])):
            if free_item[i:i + n].all() and free_text[j:j + n].all():
                free_item[i:i + n] = free_text[j:j + n] = False
                tiles.append((int(i), int(j), int(n)))
        # Runs that lost a part to a longer tile are sought again at the same length.
        if not found and length == least:
            return tiles
        if not found:
            length = max(length // 2, least)


def _hashed(rows: DataFrame, key: str, bits: bytes | None) -> DataFrame:
    """Word hashes, distinct seeds and how often each occurs, per row; with `bits`, only rows with a marked seed."""
    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, text in zip(batch["key"], batch["text"]):
                words = word_hashes((text or "").encode(), PUNCTUATION)
                if len(words) < LEAST_WORDS:
                    continue
                seeds = run_hashes(words, LEAST_WORDS)
                if bits is not None:
                    seeds = seeds[marked(bits, seeds)]
                if len(seeds):
                    seeds, times = np.unique(seeds, return_counts=True)
                    out.append((name, words.tobytes(), seeds.view(np.int64).tolist(), times.tolist()))
            yield pd.DataFrame(out, columns=["key", "words", "seeds", "times"])

    kind = dict(rows.dtypes)[key]
    hashed = rows.select(F.col(key).cast("string").alias("key"), "text").mapInPandas(
        hash_rows, "key string, words binary, seeds array<long>, times array<long>")
    return hashed.select(F.col("key").cast(kind).alias(key), "words", "seeds", "times")


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Rows (doc_id, item_id, coverage, n_tiles) of documents that hold `coverage` or more
    of a benchmark item.

    `documents` has doc_id and text, `benchmark` item_id and text. Texts and items of fewer
    than five words, nulls included, match nothing. Of repeated ids the best match counts.
    Empty tables give an empty result. Seeds absent from the benchmark are dropped during
    the scan; the pairing itself is a join, so neither side has to fit in memory.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "decontamination")
    _hashed(benchmark, "item_id", None).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    known = bit_map(items.select(F.explode("seeds").alias("seed")), F.col("seed"))
    _hashed(documents, "doc_id", known).drop("times").write.parquet(f"{folder}/documents")
    hits = spark.read.parquet(f"{folder}/documents")
    seeds = hits.select("doc_id", F.explode("seeds").alias("seed"))
    item_seeds = items.select("item_id", (F.octet_length("words") / 8).alias("n_words"), F.explode(F.arrays_zip("seeds", "times")).alias("s")).select(
        "item_id", "n_words", F.col("s.seeds").alias("seed"), "s.times")
    # Shared seeds that occur c times in the item cover at most c * LEAST_WORDS of its words.
    pairs = seeds.join(item_seeds, "seed").groupBy("doc_id", "item_id", "n_words").agg(
        F.sum("times").alias("shared")).where(F.col("shared") * LEAST_WORDS >= F.col("n_words") * coverage)
    pairs.select("doc_id", "item_id").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    # Most documents share only a stray phrase with the benchmark; their words stay where they are.
    paired = bit_map(pairs, F.xxhash64("doc_id"))

    def in_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[marked(paired, batch["hash"].to_numpy(dtype=np.int64).view(np.uint64)), ["key", "text"]]

    kind = dict(hits.dtypes)["doc_id"]
    likely = hits.select(F.col("doc_id").cast("string").alias("key"), F.xxhash64("doc_id").alias("hash"), F.col("words").alias("text")).mapInPandas(
        in_pairs, "key string, text binary").select(F.col("key").cast(kind).alias("doc_id"), "text")
    texts = pairs.join(likely, "doc_id").join(items.select("item_id", F.col("words").alias("item")), "item_id")

    @F.pandas_udf("coverage double, n_tiles int")
    def tiled(item: pd.Series, text: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(item, text):
            tiles = tile(np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64))
            out.append((sum(t[2] for t in tiles) * 8 / len(a), len(tiles)))
        return pd.DataFrame(out, columns=["coverage", "n_tiles"])

    found = texts.select("doc_id", "item_id", tiled("item", "text").alias("t"))
    return found.groupBy("doc_id", "item_id").agg(F.max("t").alias("t")).where(F.col("t.coverage") >= coverage).select(
        "doc_id", "item_id", "t.coverage", "t.n_tiles")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that hold most of an item of the stored benchmark."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
