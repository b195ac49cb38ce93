"""Removal of every byte that lies in a 400-byte string occurring more than once.

Sorting the suffixes of a whole corpus would move every byte many times. Here the starts
of all 400-byte strings are described by few rows, and only starts in doubt are sorted.

1. Each string has an anchor, the 32-byte gram in it with the smallest hash. Equal strings
   have it at the same place, so strings whose anchor gram is unique are unique.
2. Neighbouring starts with one anchor form a block. All its strings contain one core. Two
   blocks equal from end to end make all their strings repeats; different cores make none.
3. Blocks that share a core but not their ends are brought together. There the suffixes at
   their starts are ordered by the polynomial hash of their first 400 bytes, a difference
   of two prefix hashes, and neighbours with equal hashes are verified by a second one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.llm.bit_map import bit_map, marked
from chargeflow.llm.text_hashes import CODES, prefix_hashes, range_hashes
from chargeflow.session import work_dir

ship_by_value(__name__)

LENGTH = 400
GRAM = 32
STEP = 64  # most starts of one block
MEETING_BLOCKS = 4096  # blocks with one core that meet in one task
OTHER_CODES = np.random.default_rng(21).permutation(CODES)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix hashes, the anchor's place for every start of a string, and the gram hashes."""
    sums = prefix_hashes(CODES[np.frombuffer(data, dtype=np.uint8)])
    starts = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(sums, starts, starts + GRAM)
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    ranked = (grams & ~bits) | starts.astype(np.uint64)  # equal grams: the first counts
    width = length - GRAM + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    to_right = np.minimum.accumulate(rows, axis=1).ravel()
    to_left = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(data) - length + 1
    return sums, (np.minimum(to_left[:n], to_right[width - 1: width - 1 + n]) & bits).astype(np.int64), grams


def blocks(data: bytes, known: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Start, number of starts, core hash and full hash of each block with a marked anchor."""
    sums, anchor, grams = anchors(data, length)
    part = (anchor - np.arange(len(anchor))) // STEP
    first = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(part, prepend=-1))
    n_starts = np.diff(np.append(first, len(anchor)))
    kept = marked(known, grams[anchor[first]])
    first, n_starts = first[kept], n_starts[kept]
    core = anchor[first] - part[first] * STEP
    return first, n_starts, range_hashes(sums, core, core + length - STEP + 1), range_hashes(sums, first, first + n_starts - 1 + length)


def repeated_starts(strings: list[bytes], n_starts: np.ndarray, copies: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each block, which of its strings occur elsewhere, among these blocks or in copies."""
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    offset = np.cumsum([0, *map(len, strings)])[:-1]
    owner = np.repeat(np.arange(len(strings)), n_starts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts) + offset[owner]
    one, two = (range_hashes(prefix_hashes(codes[data]), starts, starts + length) for codes in (CODES, OTHER_CODES))
    order = np.lexsort((two, one))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    group = np.cumsum(new) - 1
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = np.bincount(group, copies[owner[order]])[group] > 1
    return np.split(repeated, np.cumsum(n_starts)[:-1])


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[0::2].tolist(), edges[1::2].tolist()))


def _repeats_in_doubt(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans from blocks that share their core with a different block."""
    spark = texts.sparkSession
    per_core = found.groupBy("core").agg(F.count("*").alias("n_blocks")).where("n_blocks > 1")
    doubtful = found.join(per_core, "core").select("core", "n_blocks", "copies", "first.*")
    wanted = bit_map(doubtful, F.col("id"))

    def in_doubt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[marked(wanted, batch["id"].to_numpy(dtype=np.int64).view(np.uint64))]

    chosen = texts.mapInPandas(in_doubt, "id long, text string").dropDuplicates(["id"])
    meetings = F.ceil(F.col("n_blocks") / MEETING_BLOCKS).cast("int")
    own = F.pmod(F.xxhash64("id", "start"), meetings).cast("int")
    string = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n_starts") + LENGTH - 1)
    met = doubtful.join(chosen, "id").select(
        "core", "id", "start", "n_starts", "copies", string.alias("string"), own.alias("own"),
        F.explode(F.sequence(F.lit(0), meetings - 1)).alias("other"))
    rows = met.select(F.xxhash64("core", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                      "id", "start", "n_starts", F.least("copies", F.lit(2)).alias("copies"), "string")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _then_none(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None:
                return
            # The last meeting of a batch may go on in the next one.
            open_from = len(rows) if batch is None else int(np.searchsorted(rows["meeting"], rows["meeting"].iat[-1]))
            rest, rows = rows[open_from:], rows[:open_from]
            if len(rows):
                flags = repeated_starts(rows["string"].tolist(), rows["n_starts"].to_numpy(), rows["copies"].to_numpy())
                spans = [(i, s + a, s + b - 1 + LENGTH) for i, s, own in zip(rows["id"], rows["start"], flags) for a, b in _runs(own)]
                yield pd.DataFrame(spans, columns=["id", "start", "end"])

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(search, "id long, start int, end int")


def _then_none(batches: Iterator) -> Iterator:
    for batch in batches:
        if len(batch):
            yield batch
    yield None


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_bytes, spans (start, end) in bytes and
    `kept`, the bytes that no span covers.

    A byte goes when a 400-byte string over it also starts elsewhere, in the same text or
    another; a repeated row counts as another text. Shorter, empty and null texts stay as they
    are. Cuts follow bytes and may split a character. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "repeated-passages")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64("doc_id", text).alias("id"), text.alias("text"))
    long_texts = texts.where(F.octet_length("text") >= LENGTH)

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                _, anchor, hashes = anchors(text.encode())
                found.append(hashes[np.unique(anchor)])
            yield pd.DataFrame({"gram": np.concatenate(found or [np.array([], dtype=np.uint64)]).view(np.int64)})

    repeated = long_texts.select("text").mapInPandas(grams, "gram long").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    known = bit_map(repeated, F.col("gram"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [blocks(text.encode(), known) for text in batch["text"]]
            start, n_starts, core, full = (np.concatenate(p) for p in zip(*parts)) if parts else [np.array([], dtype=np.int64)] * 4
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(dtype=np.int64), [len(p[0]) for p in parts]), "start": start.astype(np.int32),
                                "n_starts": n_starts.astype(np.int32), "core": core.view(np.int64), "whole": full.view(np.int64)})

    long_texts.mapInPandas(describe, "id long, start int, n_starts int, core long, whole long").write.parquet(f"{folder}/blocks")
    described = spark.read.parquet(f"{folder}/blocks")
    described.groupBy("core", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "n_starts")).alias("first")).write.parquet(f"{folder}/distinct")
    found = spark.read.parquet(f"{folder}/distinct")
    copied = described.join(found.where("copies > 1").select("core", "whole"), ["core", "whole"]).select(
        "id", "start", (F.col("start") + F.col("n_starts") - 1 + LENGTH).alias("end"))
    spans = copied.unionByName(_repeats_in_doubt(found, long_texts)).distinct()
    spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")).write.parquet(f"{folder}/spans")
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("id"))

    @F.pandas_udf("spans array<struct<start int, end int>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            data = text.encode()
            if own is None:
                out.append(([], data))
                continue
            change = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(change, [s["start"] for s in own], 1)
            np.add.at(change, [s["end"] for s in own], -1)
            covered = np.cumsum(change[:-1]) > 0
            out.append((_runs(covered), np.frombuffer(data, dtype=np.uint8)[~covered].tobytes()))
        return pd.DataFrame(out, columns=["spans", "kept"])

    joined = rows.join(spark.read.parquet(f"{folder}/spans"), "id", "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("c")).select(
        "doc_id", "n_bytes", "c.spans", "c.kept")


def text_digests(cleaned: DataFrame) -> DataFrame:
    """Counts and the digest of what `remove_repeats` left of each text."""
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document without its repeated passages."""
    return text_digests(remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")))
