"""Fill-in-the-middle examples cut from seekable compressed texts.

A text is stored once as independent zstandard frames with the number of units before each.
A cut decompresses the one frame it falls in; the frames on either side are moved as they
are. Frames that follow each other are one valid zstandard stream, so an example is stored
as such a stream, and its digest is taken frame by frame. New cuts for another epoch need
only another seed, not another pass over the texts.

A unit is a run of letters A-Z, or any other single character.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.session import work_dir

ship_by_value(__name__)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 1 << 16
PLAIN_FROM = 90  # percent of the documents that are cut
SUFFIX_FIRST = 20  # percent of those that begin with the suffix
FRAMES_SCHEMA = "has_marks boolean, units array<long>, chars array<long>, frames array<binary>"
EXAMPLE_SCHEMA = "n long, form string, prefix_chars long, middle_chars long, output binary"


def unit_starts(text: str) -> np.ndarray:
    """Places of the characters that begin a unit."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = (codes < 128) & ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.flatnonzero(~inside)


def to_frames(text: str, frame_chars: int = FRAME_CHARS) -> tuple[list[int], list[int], list[bytes]]:
    """(units before each frame and in all, characters likewise, frames) of a text.

    A frame ends with the unit in which it reaches `frame_chars`.
    """
    starts, packer = unit_starts(text), zstandard.ZstdCompressor(level=1)
    units, chars, frames = [0], [0], []
    while chars[-1] < len(text):
        next_unit = int(np.searchsorted(starts, chars[-1] + frame_chars))
        end = int(starts[next_unit]) if next_unit < len(starts) else len(text)
        frames.append(packer.compress(text[chars[-1]:end].encode()))
        units.append(next_unit)
        chars.append(end)
    return units, chars, frames


def unpack(stream: bytes) -> Iterator[bytes]:
    """The content of a stream of frames, in pieces of bounded size."""
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(stream), read_across_frames=True) as reader:
        while piece := reader.read(1 << 20):
            yield piece


def split_at(cuts: list[int], units, chars, frames) -> tuple[list[list[bytes]], list[int]]:
    """The frames between the cuts, which are counted in units, and the characters up to each cut."""
    packer, parts, places = zstandard.ZstdCompressor(level=1), [[]], []
    waiting = list(cuts)
    for k, frame in enumerate(frames):
        here = [c for c in waiting if c < units[k + 1]]
        waiting = waiting[len(here):]
        if not here:
            parts[-1].append(frame)
            continue
        text = zstandard.ZstdDecompressor().decompress(frame).decode()
        starts, last = unit_starts(text), 0
        for cut in here:
            place = int(starts[cut - units[k]])
            parts[-1].append(packer.compress(text[last:place].encode()))
            parts.append([])
            places.append(int(chars[k]) + place)
            last = place
        parts[-1].append(packer.compress(text[last:].encode()))
    for _ in waiting:  # cuts behind the last unit
        parts.append([])
        places.append(int(chars[-1]))
    return parts, places


def rebuild(output: str, form: str) -> str:
    """The text that an example was made from."""
    if form == "plain":
        return output
    if form == "psm":
        prefix, rest = output[len(PREFIX):].split(SUFFIX)
        suffix, middle = rest.split(MIDDLE)
    else:
        suffix, rest = output[len(SUFFIX):].split(PREFIX)
        prefix, middle = rest.split(MIDDLE)
    return prefix + middle + suffix


def write_frames(documents: DataFrame, path: str) -> DataFrame:
    """Store doc_id and the frames of `text` per row of `documents`, and read them back.

    A null text is stored as an empty one. Other columns are not read.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch.pop("text")]
            batch["has_marks"] = [any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) for text in texts]
            batch[["units", "chars", "frames"]] = pd.DataFrame([to_frames(text) for text in texts], index=batch.index, columns=range(3))
            yield batch

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    rows.mapInPandas(pack, f"doc_id string, {FRAMES_SCHEMA}").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _draw(doc_id: Column, seed: int, place: int) -> Column:
    """An even number from 0 to 2**32 - 1 that only the seed and the document decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id, F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(stored: DataFrame, seed: int = 1) -> DataFrame:
    """Examples from the rows of `write_frames`: doc_id, n (units), form, prefix_chars,
    middle_chars and output, the example as a zstandard stream.

    Two evenly drawn cuts part a text into prefix, middle and suffix. form says in which
    order they follow: psm or spm by their first letters, or plain for an uncut text. Texts
    that are empty or hold a mark themselves stay plain, as does one in ten of the others.
    The draws depend on doc_id alone, so rows that share an id, or have none, share theirs.
    """
    draws = [_draw(F.col("doc_id"), seed, place).alias(f"h{place}") for place in range(4)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mark = {name: zstandard.ZstdCompressor().compress(name.encode()) for name in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                n = int(row.units[-1])
                if not n or row.has_marks or row.h2 % 100 >= PLAIN_FROM:
                    out.append((n, "plain", None, None, b"".join(row.frames)))
                    continue
                parts, places = split_at(sorted((row.h0 % (n + 1), row.h1 % (n + 1))), row.units, row.chars, row.frames)
                prefix, middle, suffix = (b"".join(part) for part in parts)
                spm = row.h3 % 100 < SUFFIX_FIRST
                pieces = (mark[SUFFIX], suffix, mark[PREFIX], prefix) if spm else (mark[PREFIX], prefix, mark[SUFFIX], suffix)
                out.append((n, "spm" if spm else "psm", places[0], places[1] - places[0], b"".join((*pieces, mark[MIDDLE], middle))))
            made = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            made[["prefix_chars", "middle_chars"]] = made[["prefix_chars", "middle_chars"]].astype("Int64")
            made.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield made

    rows = stored.select("doc_id", "has_marks", "units", "chars", "frames", *draws)
    return rows.mapInPandas(cut, f"doc_id string, {EXAMPLE_SCHEMA}").withColumn("doc_id", F.col("doc_id").cast("long"))


def digests(output: Column, form: Column) -> Column:
    """SHA-256 of an example and of the text rebuilt from it (output_sha256, restored_sha256)."""
    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def compute(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = []
        for stream, order in zip(outputs, forms):
            digest, pieces = hashlib.sha256(), []
            for piece in unpack(stream):
                digest.update(piece)
                pieces.append(piece)
            restored = rebuild(b"".join(pieces).decode(), order)
            rows.append((digest.hexdigest(), hashlib.sha256(restored.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    return compute(output, form)


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of the example made from each stored document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    examples = fill_in_middle(write_frames(documents, work_dir(spark, "text-frames")))
    return examples.withColumn("digest", digests(F.col("output"), F.col("form"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "digest.*")
