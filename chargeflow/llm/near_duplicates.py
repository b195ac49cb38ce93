"""Near duplicates: an exact Jaccard join of word runs with an R-tree of count vectors.

1. Documents with the same set of five-word runs become one class.
2. Alike sets share one of their rarest runs, so only those are compared (a fifth of a
   set for 80 %). How common a run is comes from a table of fixed size; any order is
   correct, this one keeps passages that many documents quote from bringing them together.
   Most runs occur in one document; they are told apart first and stay where they are.
3. Each class is compared with the first class of every run it shares. That connects a
   group of copies by as many links as it has members, not by all its pairs.
4. Runs that still join different components go through the R-tree, which yields the
   pairs whose count vectors allow the similarity.
5. Outlines of a few bits per run rule out most pairs that are not alike; the texts of
   the others are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.llm.bit_map import bit_map, bits_for, marked
from chargeflow.llm.count_tree import CountTree, group_counts, pack_counts, unpack_counts
from chargeflow.llm.text_hashes import run_hashes, word_hashes
from chargeflow.session import work_dir

ship_by_value(__name__)

RUN_WORDS = 5
PERCENT = 80
CELLS = 1 << 20  # of the table that counts runs
BLOCK_ROWS = 4096  # classes of one run that meet in one task
RUNS_PER_SHARE = 1 << 21  # runs that are searched together for repeated ones


def run_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of a text; a short text is one run."""
    return np.unique(run_hashes(word_hashes((text or "").encode()), RUN_WORDS))


def outline(runs: np.ndarray) -> bytes:
    """One bit per cell, set where an odd number of the runs fall; two to four cells a run.

    Two sets differ in at least as many runs as their outlines differ in bits.
    """
    cells = max(1 << (2 * len(runs)).bit_length(), 64)
    odd = np.bincount((runs % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """In how many runs the sets with these outlines differ at least."""
    a, b = sorted((np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)), key=len)
    # Halves laid over each other are the outline in half as many cells.
    return int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0) ^ a).sum())


def _common_runs(texts: DataFrame) -> np.ndarray:
    """Per cell, the binary magnitude of how often its runs occur; 0 for all usual cells.

    A task reports the cells that stand out among its documents, so what is sent stays
    small and the table has one byte per cell at any input size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (run_set(text) % np.uint64(CELLS)).astype(np.int64), 1)
        cells = np.flatnonzero(counts > counts.mean() + 3 * np.sqrt(counts.mean()) + 1)
        yield pd.DataFrame({"cell": cells, "n": counts[cells]})

    table = np.zeros(CELLS, dtype=np.uint8)
    common = texts.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[common["cell"].to_numpy(dtype=np.int64)] = np.log2(common["n"].to_numpy(dtype=float)).astype(np.uint8)
    return table


def _signatures(texts: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """Per row: id, n (set size), digest of the set, counts, outline and rare (the runs to compare)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, text in zip(batch["id"], batch["text"]):
                runs = run_set(text)
                n = len(runs)
                order = np.lexsort((runs, common[(runs % np.uint64(CELLS)).astype(np.int64)]))
                rare = runs[order[: n - -(-percent * n // 100) + 1]]
                out.append((name, n, hashlib.blake2b(runs.tobytes(), digest_size=16).digest(), pack_counts(group_counts(runs)), outline(runs), rare.view(np.int64)))
            yield pd.DataFrame(out, columns=["id", "n", "digest", "counts", "outline", "rare"])

    return texts.mapInPandas(sign, "id long, n long, digest binary, counts binary, outline binary, rare array<long>")


def _repeated_runs(signed: DataFrame, folder: str) -> bytes:
    """A bit map of the rare runs that occur more than once.

    Runs travel as four bytes each, packed by share of the hash values, and at most twice
    from each batch, however common they are. A run taken for another one is only kept longer.
    """
    n_runs = signed.agg(F.sum(F.size("rare"))).first()[0] or 0
    shares = np.uint64(n_runs // RUNS_PER_SHARE + 1)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = np.sort(np.concatenate([np.empty(0, dtype=np.int64), *batch["rare"]]).view(np.uint64))
            runs = runs[(np.arange(len(runs)) < 2) | (runs != np.roll(runs, 2))]
            share = ((runs >> np.uint64(32)) % shares).astype(np.int64)
            order = np.argsort(share, kind="stable")
            found, starts = np.unique(share[order], return_index=True)
            parts = np.split(runs[order].astype(np.uint32), starts[1:]) if len(found) else []
            yield pd.DataFrame({"share": found, "runs": [part.tobytes() for part in parts]})

    def repeated(packed: pd.DataFrame) -> pd.DataFrame:
        runs, n = np.unique(np.frombuffer(b"".join(packed["runs"]), dtype=np.uint32), return_counts=True)
        return pd.DataFrame({"run": runs[n > 1].astype(np.int64)})

    signed.select("rare").mapInPandas(pack, "share long, runs binary").groupBy("share").applyInPandas(
        repeated, "run long").write.parquet(f"{folder}/repeated")
    found = signed.sparkSession.read.parquet(f"{folder}/repeated")
    return bit_map(found, F.col("run"), bits_for(found.count()))


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, folder: str, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that really are as alike as asked."""
    spark = pairs.sparkSession

    @F.pandas_udf("boolean")
    def possible(n_a: pd.Series, outline_a: pd.Series, n_b: pd.Series, outline_b: pd.Series) -> pd.Series:
        differ = np.array([least_difference(a, b) for a, b in zip(outline_a, outline_b)], dtype=np.int64)
        differ = np.maximum(differ, (n_a - n_b).abs().to_numpy())
        # With sizes a and b and overlap o, o / (a + b - o) >= p bounds the difference a + b - 2 * o.
        return pd.Series((100 + percent) * differ <= (100 - percent) * (n_a + n_b).to_numpy(), dtype=bool)

    # Sizes come first: they are short, and the outline of a long text says little about a short one.
    about = lambda c, *names: classes.select(F.col("id").alias(c), *[F.col(name).alias(f"{name}_{c}") for name in names])
    sizes = pairs.join(about("a", "n"), "a").join(about("b", "n"), "b").where(
        f"{percent} * n_a <= 100 * n_b AND {percent} * n_b <= 100 * n_a").select("a", "b").distinct()
    sizes.join(about("a", "n", "outline"), "a").join(about("b", "n", "outline"), "b").where(possible("n_a", "outline_a", "n_b", "outline_b")).select(
        "a", "b").distinct().write.parquet(f"{folder}/possible")
    left = spark.read.parquet(f"{folder}/possible")
    wanted = bit_map(left.select(F.explode(F.array("a", "b")).alias("id")), F.xxhash64("id"), bits_for(2 * left.count()))

    def in_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[marked(wanted, batch["hash"].to_numpy(dtype=np.int64).view(np.uint64)), ["id", "text"]]

    texts.select("id", F.xxhash64("id").alias("hash"), "text").mapInPandas(in_pairs, "id long, text string").write.parquet(f"{folder}/texts")
    chosen = spark.read.parquet(f"{folder}/texts")

    @F.pandas_udf("boolean")
    def alike(texts_a: pd.Series, texts_b: pd.Series) -> pd.Series:
        out, last, a = [], None, None
        for text_a, text_b in zip(texts_a, texts_b):
            if text_a != last:
                last, a = text_a, run_set(text_a)
            b = run_set(text_b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    both = left.join(chosen.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        chosen.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both.where(alike("text_a", "text_b")).select("a", "b").write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (id, component), component being the smallest id reachable over links (a, b).

    Each turn takes the smallest component of the neighbours, then the component of that
    component, so the distance covered about doubles.
    """
    spark = links.sparkSession
    sides = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels, turn = sides.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), 0
    while True:
        labels.write.parquet(f"{folder}/components-{turn}")
        known = spark.read.parquet(f"{folder}/components-{turn}")
        near = sides.join(known.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = known.join(near, "id").select("id", F.least("component", "near").alias("step"), F.col("component").alias("old"))
        jumped = nearer.join(known.select(F.col("id").alias("step"), F.col("component").alias("jump")), "step")
        labels = jumped.select("id", F.least("step", "jump").alias("component"), "old")
        if turn and known.where("component <> old").isEmpty():
            return known.select("id", "component")
        turn += 1


def _across_components(shared: DataFrame, components: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a run, lie in different components and may be alike."""
    placed = shared.join(components, "id", "left").select("run", "id", "row", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("run").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64("row")).alias("members")).where("first < last")
    # The runs of one passage mostly have the same members; one of them is enough.
    mixed = mixed.groupBy("first", "last", "n_rows", "members").agg(F.min("run").alias("run"))
    blocks = F.ceil(F.col("n_rows") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = placed.join(mixed.select("run", "n_rows"), "run").select("run", "id", "row", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    rows = met.join(signed.select("row", "n", "counts"), "row").select(
        F.xxhash64("run", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "id", "component", "n", "counts")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None:
                return
            # The last meeting of a batch may go on in the next one.
            open_from = len(rows) if batch is None else int(np.searchsorted(rows["meeting"], rows["meeting"].iat[-1]))
            rest, rows = rows[open_from:], rows[:open_from]
            if len(rows):
                ids = rows["id"].to_numpy()
                tree = CountTree(rows["meeting"].to_numpy(), rows["component"].to_numpy(), rows["n"].to_numpy(), unpack_counts(rows["counts"]))
                for a, b in tree.pairs(percent):
                    yield pd.DataFrame({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])}).drop_duplicates()

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(search, "a long, b long").distinct()


def _with_end(batches: Iterator) -> Iterator:
    for batch in batches:
        if len(batch):
            yield batch
    yield None


def near_duplicate_components(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when their sets of five-word runs have a Jaccard similarity of
    `percent` or more; component_id is the smallest doc_id reachable. A text of one to four
    words is one run. Null and blank texts have no runs and no links, nor have rows without
    a doc_id. doc_id must be an integer. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")).where("id IS NOT NULL")
    _signatures(texts, _common_runs(texts), percent).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    signed.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first"), F.min_by("row", "id").alias("row")).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    # One row per class, however often its text is repeated; an id with several texts can have several.
    signed.select("id", "row", "n", "outline").join(digests.select("row"), "row").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    repeated = _repeated_runs(signed, folder)

    def keep_repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["rare"] = [rare[marked(repeated, rare.view(np.uint64))] for rare in batch["rare"]]
            yield batch[batch["rare"].map(len) > 0]

    likely = signed.select("id", "row", "rare").mapInPandas(keep_repeated, "id long, row long, rare array<long>")
    likely.join(digests.select("row"), "row").select("id", "row", F.explode("rare").alias("run")).write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")
    leaders = likely.groupBy("run").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").select("run", "leader")
    likely.join(leaders, "run").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    to_leader = shared.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _verified(to_leader, classes, texts, f"{folder}/leader", percent)
    components = connected_components(links, f"{folder}/leader")
    crossing = _across_components(shared, components, signed, percent)
    links = links.unionByName(_verified(crossing, classes, texts, f"{folder}/crossing", percent))
    components = connected_components(links, f"{folder}/all")
    members = signed.select("id", "n", "digest").join(digests.select("digest", "first"), "digest", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("id"))
    found = members.join(components, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    without_id = documents.where("doc_id IS NULL").select(
        F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return found.unionByName(without_id)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near duplicates among the stored documents."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
