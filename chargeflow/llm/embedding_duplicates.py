"""Near duplicates among embeddings: product-quantised lists, then exact cosines.

1. Equal vectors of one label become one class, however many there are.
2. A class lies in the list of its nearest coarse centre. What is left of the vector is
   coded by its nearest entry in each of eight subspaces.
3. The codes, not the vectors, travel to the other lists in which a near vector may lie.
   There each vector of the list adds up its products with all code entries from a table. A
   code's error is known and bounds the true cosine from above, so no near pair of a
   visited list is missed.
4. Only rows with such a candidate meet with their full vectors. Links are counted there;
   only those that connect something new are written.

The centres are fitted on a bounded sample; every row is indexed. Which lists to visit rests
on how far a near vector's offset reaches in the direction of another centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.llm.near_duplicates import connected_components
from chargeflow.session import work_dir

ship_by_value(__name__)

LEAST_COSINE = 0.93
SUBSPACES = 8
CODES = 256
SAMPLE_ROWS = 20_000  # the index is fitted on these
ROWS_PER_CENTRE = 512
MOST_CENTRES = 1024
REACH = 3.0  # standard deviations of a near vector's offset that a visit covers
BLOCK_ROWS = 4096  # of one list that meet in one task
CHUNK = 1024


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def fit_centres(points: np.ndarray, n: int, turns: int = 10) -> np.ndarray:
    """At most n centres of the points by k-means, from a fixed start."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:n]].copy()
    for _ in range(turns):
        own = nearest(points, centres)
        order = np.argsort(own, kind="stable")
        filled, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(points[order], starts, axis=0)
        centres[filled] = sums / np.diff(np.append(starts, len(points)))[:, None]
    return centres


@dataclass
class Index:
    """Coarse centres, and code entries per subspace, for vectors of one length."""

    length: int
    centres: np.ndarray
    entries: np.ndarray  # subspace, code, dimension

    @classmethod
    def fit(cls, vectors: list, n_centres: int) -> Index:
        lengths = np.array([len(v) for v in vectors])
        length = int(np.bincount(lengths).argmax())
        points = unit([v for v in vectors if len(v) == length])
        centres = fit_centres(points, n_centres)
        rest = split(points - centres[nearest(points, centres)])
        return cls(length, centres, np.stack([fit_centres(part, CODES) for part in rest]))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(centre, codes, distance to what they stand for) of each point."""
        own = nearest(points, self.centres)
        rest = split(points - self.centres[own])
        codes = np.stack([nearest(part, entries) for part, entries in zip(rest, self.entries)], axis=1)
        lost = sum(((part - entries[code])**2).sum(axis=1) for part, entries, code in zip(rest, self.entries, codes.T))
        return own, codes.astype(np.uint8), np.sqrt(lost)

    def visits(self, points: np.ndarray, own: np.ndarray, cosine: float) -> list[np.ndarray]:
        """Per point, the centres before its own whose lists may hold a near vector.

        A near vector is at most r away. It is nearer to another centre only if its offset
        crosses the plane between the two; an offset of length r in any of d directions
        reaches r / sqrt(d) towards it by standard deviation.
        """
        reach = REACH * np.sqrt((2 - 2 * cosine) / self.length)
        score = points @ self.centres.T - (self.centres**2).sum(axis=1) / 2
        behind = score[np.arange(len(own)), own][:, None] - score
        apart = np.sqrt(np.maximum(((self.centres[own][:, None] - self.centres[None])**2).sum(axis=2), 1e-12))
        near = (behind <= reach * apart) & (np.arange(len(self.centres)) < own[:, None])
        return [np.flatnonzero(row).astype(np.int32) for row in near]

    def bounds(self, points: np.ndarray) -> Bounds:
        tables = [part @ entries.T for part, entries in zip(split(points), self.entries)]
        return Bounds(points @ self.centres.T, tables)


@dataclass
class Bounds:
    """Products of some points with every centre and every code entry."""

    centres: np.ndarray
    tables: list

    def most(self, own: np.ndarray, codes: np.ndarray, lost: np.ndarray) -> np.ndarray:
        """The highest cosine that each point can have with each coded vector."""
        return sum((table[:, code] for table, code in zip(self.tables, codes.T)), self.centres[:, own] + lost)


def unit(vectors, kind=np.float32) -> np.ndarray:
    points = np.stack(vectors).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)  # squares of very small or large values stay in range
    return (points / np.sqrt((points**2).sum(axis=1, keepdims=True))).astype(kind)


def split(points: np.ndarray) -> np.ndarray:
    """The points in each subspace; the last one may be filled up with zeros."""
    width = -(-points.shape[1] // SUBSPACES)
    full = np.zeros((len(points), width * SUBSPACES), dtype=points.dtype)
    full[:, :points.shape[1]] = points
    return full.reshape(len(points), SUBSPACES, width).transpose(1, 0, 2)


def _meetings(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Rows sorted by meeting as (whether these are a meeting's first rows, rows)."""
    last = None
    for batch in batches:
        for meeting, rows in batch.groupby("meeting", sort=False):
            yield meeting != last, rows.reset_index(drop=True)
            last = meeting


class Links:
    """Counts links between rows and keeps those that connect something new."""

    def __init__(self):
        self.parent, self.edges, self.counts = {}, [], []

    def root(self, a: int) -> int:
        while self.parent.setdefault(a, a) != a:
            self.parent[a] = a = self.parent[self.parent[a]]
        return a

    def add(self, linked: np.ndarray, rows: pd.DataFrame, others: pd.DataFrame) -> None:
        """linked tells which of the `rows` are linked with which of the `others`."""
        for side, about, n in ((rows, linked, others["n"]), (others, linked.T, rows["n"])):
            n_links = about @ n.to_numpy(dtype=np.float64)
            some = np.flatnonzero(n_links)
            self.counts.append(pd.DataFrame({"a": side["row"].to_numpy()[some], "n": n_links[some].astype(np.int64)}))
        names, places = rows["first"].to_numpy(), np.array([self.root(a) for a in rows["first"]])
        for k in np.flatnonzero(linked.any(axis=0)):
            b = int(others["first"].iat[k])
            roots, at = np.unique(places[linked[:, k]], return_index=True)
            found = names[linked[:, k]][at]
            for a in found:
                if self.root(int(a)) != self.root(b):
                    self.parent[self.root(int(a))] = self.root(b)
                    self.edges.append((int(a), b))
            places[np.isin(places, roots)] = self.root(b)

    def take(self) -> pd.DataFrame:
        """What was found since the last call: a row's links (a, n), or a link (a, b)."""
        edges = pd.DataFrame(self.edges, columns=["a", "b"], dtype="Int64")
        out = pd.concat([*self.counts, edges]).reindex(columns=["a", "b", "n"]).astype("Int64")
        self.edges, self.counts = [], []
        return out


def _classes(embeddings: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their class, and the classes that can have links."""
    spark = embeddings.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    key = F.struct(F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "label", "embedding").alias("h2"))
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding").withColumn(
        "key", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)), key))
    rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/classes")
    return rows.select("vec_id", "key"), spark.read.parquet(f"{folder}/classes")


def _write_index(classes: DataFrame, index: Index, cosine: float, folder: str) -> DataFrame:
    """Store each class's list, codes and the lists to visit."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["embedding"].map(len) == index.length]
            for start in range(0, len(batch), CHUNK):
                rows = batch[start:start + CHUNK]
                points = unit(rows["embedding"])
                own, codes, lost = index.encode(points)
                yield pd.DataFrame({"row": rows["row"].to_numpy(), "list": own, "visits": index.visits(points, own, cosine),
                                    "codes": [c.tobytes() for c in codes], "lost": lost})

    coded = classes.select("row", "embedding").mapInPandas(encode, "row long, list int, visits array<int>, codes binary, lost float")
    coded.write.parquet(f"{folder}/codes")
    coded = classes.sparkSession.read.parquet(f"{folder}/codes")
    coded.join(classes.drop("key"), "row").write.parquet(f"{folder}/index")
    return classes.sparkSession.read.parquet(f"{folder}/index")


def _candidates(indexed: DataFrame, index: Index, cosine: float, folder: str) -> DataFrame:
    """Rows that may have a link in a meeting: row, meeting, visitor.

    A long list is cut into blocks. Each block is a meeting of its own vectors with the codes
    of visitors and of the blocks behind it.
    """
    spark = indexed.sparkSession
    # One row per BLOCK_ROWS rows at most.
    long_lists = indexed.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    placed = indexed.join(F.broadcast(long_lists), ["label", "list"], "left").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.coalesce("blocks", F.lit(1))).cast("int"))
    name = lambda place, block: F.xxhash64("label", place, block).alias("meeting")
    code = ["row", F.col("list").alias("own"), "codes", "lost"]
    members = placed.select(name("list", "block"), F.lit(False).alias("visitor"), *code, "embedding")
    nothing = F.lit(None).cast(indexed.schema["embedding"].dataType).alias("embedding")
    visits = placed.select("label", *code, F.explode("visits").alias("list")).join(F.broadcast(long_lists), ["label", "list"], "left")
    visits = visits.withColumn("met", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    behind = placed.where("block > 0").withColumn("met", F.explode(F.sequence(F.lit(0), F.col("block") - 1)))
    come = visits.select(name("list", "met"), F.lit(True).alias("visitor"), "row", "own", "codes", "lost", nothing).unionByName(
        behind.select(name("list", "met"), F.lit(True).alias("visitor"), *code, nothing))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def coded(rows):
            return rows["own"].to_numpy(), np.frombuffer(b"".join(rows["codes"]), dtype=np.uint8).reshape(-1, SUBSPACES), rows["lost"].to_numpy()

        def found(rows, which, visitor):
            return pd.DataFrame({"row": rows["row"][which], "meeting": rows["meeting"][which], "visitor": visitor})

        limit = cosine - 1e-5  # single precision
        held = []
        for fresh, rows in _meetings(batches):
            held = [] if fresh else held
            own, come_in = rows[~rows["visitor"]].reset_index(drop=True), rows[rows["visitor"]].reset_index(drop=True)
            for start in range(0, len(own), CHUNK):
                part = own[start:start + CHUNK].reset_index(drop=True)
                bounds = index.bounds(unit(part["embedding"]))
                held.append((part, bounds))
                for other, other_bounds in held:
                    near = other_bounds.most(*coded(part)) >= limit
                    if other is part:
                        np.fill_diagonal(near, False)
                    yield found(other, near.any(axis=1), False)
                    yield found(part, near.any(axis=0), False)
            for start in range(0, len(come_in), CHUNK):
                part = come_in[start:start + CHUNK].reset_index(drop=True)
                for other, bounds in held:
                    near = bounds.most(*coded(part)) >= limit
                    yield found(other, near.any(axis=1), False)
                    yield found(part, near.any(axis=0), True)

    met = members.unionByName(come).repartition("meeting").sortWithinPartitions("meeting", "visitor")
    met.mapInPandas(search, "row long, meeting long, visitor boolean").distinct().write.parquet(f"{folder}/candidates")
    return spark.read.parquet(f"{folder}/candidates")


def _rerank(candidates: DataFrame, indexed: DataFrame, cosine: float, folder: str) -> DataFrame:
    """Links by exact cosine: a row's number of links (a, n), and links that connect (a, b)."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, links = [], Links()
        for fresh, rows in _meetings(batches):
            if fresh:
                held, links = [], Links()
            for start in range(0, len(rows), CHUNK):
                for visitor, part in rows[start:start + CHUNK].groupby("visitor"):
                    part = part.reset_index(drop=True)
                    points = unit(part["embedding"], np.float64)
                    for other, other_points in held:
                        links.add(other_points @ points.T >= cosine, other, part)
                    if not visitor:
                        links.add(np.triu(points @ points.T >= cosine, 1), part, part)
                        held.append((part, points))
            yield links.take()

    rows = candidates.join(indexed.select("row", "first", "n", "embedding"), "row")
    rows.repartition("meeting").sortWithinPartitions("meeting", "visitor").mapInPandas(
        compare, "a long, b long, n long").write.parquet(f"{folder}/links")
    return indexed.sparkSession.read.parquet(f"{folder}/links")


def near_duplicate_embeddings(embeddings: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Per row of `embeddings` (vec_id, label, embedding): vec_id, n_links, component_id, kept.

    Vectors of one label are linked when their cosine is `cosine` or more. Null and zero
    vectors, those with null or non-finite parts or another length than most, and rows
    without a label or vec_id have no links. n_links counts other rows; component_id is the
    smallest vec_id reachable, rows that share a vec_id being one place; kept tells whether
    it is the row's own, as it is for rows without one. An empty table gives an empty result.
    """
    folder = work_dir(embeddings.sparkSession, "embedding-duplicates")
    rows, classes = _classes(embeddings, folder)
    sample = classes.orderBy(F.xxhash64("first", "row")).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if sample.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    index = Index.fit(list(sample), int(np.clip(classes.count() // ROWS_PER_CENTRE, 1, MOST_CENTRES)))
    indexed = _write_index(classes, index, cosine, folder)
    found = _rerank(_candidates(indexed, index, cosine, folder), indexed, cosine, folder)
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"), folder)
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("links"))
    about = classes.join(counts, "row", "left").join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "key", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return rows.join(about, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near duplicates among the stored embeddings."""
    return near_duplicate_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
