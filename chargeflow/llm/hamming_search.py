"""Exact nearest binary codes by incremental multi-index hashing.

A vector's code holds the signs of its elements. Codes are cut into segments of eight
bits, and a block of codes keeps one table per segment. A query looks up its segments at
radius 0, then 1, and so on. With segments 0..s searched at radius r and the others at
r - 1, every code within distance m * r + s has been seen, m being the number of
segments; the search stops once the kth verified distance is that small.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chargeflow._shipping import ship_by_value
from chargeflow.session import shuffle_partitions, work_dir

ship_by_value(__name__)

NEIGHBOURS = 10
BLOCK_CODES = 32_768  # codes whose tables a task holds
BLOCK_QUERIES = 1_024
PAIR_WAVES = 8  # most search tasks per shuffle partition of the session
# Bytes by the number of their bits: xor with a segment gives the values at that radius.
MASKS = [np.array([v for v in range(256) if v.bit_count() == r]) for r in range(9)]


@F.pandas_udf(BinaryType())
def sign_code(vectors: pd.Series) -> pd.Series:
    """Bit 1 for each element above 0; null without a vector. Null elements count as 0."""
    return vectors.map(lambda v: None if v is None else np.packbits(np.asarray(v, dtype=float) > 0).tobytes())


class SegmentTables:
    """One table per segment: places of the codes, ordered by the segment's value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.places = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[p], np.arange(257)) for column, p in zip(codes.T, self.places)]

    def nearest(self, query: np.ndarray, ids: np.ndarray, own, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the k nearest codes, ties by id, without the id `own`."""
        m = len(query)
        seen = ids == own
        places, distances = np.array([], dtype=np.int64), np.array([], dtype=np.int64)
        for radius in range(9):
            for s in range(m):
                table, starts = self.places[s], self.starts[s]
                new = np.concatenate([table[starts[v]:starts[v + 1]] for v in MASKS[radius] ^ int(query[s])])
                new = new[~seen[new]]
                seen[new] = True
                places = np.concatenate([places, new])
                distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64)])
                if len(places) >= k and np.partition(distances, k - 1)[k - 1] <= m * radius + s:
                    best = np.lexsort((ids[places], distances))[:k]
                    return places[best], distances[best]
        best = np.lexsort((ids[places], distances))[:k]
        return places[best], distances[best]


def _packed(codes: DataFrame, blocks: int, name: str) -> DataFrame:
    """Each block as one row: its ids and its codes, side by side."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["vec_id", "code"])
        return pd.DataFrame({"block": rows["block"][:1], "ids": [rows["vec_id"].to_numpy(dtype=np.int64).tobytes()],
                             "codes": [b"".join(rows["code"])]})

    return codes.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(blocks)).cast("int")).groupBy(
        "block").applyInPandas(pack, "block int, ids binary, codes binary")


def search_codes(codes: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k codes nearest to each query: query_id, rank, vec_id, distance.

    `codes` has vec_id (long) and code (binary, equally long). A row is no neighbour of its
    own id. Equal distances go by vec_id. Repeated rows count once; an id with several codes
    answers with each, and asks with all, the nearest one counting. Null codes neither ask nor answer; with fewer than
    k other rows, all are returned. An empty table gives an empty result.

    Blocks of queries meet blocks of codes. Each pair of blocks gives k rows a query, and
    the best of them over all blocks are the result.
    """
    spark = codes.sparkSession
    folder = work_dir(spark, "hamming-search")
    codes.where("vec_id IS NOT NULL AND code IS NOT NULL").select("vec_id", "code").distinct().write.parquet(f"{folder}/codes")
    stored = spark.read.parquet(f"{folder}/codes")
    queries = stored.where(is_query)
    n_blocks = max(1, math.ceil(stored.count() / BLOCK_CODES))
    n_queries = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    index = _packed(stored, n_blocks, "index")
    asking = _packed(queries, n_queries, "queries").select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"))

    def search(batches):
        for batch in batches:
            for ids, packed, query_ids, query_codes in batch.itertuples(index=False, name=None):
                ids, query_ids = np.frombuffer(ids, dtype=np.int64), np.frombuffer(query_ids, dtype=np.int64)
                tables = SegmentTables(np.frombuffer(packed, dtype=np.uint8).reshape(len(ids), -1))
                found = []
                for own, query in zip(query_ids, np.frombuffer(query_codes, dtype=np.uint8).reshape(len(query_ids), -1)):
                    places, distances = tables.nearest(query, ids, own, k)
                    found.append(pd.DataFrame({"query_id": own, "vec_id": ids[places], "place": places, "distance": distances}))
                yield pd.concat(found)

    # One pair of blocks per task would be millions of tasks for large tables.
    tasks = min(n_blocks * n_queries, PAIR_WAVES * shuffle_partitions(spark))
    pairs = asking.join(index, "block").select("ids", "codes", "query_ids", "query_codes").repartition(tasks)
    near = pairs.mapInPandas(search, "query_id long, vec_id long, place long, distance int").groupBy(
        "query_id", "vec_id", "place").agg(F.min("distance").alias("distance"))
    best = near.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.distance")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours, by sign code, of every stored embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes = vectors.select(F.col("vec_id").cast("long"), sign_code("embedding").alias("code"))
    return search_codes(codes, F.col("vec_id") % 20 == 0)
