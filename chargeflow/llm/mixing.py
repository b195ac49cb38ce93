"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source has the same expected number of copies, target / size. Its
whole part is taken; the fraction is a probability. Two documents at a time exchange
words until one of them has probability 0 or 1. Each exchange keeps both expectations
and the source's words, so all but one document of a group end up decided without
moving the total. The documents left over meet in the next level of a reduction tree.
The last one of a source is decided whole, and shorter documents take up the difference.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow._shipping import ship_by_value
from chargeflow.session import work_dir

ship_by_value(__name__)

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_DOCUMENTS = 2_000  # documents that meet in one group of the first level
FAN_IN = 1_000  # groups whose residuals meet in one group of the next level
DECIDED = "source_rank long, bucket long, groups long, size long, copies long, fraction double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words per source from rows of (source, size): source, source_rank,
    source_size, n_documents, target.

    Sources in code-point order, null last, have the weights in turn and share all words.
    No target exceeds `most` times its source's size; what it leaves goes to the others by
    weight. In order of size per weight, the capped sources come first, so one pass of
    running sums finds the share at which nothing is left over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    ranked = totals.withColumn("source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_rank") - 1) % len(weights) + 1).cast("int"))
    ceiling = F.col("source_size") * most
    by_ratio = Window.orderBy(ceiling / weight, "source_rank")
    whole = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(ceiling).over(before), F.lit(0))
    sharing = F.sum(weight).over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = F.max(F.when(left / sharing * weight <= ceiling, left / sharing)).over(whole)
    return ranked.withColumn("share", share).select(
        "source", "source_rank", "source_size", "n_documents",
        F.least(ceiling.cast("double"), F.coalesce("share", F.lit(0.0)) * weight).alias("target"))


def settle(fractions: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> int:
    """Decide all documents but one, in place; returns the place of the one left.

    Going from large to small documents leaves many small ones to settle a large one.
    """
    left = 0
    for new in range(1, len(fractions)):
        p, q, s, t = fractions[left], fractions[new], sizes[left], sizes[new]
        up, down = min(s * (1 - p), t * q), min(s * p, t * (1 - q))
        move = up if draws[new] * (up + down) < down else -down
        p, q = p + move / s, q - move / t
        p, q = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (p, q))
        fractions[left], fractions[new] = p, q
        if p in (0, 1):
            left = new
    return left


def take_up(copies: np.ndarray, sizes: np.ndarray, last: int, fraction: float, most: int) -> np.ndarray:
    """Copies of all documents, sorted from long to short, once the last open one is decided.

    Taking it or not misses the target by a part of its words. The others, long ones first,
    take up what they can of that, each between no and `most` copies. The choice that ends
    nearer to the target stands.
    """
    choices = []
    for taken in (0, 1):
        tried, left = copies.copy(), sizes[last] * (fraction - taken)
        tried[last] += taken
        for i in np.flatnonzero((sizes > 0) & (sizes <= 2 * abs(left))):
            more = min(max(round(left / sizes[i]), -tried[i]), most - tried[i]) if i != last else 0
            tried[i] += more
            left -= more * sizes[i]
        choices.append((abs(left), taken, tried))
    return min(choices, key=lambda choice: choice[:2])[2]


def _settle_group(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    keys = list(rows.columns[: rows.columns.get_loc("source_rank")])
    rows = rows.sort_values(keys).sort_values("size", ascending=False, kind="stable", ignore_index=True)
    open_rows = np.flatnonzero((rows["fraction"] > 0) & (rows["size"] > 0))
    if len(open_rows):
        rank, bucket = int(rows["source_rank"][0]), int(rows["bucket"][0])
        draws = np.random.default_rng([rank, bucket, len(rows)]).random(len(open_rows))
        sizes = rows["size"].to_numpy(dtype=float)
        fractions = rows["fraction"].to_numpy(dtype=float)[open_rows]
        last = settle(fractions, sizes[open_rows], draws)
        if rows["groups"][0] <= 1:
            share, fractions[last] = fractions[last], 0
            copies = rows["copies"].to_numpy(dtype=np.int64, copy=True)
            copies[open_rows] += fractions.astype(np.int64)
            rows["copies"], fractions = take_up(copies, sizes, open_rows[last], share, most), 0.0
        rows.loc[open_rows, "fraction"] = fractions
    return rows


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                row_key: str | None = None) -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    `documents` has doc_id, source and text. Sizes count words; a null or empty text has
    size 0 and is never taken. Null is a source like any other. Repeated rows are decided
    one by one. The same rows give the same mix, however they are partitioned. `row_key`
    names a column that tells rows apart where doc_id does not; the result then has it too.
    """
    spark = documents.sparkSession
    keys = [row_key] if row_key else []
    sized = documents.select("doc_id", *keys, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    folder = work_dir(spark, "mixing")
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    source_targets(sized, weights, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(copies + 1e-12)
    groups = F.ceil(F.col("n_documents") / GROUP_DOCUMENTS)
    level = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", *keys, "source_rank", F.pmod(F.xxhash64(*(keys or ["doc_id"])), groups).alias("bucket"), groups.alias("groups"), "size",
        whole.alias("copies"), F.greatest(copies - whole, F.lit(0.0)).alias("fraction"))
    types = dict(documents.dtypes)
    schema = ", ".join([f"{k} {types[k]}" for k in ["doc_id", *keys]] + [DECIDED])
    most_documents = targets.agg(F.max("n_documents")).first()[0] or 0
    groups_left, n, decided = math.ceil(most_documents / GROUP_DOCUMENTS), 0, None
    while True:
        level.groupBy("source_rank", "bucket").applyInPandas(lambda rows: _settle_group(rows, most), schema).write.parquet(f"{folder}/level-{n}")
        done = spark.read.parquet(f"{folder}/level-{n}")
        residual = F.col("fraction").between(1e-9, 1 - 1e-9) & (F.col("size") > 0)
        settled = done if groups_left <= 1 else done.where(~residual)
        decided = settled if decided is None else decided.unionByName(settled)
        if groups_left <= 1:
            break
        level = done.where(residual).withColumn("bucket", F.floor(F.col("bucket") / FAN_IN)).withColumn("groups", F.ceil(F.col("groups") / FAN_IN))
        groups_left, n = math.ceil(groups_left / FAN_IN), n + 1
    taken = F.when(F.col("size") > 0, F.col("copies") + F.round("fraction").cast("long")).otherwise(0)
    return decided.join(F.broadcast(targets) if targets.count() <= 10_000 else targets, "source_rank").select(
        "doc_id", *keys, "size", "source_size", "target", taken.alias("copies"), (taken * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the stored documents so that their sources have the default weights."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
