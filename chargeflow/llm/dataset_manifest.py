"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every document is a leaf. The leaves of a source, in order of doc_id, are joined in runs of
three under one digest, level by level, until one digest stands for the source; the sources'
digests are joined likewise into the root. All levels are stored as rows linked to their
parents. A recursive query climbs from every leaf to the root at once: each step appends the
other digests of the run and folds the leaf's claimed digest into the run's.

Digests are stored as 32 bytes and hashed as lower-case hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.ordering import running_totals
from chargeflow.session import work_dir

RUN = 3  # nodes under one parent
TOP = -1  # the tree over the sources
LEVEL = 1 << 56  # a node's number is its level times this plus its place in the level
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN_SCHEMA = "tree long, node long, children binary, up_tree long, up_node long, slot int"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields; `changed` gives other values for some of them.

    A field counts as its length in bytes, a colon and its value; a null one as a hyphen.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(tree: Column, level: int, place: Column, size: Column, number: Column, n_trees: int) -> list[Column]:
    """up_tree, up_node and slot of a node: its run in its tree, else the source's run in the
    top tree, else null for the root."""
    inside, joins_top = size > 1, (tree != TOP) & (n_trees > 1)
    above = F.when(inside, place).when(joins_top, number)
    return [
        F.when(inside, tree).when(joins_top, F.lit(TOP)).cast("long").alias("up_tree"),
        (F.when(inside, F.lit((level + 1) * LEVEL)).when(joins_top, F.lit(LEVEL)) + F.floor(above / RUN)).cast("long").alias("up_node"),
        (above % RUN).cast("int").alias("slot"),
    ]


def _build_levels(nodes: DataFrame, n_trees: int, path: str) -> DataFrame:
    """Store the runs above `nodes` (tree, place, size, number, digest), a level at a time,
    under `path`; returns the digest that remains for each tree, by its number."""
    spark, level, tops = nodes.sparkSession, 0, []
    while True:
        tops.append(nodes.where("size = 1").select("number", "digest"))
        open_nodes = nodes.where("size > 1")
        if open_nodes.isEmpty():
            break
        level += 1
        runs = open_nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("place")).agg(
            F.first(F.ceil(F.col("size") / RUN)).alias("size"), F.first("number").alias("number"),
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
        children = F.concat(*[F.coalesce(F.get("run", F.lit(i))["digest"], F.lit(b"")) for i in range(RUN)])
        runs.withColumn("children", children).select(
            "tree", (F.col("place") + level * LEVEL).alias("node"), "place", "size", "number", "children",
            F.unhex(F.sha2(_hex(F.col("children")), 256)).alias("digest"),
            *_parent(F.col("tree"), level, F.col("place"), F.col("size"), F.col("number"), n_trees),
        ).write.parquet(f"{path}/{level}")
        nodes = spark.read.parquet(f"{path}/{level}")
    remaining = tops[0]
    for top in tops[1:]:
        remaining = remaining.unionByName(top)
    return remaining


def write_manifest(documents: DataFrame, folder: str, *keep: Column) -> DataFrame:
    """Store the manifest of `documents` (the columns in FIELDS) under `folder`.

    Returns a row per document: leaf_no (a number of its own), doc_id, leaf, subroot and root
    (digests in 32 bytes), its place in the tree, and the columns `keep`. Rows without
    doc_id come first in their source; rows that share one follow each other by digest.
    """
    spark = documents.sparkSession
    spark.createDataFrame([], RUN_SCHEMA).write.parquet(f"{folder}/runs/none")  # a lone leaf has no runs
    rows = documents.select("source", "doc_id", F.unhex(leaf_digest()).alias("leaf"), *keep)
    rows.write.parquet(f"{folder}/digests")
    placed = running_totals(spark.read.parquet(f"{folder}/digests"), ["doc_id", "leaf"], within="source", count_as="place")
    placed.withColumn("leaf_no", F.monotonically_increasing_id()).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    running_totals(placed.groupBy("source").agg(F.count("*").alias("size")), ["source"], count_as="number").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources").select(F.col("source").alias("_source"), "size", F.col("number") - 1)
    sources = sources.toDF("_source", "size", "number")
    n_trees = sources.count()
    numbered = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("place", F.col("place") - 1)
    leaves = numbered.select("*", F.col("number").alias("tree"))
    subroots = _build_levels(leaves.select("tree", "place", "size", "number", F.col("leaf").alias("digest")), n_trees, f"{folder}/runs/sources")
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("number").alias("place"), F.lit(n_trees).cast("long").alias("size"),
                          F.lit(0).cast("long").alias("number"), "digest")
    root = _build_levels(top, n_trees, f"{folder}/runs/top").select(F.col("digest").alias("root"))
    parent = _parent(F.col("tree"), 0, F.col("place"), F.col("size"), F.col("number"), n_trees)
    kept = [name for name in rows.columns if name not in ("source", "doc_id", "leaf")]
    return leaves.join(subroots.withColumnRenamed("digest", "subroot"), "number").join(F.broadcast(root)).select(
        "leaf_no", "doc_id", "leaf", "subroot", "root", *parent, *kept)


CLIMB_SQL = """
WITH RECURSIVE climb(leaf_no, step, up_tree, up_node, slot, folded, siblings) AS (
    SELECT leaf_no, 0, up_tree, up_node, slot, claimed, CAST('' AS BINARY) FROM {claims}
    UNION ALL
    SELECT leaf_no, step + 1, run.up_tree, run.up_node, run.slot,
           unhex(sha2(lower(hex(concat(substring(children, 1, 32 * climb.slot), folded,
                                       substring(children, 32 * climb.slot + 33)))), 256)),
           concat(substring(children, 1, 32 * climb.slot), substring(children, 32 * climb.slot + 33))
    FROM climb JOIN {runs} run ON run.tree = climb.up_tree AND run.node = climb.up_node
)
SELECT leaf_no, step, siblings, CASE WHEN up_tree IS NULL THEN folded END AS folded FROM climb
"""


def climb(claims: DataFrame, folder: str, keep: Callable[[Column], Column] = lambda proof: proof) -> DataFrame:
    """Fold claimed digests up to the root of the manifest under `folder`.

    claims holds leaf_no, up_tree, up_node and slot as `write_manifest` gives them, and
    `claimed`, the digest to fold. Returns per leaf_no folded_root and proof, the digests
    that stood beside the path, from the leaf up and each run from left to right. `keep`
    makes of the proof what is to be stored.
    """
    spark = claims.sparkSession
    claims.select("leaf_no", "up_tree", "up_node", "slot", "claimed").write.parquet(f"{folder}/claims")
    runs = spark.read.schema(RUN_SCHEMA).option("recursiveFileLookup", True).parquet(f"{folder}/runs")
    steps = spark.sql(CLIMB_SQL, claims=spark.read.parquet(f"{folder}/claims"), runs=runs)
    # Only the last step has a folded root, and steps without siblings add nothing to the proof.
    beside = F.array_sort(F.collect_list(F.when(F.octet_length("siblings") > 0, F.struct("step", "siblings"))))
    proof = F.aggregate("beside", F.lit(b""), lambda all_, one: F.concat(all_, one["siblings"]))
    folded = steps.groupBy("leaf_no").agg(F.max("folded").alias("folded_root"), beside.alias("beside")).select(
        "leaf_no", "folded_root", keep(proof).alias("proof"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, -1)  # every leaf takes as many rows as the tree has levels
    try:
        folded.write.parquet(f"{folder}/folded")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    return spark.read.parquet(f"{folder}/folded")


def manifest_with_tampering(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proof of every stored document, and whether the root exposes a change.

    In about half of the documents, by a checksum of doc_id, the text is taken to have lost
    its line feeds.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 2 == 0
    text = F.when(tampered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    work = work_dir(spark, "manifest")
    leaves = write_manifest(documents, work, F.unhex(leaf_digest(text=text)).alias("claimed"))
    leaves.write.parquet(f"{work}/leaves")
    leaves = spark.read.parquet(f"{work}/leaves")
    folded = climb(leaves, work, keep=lambda proof: F.sha2(_hex(proof), 256))
    return leaves.join(folded, "leaf_no").select(
        "doc_id", *[_hex(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")],
        F.col("proof").alias("proof_sha256"), _hex(F.col("folded_root")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"))
