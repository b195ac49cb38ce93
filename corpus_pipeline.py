"""Prepare a training corpus from stored documents, one stage after the other.

Toxic documents go, one document of each group of near duplicates stays, documents that
hold benchmark items go, personal data is masked, and the sources are mixed to their target
weights. Every stage is written before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.decontamination import find_contamination
from chargeflow.llm.mixing import mix_sources
from chargeflow.llm.near_duplicates import near_duplicate_components
from chargeflow.llm.pii import mask_personal_data
from chargeflow.llm.toxicity import THRESHOLD, is_held_out, toxicity, train
from chargeflow.session import work_dir
from chargeflow.sources.tables import ROW_REF, with_row_ref


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return docs.where(toxicity(F.col("text"), train(docs, labels))["score"] < THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id, once.

    Documents without an id belong to no group and stay.
    """
    others = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark.

    Each row is judged by its own text, whatever id it has, or none: the row's place in
    its file stands in for the id.
    """
    rows = with_row_ref(docs).withColumn("row", F.concat_ws("#", f"{ROW_REF}.file", f"{ROW_REF}.index"))
    found = find_contamination(rows.select(F.col("row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind, and n_chars to match."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, numbered by `copy` from 1.

    Ids may be missing or repeated, so rows are numbered, and stored with their numbers, to
    give each its own copies. Without an id, the text's hash stands in for it in the mix.
    """
    folder = work_dir(spark, "mixed-rows")
    docs.withColumn("mix_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    named = rows.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "mix_row", "source", "text")
    taken = mix_sources(named, row_key="mix_row").where("copies > 0").select(
        "mix_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.join(taken, "mix_row").select(*docs.columns, "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the documents under `sf_dir`."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
