"""Files that reach a stream after files with a later arrival time.

Loading in arrival order gives an id to its earliest reading, so a file that comes late
may hold readings that should have been loaded first. Each increment notes its files and
the latest arrival before them; the notes are small, one row per file and increment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargeflow.operators.loading import LOAD_ID, read_loads, read_partitioned, write_partition
from chargeflow.streaming.loads import run_increments

ARRIVAL_SCHEMA = "file_name string, loaded_at timestamp, latest_before timestamp, n_rows long"


def note_arrivals(batch: DataFrame, batch_id: int, path: str) -> None:
    """Note the files of one increment, which come in order of their names.

    A file continued from an earlier increment keeps its place in the stream. Running an
    increment again replaces its notes.
    """
    files = batch.groupBy("file_name").agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_rows"))
    # One row per file of this increment, so the single task of this window stays small.
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    noted = files.withColumn("latest_before", F.max("loaded_at").over(before))
    seen = read_partitioned(batch.sparkSession, path, ARRIVAL_SCHEMA, exclude_load=str(batch_id))
    if seen is not None:
        earlier = seen.groupBy("file_name").agg(F.min("loaded_at").alias("_at"), F.max("latest_before").alias("_before"))
        latest = earlier.agg(F.max(F.unix_micros("_at"))).first()[0]
        since = F.greatest("latest_before", F.timestamp_micros(F.lit(latest).cast("long")))
        noted = noted.join(earlier, "file_name", "left").withColumn(
            "latest_before", F.when(F.col("_at").isNotNull(), F.col("_before")).otherwise(since)
        )
    write_partition(noted.select("file_name", "loaded_at", "latest_before", "n_rows"), path, str(batch_id))


def start_arrivals(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Note the files of every increment of a stream of readings in the table at `path`."""
    return run_increments(stream, lambda batch, batch_id: note_arrivals(batch, batch_id, path), checkpoint, "file_arrivals")


def late_files(spark: SparkSession, path: str) -> DataFrame:
    """The late files noted so far, each with the first increment that brought it."""
    per_file = read_loads(spark, path, ARRIVAL_SCHEMA).groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"), F.max("latest_before").alias("latest_before"),
        F.sum("n_rows").alias("n_rows"), F.min(F.col(LOAD_ID).cast("long")).alias("trigger_id"),
    )
    return per_file.where(F.col("loaded_at") < F.col("latest_before"))
