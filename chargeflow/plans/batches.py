"""Row numbers, batches and running totals of the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import batches as B
from chargeflow.operators import rating
from chargeflow.sources.tables import Tables

BATCH_SIZE = 1000
ROW_RANGE = (1000, 2000)


def _numbered(t: Tables) -> DataFrame:
    return B.number_rows(t.readings(with_ref=True))


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its 1-based position in its file, in line order."""
    return _numbered(Tables(spark, root)).select("file_name", "line_no", "id", "row_no")


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its position and its 0-based batch of 1,000 rows in its file."""
    out = B.assign_batches(_numbered(Tables(spark, root)), BATCH_SIZE)
    return out.select("file_name", "line_no", "row_no", "batch_no")


def filter_row_range(spark: SparkSession, root: str) -> DataFrame:
    """Readings at positions 1,001 to 2,000 of their file."""
    lo, hi = ROW_RANGE
    return B.filter_row_range(_numbered(Tables(spark, root)), lo, hi).select("file_name", "line_no", "id", "row_no")


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per file next to rows rated per file; the two must agree."""
    t = Tables(spark, root)
    delivered = t.readings().groupBy("file_name").agg(F.count(F.lit(1)).alias("n_input"))
    rated = rating.rate_readings(t.readings(), t.rules())
    out = rated.groupBy(F.col("file_name").alias("_f")).agg(F.count(F.lit(1)).alias("n_output"))
    return delivered.join(out, F.col("file_name") == F.col("_f"), "full").select(
        F.coalesce("file_name", "_f").alias("file_name"),
        F.coalesce("n_input", F.lit(0)).alias("n_input"),
        F.coalesce("n_output", F.lit(0)).alias("n_output"),
    )


def _batch_totals(t: Tables) -> DataFrame:
    rated = rating.rate_readings(B.assign_batches(_numbered(t), BATCH_SIZE), t.rules())
    return B.batch_totals(rated)


def batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and charge sum of every batch of 1,000 rows of every file."""
    return _batch_totals(Tables(spark, root)).select("file_name", "batch_no", "n_rows", "sum_charge")


def running_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, its totals and the running totals over files in arrival order."""
    out = B.running_batch_totals(_batch_totals(Tables(spark, root)))
    return out.select("seq", "file_name", "batch_no", "n_rows", "sum_charge", "cum_rows", "cum_charge")


def running_file_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per file, its totals and the running totals in arrival order."""
    t = Tables(spark, root)
    totals = B.file_totals(rating.rate_readings(t.readings(), t.rules()))
    out = B.running_file_totals(totals)
    return out.select("seq", "file_name", "loaded_at", "n_rows", "sum_charge", "cum_rows", "cum_charge")


def compat_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """The original job's progress log: per batch of 1,000 input rows, the rows its
    joins produced and their charge sum, with running figures, all in doubles."""
    t = Tables(spark, root)
    batched = B.assign_batches(_numbered(t), BATCH_SIZE)
    rated = rating.rate_readings_compat(batched, t.compat_rules())
    totals = rated.groupBy("file_name", "batch_no").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("charge"), F.lit(0.0)).alias("sum_charge"),
    )
    out = B.running_batch_totals(totals)
    return out.select("seq", "file_name", "batch_no", "n_rows", "sum_charge", "cum_rows", "cum_charge")
