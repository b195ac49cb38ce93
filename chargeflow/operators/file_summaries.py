"""Charge summaries stored per delivered file, which later reports merge.

Sums, extremes and sketches of different files can be merged, so totals, quantiles and
numbers of distinct ids over any set of files come from a few stored rows per file. Loading a
file rates that file alone, and withdrawing one rates none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators.batches import charge_sum, running_file_totals
from chargeflow.operators.loading import ID_BUCKET, LOAD_ID, read_loads, write_partition
from chargeflow.sources import folders

SCHEMA = ("file_name string, sector_id int, loaded_at timestamp, n_rows long, n_charged long, sum_charge decimal(38,2), "
          "min_charge decimal(18,2), max_charge decimal(18,2), ids binary, charges binary")
_WITHDRAWN = "file_name string, withdrawn_load string"
# Quantiles are within about 1.3 % of the asked rank, numbers of ids within about 1.6 % (one standard error).
RANK_ITEMS = 200
ID_BITS = 12


@dataclass(frozen=True)
class FileSummaries:
    """The summaries stored under the folder `root`."""

    root: str

    def add(self, rated: DataFrame, load_id: str) -> dict:
        """Summarise the rated rows of one load, replacing what an earlier attempt of it wrote.

        Returns n_rows, n_charged and sum_charge of the load, counted by the write itself.
        """
        rows = rated.groupBy("file_name", "sector_id").agg(
            F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_rows"), F.count("charge").alias("n_charged"),
            charge_sum().alias("sum_charge"), F.min("charge").alias("min_charge"), F.max("charge").alias("max_charge"),
            F.hll_sketch_agg("id", F.lit(ID_BITS)).alias("ids"),
            F.kll_sketch_agg_double(F.col("charge").cast("double"), F.lit(RANK_ITEMS)).alias("charges"))
        written = Observation()
        # Observed behind the last shuffle, where a task that runs again is counted once.
        counted = rows.observe(written, *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_charged", "sum_charge")])
        write_partition(counted, f"{self.root}/files", load_id)
        return written.get

    def withdraw(self, spark: SparkSession, file_name: str) -> None:
        """Leave a file out from now on; a later load may bring it again."""
        loads = self.read(spark).where(F.col("file_name") == file_name).select("file_name", F.col(LOAD_ID).alias("withdrawn_load")).distinct()
        write_partition(loads.coalesce(1), f"{self.root}/withdrawn", f"{len(folders.names(spark, f'{self.root}/withdrawn'))}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The summaries of all files that are not withdrawn, per file, sector and load."""
        rows = read_loads(spark, f"{self.root}/files", SCHEMA).drop(ID_BUCKET)
        if not folders.exists(spark, f"{self.root}/withdrawn"):
            return rows
        gone = read_loads(spark, f"{self.root}/withdrawn", _WITHDRAWN).select(F.col("file_name").alias("_file"), "withdrawn_load")
        return rows.join(gone, (F.col("file_name") == F.col("_file")) & (F.col(LOAD_ID) == F.col("withdrawn_load")), "left_anti")


def sector_summary(summaries: DataFrame) -> DataFrame:
    """Per sector_id: rows, charges, their sum, extremes, median and 99th percentile, and the
    number of distinct ids, the last three within the sketches' error."""
    merged = summaries.groupBy("sector_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_charged").alias("n_charged"), charge_sum("sum_charge").alias("sum_charge"),
        F.min("min_charge").alias("min_charge"), F.max("max_charge").alias("max_charge"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_ids"), F.kll_merge_agg_double("charges").alias("_charges"))
    at = lambda rank: F.when(F.col("n_charged") > 0, F.kll_sketch_get_quantile_double("_charges", F.lit(rank)))
    return merged.select("*", at(0.5).alias("median_charge"), at(0.99).alias("p99_charge")).drop("_charges")


def file_totals(summaries: DataFrame) -> DataFrame:
    """Per file its totals and the running totals in order of arrival."""
    files = summaries.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"), F.sum("n_rows").alias("n_rows"), charge_sum("sum_charge").alias("sum_charge"))
    return running_file_totals(files)
