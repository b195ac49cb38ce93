"""Constraint checks and validation of the readings against the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from chargeflow.operators import loading, quality
from chargeflow.operators.rating import rate_readings
from chargeflow.plans.rating import rated
from chargeflow.sources.tables import Tables


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose id repeats within the load or is already in the fact table."""
    t = Tables(spark, root)
    return quality.duplicate_keys(t.readings(), existing=t.facts()).select(
        "file_name", "line_no", "id", "reason", "n_copies"
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rated readings missing a value the fact table requires, one row per column."""
    return quality.missing_values(rated(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose sector id has no row in the sector dimension."""
    t = Tables(spark, root)
    return quality.orphans(t.facts(), t.rules(("sectors",))).select("id", "sector_id")


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose id or consumption does not fit the fact columns."""
    return quality.nonconforming(Tables(spark, root).readings())


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Every reading rated and marked with the first reason it would be rejected."""
    t = Tables(spark, root)
    return loading.classify(rate_readings(t.readings(with_ref=True), t.rules()))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading the fact load rejects, with the first reason it fails."""
    return loading.rejected_rows(classified(spark, root))


def quarantine_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per delivered file and reason, to hold senders to account."""
    rejected = loading.rejected_rows(classified(spark, root))
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
