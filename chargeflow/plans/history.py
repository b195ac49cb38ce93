"""Reports on how the readings were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.operators import history
from chargeflow.operators.lookups import encode_sector, join_tariff
from chargeflow.operators.rating import rate_readings
from chargeflow.sources.tables import Tables


def latest_reading_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivered version of every reading id, with its number of rows."""
    return history.latest_per_id(Tables(spark, root).readings())


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines present more than once, with their number of copies."""
    return history.duplicate_lines(Tables(spark, root).readings()).select("file_name", "line_no", "id", "n_copies")


def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered with differing values, with the spread of their versions."""
    return history.conflicting_versions(Tables(spark, root).readings()).select(
        "id", "n_rows", "n_versions", "first_loaded_at", "last_loaded_at", "min_consumption", "max_consumption"
    )


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings delivered two or more calendar years after their billing year."""
    return history.late_readings(Tables(spark, root).readings())


def file_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: arrival, rows, line range, gaps, years and late rows."""
    return history.file_arrivals_report(Tables(spark, root).readings())


def file_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: the count of each kind of defect."""
    t = Tables(spark, root)
    rules = t.rules(()).one_per_key()
    return history.file_quality(join_tariff(encode_sector(t.readings(), rules), rules))


def charge_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each reading's charge, numbered, with the time it was valid."""
    t = Tables(spark, root)
    return history.charge_versions(rate_readings(t.readings(), t.rules()))


def monthly_closings(spark: SparkSession, root: str) -> DataFrame:
    """Charges per billing year as known at each month's end, and what corrections made of them."""
    return history.monthly_closings(charge_history(spark, root))
