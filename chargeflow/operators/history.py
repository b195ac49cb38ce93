"""Delivery history of the readings: versions, copies, late rows and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions.charges import MICROS_PER_DAY, utc_month_start, utc_year
from chargeflow.operators.quality import MAX_ID_LENGTH, id_counts, row_reason, stored

READING_COLUMNS = ["id", "year", "sector", "stratum", "consumption", "file_name", "line_no", "loaded_at"]
LATE_YEARS = 2


def latest_per_id(readings: DataFrame) -> DataFrame:
    """The latest delivered version of each non-null id, with its number of rows."""
    arrival = F.struct("loaded_at", "file_name", "line_no")
    latest = F.max_by(F.struct(*READING_COLUMNS), arrival)
    out = readings.where(F.col("id").isNotNull()).groupBy("id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_versions")
    )
    return out.select("id", *[F.col("_latest." + c).alias(c) for c in READING_COLUMNS if c != "id"], "n_versions")


def duplicate_lines(readings: DataFrame) -> DataFrame:
    """(file_name, line_no) pairs present on more than one row."""
    return (
        readings.groupBy("file_name", "line_no")
        .agg(F.any_value("id").alias("id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def conflicting_versions(readings: DataFrame) -> DataFrame:
    """Ids delivered with at least two distinct (year, sector, stratum, consumption)."""
    per_version = readings.where(F.col("id").isNotNull()).groupBy(
        "id", "year", "sector", "stratum", "consumption"
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return (
        per_version.groupBy("id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
            F.min("consumption").alias("min_consumption"),
            F.max("consumption").alias("max_consumption"),
        )
        .where(F.col("n_versions") >= 2)
    )


def years_late() -> F.Column:
    """Calendar years (UTC) between a reading's billing year and its arrival."""
    return (utc_year(F.col("loaded_at")) - F.col("year")).cast("int")


def late_readings(readings: DataFrame, min_years: int = LATE_YEARS) -> DataFrame:
    """Rows delivered min_years or more calendar years (UTC) after their billing year."""
    return readings.where(F.col("year").isNotNull()).withColumn("years_late", years_late()).where(
        F.col("years_late") >= min_years
    ).select("file_name", "line_no", "id", "year", "loaded_at", "years_late")


def file_arrivals_report(readings: DataFrame, min_years: int = LATE_YEARS) -> DataFrame:
    """Per file: arrival, rows, line range, gaps, years covered and late rows."""
    late = F.col("year").isNotNull() & (years_late() >= min_years)
    return readings.groupBy("file_name").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("line_no").alias("min_line"),
        F.max("line_no").alias("max_line"),
        (F.max("line_no") - F.min("line_no") + 1 - F.countDistinct("line_no")).alias("n_gaps"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )


def file_quality(encoded_with_rate: DataFrame) -> DataFrame:
    """Per file counts of each kind of defect. Input carries sector_id and rate."""
    counts = stored(id_counts(encoded_with_rate).where(F.col("n_copies") > 1).select(
        F.col("id").alias("_rid"), F.lit(True).alias("_repeated")
    ))
    # Rows without an id spread over the join by their line; ids from that key match nothing.
    key = F.coalesce("id", F.concat(F.lit("\0"), F.xxhash64("file_name", "line_no").cast("string")))
    df = encoded_with_rate.withColumn("_key", key).join(counts, F.col("_key") == F.col("_rid"), "left")
    amount = F.col("consumption")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("id").isNull()).alias("n_null_id"),
        n(F.length("id") > MAX_ID_LENGTH).alias("n_long_id"),
        n(F.col("sector_id").isNull()).alias("n_unknown_sector"),
        n(F.col("rate").isNull()).alias("n_no_tariff"),
        n(amount.isNull()).alias("n_null_consumption"),
        n(amount <= 0).alias("n_nonpositive"),
        n(F.col("_repeated").isNotNull()).alias("n_repeated_id"),
    )


VERSION_VALUES = ["year", "sector_id", "stratum", "consumption", "rate", "charge"]


def charge_versions(rated: DataFrame) -> DataFrame:
    """Every version of each id's rated values with the period it was valid.

    Only rows that could be loaded count, and of those arriving at one instant the last
    by file and line. A row with the values of the row before it starts no version.
    The windows see one row per id and arrival, so an id sent many times in one delivery
    is already combined within the tasks that read it.
    """
    last = F.max_by(F.struct(*VERSION_VALUES), F.struct("file_name", "line_no"))
    arrivals = rated.where(row_reason(rated).isNull()).groupBy("id", "loaded_at").agg(last.alias("_values"))
    in_order = Window.partitionBy("id").orderBy("loaded_at")
    started = arrivals.withColumn("_before", F.lag("_values").over(in_order)).where(
        ~F.col("_values").eqNullSafe(F.col("_before"))
    )
    return started.select(
        "id",
        F.row_number().over(in_order).alias("version_no"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        *[F.col("_values." + c).alias(c) for c in VERSION_VALUES],
    )


def monthly_closings(versions: DataFrame) -> DataFrame:
    """Per month's end and billing year, the charges that were known then.

    `versions` is what `charge_versions` returns. A version counts at every month's end from
    its start to its replacement. It enters the totals of one month and leaves those of a
    later one, so a long history costs two rows per version and not one per month; running
    sums over the few months and years give the figures of each closing.
    """
    latest = Window.partitionBy("id").orderBy("version_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = versions.withColumn("_final", F.last("charge").over(latest))
    figures = {
        "n_readings": F.lit(1), "sum_charge": F.col("charge"), "final_charge": F.col("_final"),
        "n_restated": (~F.col("charge").eqNullSafe(F.col("_final"))).cast("int"),
    }
    # The closing of a month is the first instant of the next one.
    change = lambda at, sign: F.struct(F.add_months(utc_month_start(F.col(at)), 1).alias("month"), F.lit(sign).alias("sign"))
    changes = known.withColumn("_change", F.explode(F.array(change("valid_from", 1), change("valid_to", -1)))).where("_change.month IS NOT NULL")
    per_month = changes.groupBy("year", F.col("_change.month").alias("month")).agg(
        *[F.sum(value * F.col("_change.sign")).alias(name) for name, value in figures.items()])
    in_order = Window.partitionBy("year").orderBy("month")
    last_closing = F.max("month").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last_closing)
    steps = per_month.select("year", "month", until.alias("until"), *[F.sum(name).over(in_order).alias(name) for name in figures])
    closings = steps.where("n_readings > 0").withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return closings.select(
        F.timestamp_micros(F.unix_date("month") * MICROS_PER_DAY).alias("closing"), "year",
        F.col("n_readings").cast("bigint"), F.col("sum_charge").cast("decimal(38,2)"),
        F.col("final_charge").cast("decimal(38,2)"), F.col("n_restated").cast("bigint"),
    )
