"""Checks of the fact table's constraints, as data-quality jobs.

A parquet table enforces neither keys nor NOT NULL, so each check returns the
offending rows with a reason. Key checks aggregate per id first, so a key shared
by many rows costs one partial aggregate per task rather than one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.sources.rules import RuleSet
from chargeflow.session import checkpoint_root

MAX_ID_LENGTH = 255
# decimal(18,2) holds 16 integer digits.
MAX_MONEY = 10 ** 16
REQUIRED_FACT_COLUMNS = ["id", "sector_id", "rate", "charge"]

# Flags of readings whose delivered line could not be parsed, or whose file has no usable
# header; tables of readings lack them.
MALFORMED, BAD_HEADER = "malformed", "bad_header"

# Rejection reasons in the order they are tested.
REASONS = ["bad_header", "malformed_line", "missing_id", "id_too_long", "unknown_sector", "no_tariff", "missing_charge", "duplicate_id"]


def stored(df: DataFrame) -> DataFrame:
    """df written to the shared checkpoint folder. A join with it has plain shuffles on
    both sides, which adaptive execution can split where one key is very frequent."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def id_counts(readings: DataFrame) -> DataFrame:
    """id and n_copies, the number of rows carrying it (non-null ids only)."""
    return readings.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_keys(readings: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Rows whose id repeats within the load ('repeated') or is already loaded
    ('already_loaded'); one output row per (row, reason)."""
    counts = id_counts(readings)
    if existing is not None:
        loaded = existing.select(F.col("id").alias("_loaded_id")).distinct()
        counts = counts.join(loaded, F.col("id") == F.col("_loaded_id"), "left").withColumn(
            "_loaded", F.col("_loaded_id").isNotNull()
        ).drop("_loaded_id")
    else:
        counts = counts.withColumn("_loaded", F.lit(False))
    flagged = stored(counts.where((F.col("n_copies") > 1) | F.col("_loaded")))
    reasons = F.filter(
        F.array(
            F.when(F.col("n_copies") > 1, F.lit("repeated")),
            F.when(F.col("_loaded"), F.lit("already_loaded")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        readings.where(F.col("id").isNotNull())
        .select("file_name", "line_no", "id")
        .join(flagged, "id")
        .select("file_name", "line_no", "id", F.explode(reasons).alias("reason"), "n_copies")
    )


def missing_values(rated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (row, required column that is null): file_name, line_no, column_name."""
    columns = REQUIRED_FACT_COLUMNS if columns is None else columns
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return rated.select("file_name", "line_no", F.explode(missing).alias("column_name"))


def orphans(facts: DataFrame, rules: RuleSet, key: str = "sector_id") -> DataFrame:
    """Fact rows whose non-null sector_id has no row in the sector dimension."""
    parent = rules.lookup("sectors", rules.sectors.select(F.col("sector_id").alias("_parent")))
    return facts.where(F.col(key).isNotNull()).join(parent, F.col(key) == F.col("_parent"), "left_anti")


def nonconforming(readings: DataFrame) -> DataFrame:
    """One row per (reading, value that does not fit the fact column types)."""
    id_len = F.length("id")
    amount = F.col("consumption").cast("double")
    too_long = F.when(id_len > MAX_ID_LENGTH, F.struct(F.lit("id_too_long").alias("violation"), id_len.alias("length")))
    out_of_range = F.when(
        amount.isNotNull() & F.col("consumption").cast("double").try_cast("decimal(18,2)").isNull(),
        F.struct(F.lit("consumption_out_of_range").alias("violation"), F.lit(None).cast("int").alias("length")),
    )
    found = F.filter(F.array(too_long, out_of_range), lambda x: x.isNotNull())
    return readings.select("file_name", "line_no", F.explode(found).alias("v")).select(
        "file_name", "line_no", "v.violation", "v.length"
    )


def row_reason(rated: DataFrame) -> F.Column:
    """The first reason a rated row cannot be loaded, ignoring other rows; null if none."""
    flag = lambda name: F.col(name) if name in rated.columns else F.lit(False)
    return (
        F.when(flag(BAD_HEADER), F.lit("bad_header"))
        .when(flag(MALFORMED), F.lit("malformed_line"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.length("id") > MAX_ID_LENGTH, F.lit("id_too_long"))
        .when(F.col("sector_id").isNull(), F.lit("unknown_sector"))
        .when(F.col("rate").isNull(), F.lit("no_tariff"))
        .when(F.col("charge").isNull(), F.lit("missing_charge"))
    )
