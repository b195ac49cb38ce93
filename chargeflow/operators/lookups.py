"""Left lookups of rules and sectors: a miss keeps the reading with nulls.

Every lookup side is small and counted by the rule loader, so it is broadcast and
the readings are never shuffled; a rule table too large to broadcast falls back to
a shuffle join chosen by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.text import sector_key
from chargeflow.sources.rules import RuleSet

SECTOR_KEY = "sector_key"


def with_sector_key(readings: DataFrame, source: str = "sector") -> DataFrame:
    """Add the normalised matching key of the delivered sector."""
    if SECTOR_KEY in readings.columns:
        return readings
    return readings.withColumn(SECTOR_KEY, sector_key(source))


def join_tariff(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `rate`: the tariff of the reading's sector and, where the rule names one,
    its stratum.

    A rule naming the reading's stratum is preferred over the sector's rule for any
    stratum, so each reading gets at most one rate.
    """
    df = with_sector_key(readings)
    specific = rules.lookup(
        "tariffs",
        rules.tariffs.where(F.col("stratum").isNotNull()).select(
            F.col("sector_key").alias("_t_key"), F.col("stratum").alias("_t_stratum"), F.col("rate").alias("_t_rate")
        ),
    )
    wildcard = rules.lookup(
        "tariffs",
        rules.tariffs.where(F.col("stratum").isNull()).select(
            F.col("sector_key").alias("_w_key"), F.col("rate").alias("_w_rate")
        ),
    )
    return (
        df.join(specific, (F.col(SECTOR_KEY) == F.col("_t_key")) & (F.col("stratum") == F.col("_t_stratum")), "left")
        .join(wildcard, F.col(SECTOR_KEY) == F.col("_w_key"), "left")
        .withColumn("rate", F.coalesce("_t_rate", "_w_rate"))
        .drop("_t_key", "_t_stratum", "_t_rate", "_w_key", "_w_rate")
    )


def join_cap(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `cap_amount`: the cap of the reading's year and sector, if any."""
    df = with_sector_key(readings)
    caps = rules.lookup(
        "caps",
        rules.caps.select(
            F.col("year").alias("_c_year"), F.col("sector_key").alias("_c_key"), F.col("cap_amount")
        ),
    )
    return df.join(
        caps, (F.col("year") == F.col("_c_year")) & (F.col(SECTOR_KEY) == F.col("_c_key")), "left"
    ).drop("_c_year", "_c_key")


def join_floor(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `floor_amount`: the minimum charge of the reading's year, if any."""
    floors = rules.lookup(
        "floors", rules.floors.select(F.col("year").alias("_f_year"), F.col("floor_amount"))
    )
    return readings.join(floors, F.col("year") == F.col("_f_year"), "left").drop("_f_year")


def encode_sector(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `sector_id` from the sector dimension, matched on the normalised name."""
    df = with_sector_key(readings)
    dim = rules.lookup(
        "sectors", rules.sectors.select(F.col("sector_key").alias("_s_key"), F.col("sector_id"))
    )
    return df.join(dim, F.col(SECTOR_KEY) == F.col("_s_key"), "left").drop("_s_key")
