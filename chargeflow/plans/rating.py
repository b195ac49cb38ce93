"""Rating jobs: rules, lookups, charges and the comparison of both rule modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.money import parse_money_lenient, parse_percent_lenient
from chargeflow.functions.text import sector_key, strip_blanks
from chargeflow.operators import neutral_tariffs, rating, reports
from chargeflow.operators.lookups import encode_sector as _encode_sector
from chargeflow.operators.lookups import join_cap as _join_cap
from chargeflow.operators.lookups import join_floor as _join_floor
from chargeflow.operators.lookups import join_tariff as _join_tariff
from chargeflow.sources import rules as rule_tables
from chargeflow.sources.rules import rule_rows, typed_caps, typed_floors, typed_sectors, typed_tariffs
from chargeflow.sources.tables import PROPOSED, Tables


def rated(spark: SparkSession, root: str) -> DataFrame:
    """All readings rated under exact rules, with helper columns."""
    t = Tables(spark, root)
    return rating.rate_readings(t.readings(), t.rules())


def rate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's charge under exact rules: the seven fact columns."""
    return rating.project_fact(rated(spark, root))


def rate_readings_compat(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's charge as the original job computed it."""
    t = Tables(spark, root)
    out = rating.rate_readings_compat(t.readings(), t.compat_rules())
    return out.select(*rating.FACT_COLUMNS)


def project_fact(spark: SparkSession, root: str) -> DataFrame:
    """Rated readings, helper columns and all, reduced to the fact columns."""
    return rating.project_fact(rated(spark, root))


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The loaded fact table under the relational target's column names."""
    return rating.rename_columns(Tables(spark, root).facts())


def join_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the tariff rate of its sector and stratum."""
    t = Tables(spark, root)
    return _join_tariff(t.readings(), t.rules(("tariffs",))).select("file_name", "line_no", "id", "sector", "stratum", "rate")


def join_cap(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the cap of its year and sector."""
    t = Tables(spark, root)
    return _join_cap(t.readings(), t.rules(("caps",))).select("file_name", "line_no", "year", "sector", "cap_amount")


def join_floor(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the minimum charge of its year."""
    t = Tables(spark, root)
    return _join_floor(t.readings(), t.rules(("floors",))).select("file_name", "line_no", "year", "floor_amount")


def encode_sector(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the dimension's id of its sector."""
    t = Tables(spark, root)
    return _encode_sector(t.readings(), t.rules(("sectors",))).select("file_name", "line_no", "sector", "sector_id")


def percent_charge(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's uncapped charge: consumption times rate in percent."""
    t = Tables(spark, root)
    df = rating.with_raw_charge(t.readings(), t.rules(("tariffs",)))
    return df.select("file_name", "line_no", "consumption", "rate", "raw_charge")


def apply_cap(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's uncapped charge limited by its yearly sector cap."""
    t = Tables(spark, root)
    rules = t.rules(("tariffs", "caps"))
    df = rating.with_capped_charge(rating.with_raw_charge(t.readings(), rules), rules)
    return df.select("file_name", "line_no", "raw_charge", "cap_amount", "capped_charge")


def apply_floor(spark: SparkSession, root: str) -> DataFrame:
    """Each capped charge raised to the yearly minimum charge."""
    return rated(spark, root).select("file_name", "line_no", "capped_charge", "floor_amount", "charge")


def parse_locale_money(spark: SparkSession, root: str) -> DataFrame:
    """Cap and floor texts read as exact amounts."""
    t = Tables(spark, root)
    _, caps, floors = t.rule_tables()
    return caps.select(
        F.lit("cap").alias("source"), "year", "sector", parse_money_lenient("cap_text").alias("amount")
    ).unionByName(
        floors.select(
            F.lit("floor").alias("source"), "year", F.lit(None).cast("string").alias("sector"),
            parse_money_lenient("floor_text").alias("amount"),
        )
    )


def parse_locale_percent(spark: SparkSession, root: str) -> DataFrame:
    """Tariff texts read as rates in percentage points."""
    tariffs, _, _ = Tables(spark, root).rule_tables()
    return tariffs.select(
        strip_blanks("sector").alias("sector"),
        F.trim("stratum").try_cast("int").alias("stratum"),
        parse_percent_lenient("rate_text").alias("rate"),
    )


def normalize_key(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered sector spelling, its matching key and its row count."""
    readings = Tables(spark, root).table("readings")
    return readings.groupBy("sector").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "sector", sector_key("sector").alias("sector_key"), "n_rows"
    )


def load_rule_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three rule tables typed into one; fails on repeated keys or bad values."""
    t = Tables(spark, root)
    t.rules(("tariffs", "caps", "floors"))
    tariffs, caps, floors = t.rule_tables()
    return rule_rows(typed_tariffs(tariffs), typed_caps(caps), typed_floors(floors))


def rule_problems(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys and malformed values in the rule tables and the sector
    dimension, one row each, so the hand-kept files can be fixed before a run."""
    t = Tables(spark, root)
    tariffs, caps, floors = t.rule_tables()
    return rule_tables.rule_problems(typed_tariffs(tariffs), typed_caps(caps), typed_floors(floors),
                                     typed_sectors(t.sectors()))


def semantics_diff(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose compat charge differs from the exact one.

    Both rule modes are evaluated on the same row: the compat tariff matches come
    from one broadcast lookup of all tariff rows per sector, filtered per reading,
    so a fan-out is counted without duplicating rows or shuffling.
    """
    t = Tables(spark, root)
    rules, compat = t.rules(), t.compat_rules()
    readings = t.readings().withColumn("_consumption_in", F.col("consumption").cast("double"))
    exact = rating.rate_readings(readings, rules)
    with_compat = rating.with_compat_charges(exact, compat, consumption="_consumption_in")
    compat_rows = F.size("compat_charges")
    non_null = F.filter("compat_charges", lambda c: c.isNotNull())
    single = F.element_at("compat_charges", 1)
    differs = (
        (compat_rows != 1)
        | (F.col("charge").isNull() != single.isNull())
        | (F.abs(single - F.col("charge").cast("double")) >= 0.005)
    )
    return with_compat.where(differs).select(
        "file_name",
        "line_no",
        F.col("charge").alias("exact_charge"),
        compat_rows.cast("bigint").alias("compat_rows"),
        F.array_min(non_null).alias("compat_min"),
        F.array_max(non_null).alias("compat_max"),
    )


def rerate_loaded_facts(spark: SparkSession, root: str) -> DataFrame:
    """The loaded facts re-rated under the current rules, next to the stored charge."""
    t = Tables(spark, root)
    out = rating.rerate_facts(t.facts(), t.rules(), "new_charge", "new_rate")
    return out.select("id", F.col("charge").cast("double").alias("old_charge"), "new_rate", "new_charge")


def rerate_by_rule_change(spark: SparkSession, root: str) -> DataFrame:
    """What the proposed rules would change in the bills of the loaded facts, per sector
    and year; refuses repeated keys and malformed values in either rule set."""
    t = Tables(spark, root)
    current, proposed = t.rules(), t.rules(prefix=PROPOSED)
    facts = t.facts().select("sector_id", "year", "stratum", "consumption")
    both = rating.rerate_facts(rating.rerate_facts(facts, current, "current_charge"), proposed, "proposed_charge")
    return reports.rule_change(both)


def revenue_neutral_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, the factor on the proposed tariffs at which the proposed rules bring in as
    much as the current ones; refuses repeated keys and malformed values in either rule set."""
    t = Tables(spark, root)
    return neutral_tariffs.revenue_neutral_factors(t.facts(), t.rules(), t.rules(prefix=PROPOSED))
