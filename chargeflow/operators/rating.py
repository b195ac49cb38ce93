"""Rating of readings: tariff, then cap, then floor.

`rate_readings` is exact: consumption at cents, decimal arithmetic, one output row
per reading. `rate_readings_compat` reproduces the original job, with rules held in
single precision, case-sensitive cap and sector lookups, a cap that is dropped in
years without a floor and a null charge that becomes the floor.

Both are chains of row-local expressions and broadcast lookups, so they never
shuffle the readings and serve batch and streaming inputs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.charges import apply_cap, apply_floor, at_cents, compat_charge, percent_of
from chargeflow.operators.lookups import encode_sector, join_cap, join_floor, join_tariff, with_sector_key
from chargeflow.sources.rules import RuleSet

# The seven columns of the fact table, in order.
FACT_COLUMNS = ["id", "year", "sector_id", "stratum", "consumption", "rate", "charge"]

# The fact names used by the relational target.
RELATIONAL_NAMES = {
    "id": "ID",
    "year": "YEAR",
    "sector_id": "SECTOR_ID",
    "stratum": "STRATUM",
    "consumption": "CONSUMPTION",
    "rate": "RATE",
    "charge": "CALCULATED_RATE",
}

# Types of the fact columns as rated, and as stored by the relational target.
FACT_TYPES = {
    "id": "string", "year": "int", "sector_id": "int", "stratum": "int",
    "consumption": "decimal(18,2)", "rate": "decimal(7,2)", "charge": "decimal(18,2)",
}
STORED_TYPES = {**FACT_TYPES, "consumption": "double", "rate": "double", "charge": "double"}


def with_raw_charge(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the tariff `rate`, `consumption` at cents and the uncapped `raw_charge`."""
    df = join_tariff(readings, rules).withColumn("consumption", at_cents(F.col("consumption").cast("double")))
    return df.withColumn("raw_charge", percent_of(F.col("consumption"), F.col("rate")))


def with_capped_charge(rated: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `cap_amount` and `capped_charge` to rows carrying `raw_charge`."""
    df = join_cap(rated, rules)
    return df.withColumn("capped_charge", apply_cap(F.col("raw_charge"), F.col("cap_amount")))


def with_charge(capped: DataFrame, rules: RuleSet) -> DataFrame:
    """Add `floor_amount` and the final `charge` to rows carrying `capped_charge`."""
    df = join_floor(capped, rules)
    return df.withColumn("charge", apply_floor(F.col("capped_charge"), F.col("floor_amount")))


def rate_readings(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Rate every reading under exact rules, keeping its other columns as helpers.

    Adds sector_key, rate, raw_charge, cap_amount, capped_charge, floor_amount,
    charge and sector_id, and replaces consumption by its value at cents. One output
    row per input row; a reading with no tariff or no consumption gets a null charge.
    """
    df = with_sector_key(readings)
    df = with_charge(with_capped_charge(with_raw_charge(df, rules), rules), rules)
    return encode_sector(df, rules)


def rated_facts(facts: DataFrame, rules: RuleSet) -> DataFrame:
    """Loaded facts rated like readings with the dimension's name of their sector; the fact
    itself is in `_fact`."""
    names = rules.lookup("sectors", rules.sectors.select(F.col("sector_id").alias("_sid"), F.col("sector_name").alias("_sector")))
    as_readings = facts.join(names, F.col("sector_id") == F.col("_sid"), "left").select(
        F.struct(*facts.columns).alias("_fact"), "year", F.col("_sector").alias("sector"), "stratum", "consumption"
    )
    return rate_readings(as_readings, rules)


def rerate_facts(facts: DataFrame, rules: RuleSet, charge_as: str, rate_as: str | None = None) -> DataFrame:
    """Add the charge (and rate) that loaded facts get under `rules`. Stored rates and
    charges are left alone."""
    added = [F.col("charge").alias(charge_as)] + ([F.col("rate").alias(rate_as)] if rate_as else [])
    return rated_facts(facts, rules).select("_fact.*", *added)


def project_fact(rated: DataFrame) -> DataFrame:
    """Exactly the seven fact columns, in order."""
    return rated.select(*FACT_COLUMNS)


def as_stored(facts: DataFrame) -> DataFrame:
    """Fact rows cast to the stored types: money and rate as double."""
    return facts.select(*[F.col(c).cast(STORED_TYPES[c]).alias(c) for c in FACT_COLUMNS])


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename to the relational fact names; absent names are ignored and unmapped
    columns keep their names and order."""
    mapping = RELATIONAL_NAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def compat_tariff_matches(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """The original job's tariff join: one output row per matching tariff row.

    Sectors match on space-trimmed, lower-cased names. Only a reading whose trimmed
    sector is exactly `Residencial` must also match the stratum, so other spellings
    of it match every residential rule. No match keeps one row with a null rate.
    """
    t = rules.lookup(
        "tariffs",
        rules.tariffs.select(
            F.col("sector_key").alias("_t_key"), F.col("stratum").alias("_t_stratum"), F.col("rate")
        ),
    )
    df = readings.withColumn("_r_trim", F.trim("sector"))
    cond = (F.lower("_r_trim") == F.col("_t_key")) & F.when(
        F.col("_r_trim") == F.lit("Residencial"), F.col("stratum") == F.col("_t_stratum")
    ).otherwise(F.lit(True))
    return df.join(t, cond, "left").drop("_t_key", "_t_stratum")


def compat_bounds(rated: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the original job's cap (year and trimmed sector, case-sensitive) and floor."""
    caps = rules.lookup(
        "caps", rules.caps.select(F.col("year").alias("_c_year"), F.col("sector").alias("_c_sector"), "cap_amount")
    )
    floors = rules.lookup("floors", rules.floors.select(F.col("year").alias("_f_year"), "floor_amount"))
    return (
        rated.join(caps, (F.col("year") == F.col("_c_year")) & (F.col("_r_trim") == F.col("_c_sector")), "left")
        .join(floors, F.col("year") == F.col("_f_year"), "left")
        .drop("_c_year", "_c_sector", "_f_year")
    )


def compat_sector_id(rated: DataFrame, rules: RuleSet) -> DataFrame:
    """The original job's sector id: the space-trimmed name equal to a dimension name."""
    dim = rules.lookup("sectors", rules.sectors.select(F.col("sector_name").alias("_s_name"), "sector_id"))
    return rated.join(dim, F.col("_r_trim") == F.col("_s_name"), "left").drop("_s_name")


def rate_readings_compat(readings: DataFrame, rules: RuleSet) -> DataFrame:
    """Rate readings exactly as the original job did (rules from load_compat_rules).

    consumption stays double; rate, cap and floor are single-precision values widened
    to double. Residential spellings other than `Residencial` fan out to one row per
    residential tariff.
    """
    df = compat_tariff_matches(readings.withColumn("consumption", F.col("consumption").cast("double")), rules)
    df = compat_bounds(df, rules)
    df = df.withColumn(
        "charge", compat_charge(F.col("consumption"), F.col("rate"), F.col("cap_amount"), F.col("floor_amount"))
    )
    return compat_sector_id(df, rules).drop("_r_trim")


def with_compat_charges(readings: DataFrame, rules: RuleSet, consumption: str = "consumption") -> DataFrame:
    """Add `compat_charges`: the original job's charges for this reading, one element
    per row its tariff join would produce.

    The tariff rules are gathered per space-trimmed, lower-cased sector into one
    broadcast lookup row, and the matching rules are selected per reading, so the
    readings keep one row each. Caps and floors must have unique keys here.
    """
    by_sector = rules.tariffs.groupBy(F.col("sector_key").alias("_ct_key")).agg(
        F.collect_list(F.struct(F.col("stratum"), F.col("rate"))).alias("_ct_rules")
    )
    df = readings.withColumn("_r_trim", F.trim("sector")).join(
        rules.lookup("tariffs", by_sector), F.lower("_r_trim") == F.col("_ct_key"), "left"
    )
    exact_residential = F.col("_r_trim") == F.lit("Residencial")
    matches = F.filter(
        F.coalesce(F.col("_ct_rules"), F.array().cast("array<struct<stratum:int,rate:double>>")),
        lambda r: F.when(exact_residential, F.coalesce(r["stratum"] == F.col("stratum"), F.lit(False))).otherwise(F.lit(True)),
    )
    caps = rules.lookup(
        "caps",
        rules.caps.select(F.col("year").alias("_cc_year"), F.col("sector").alias("_cc_sector"), F.col("cap_amount").alias("_cc_cap")),
    )
    floors = rules.lookup("floors", rules.floors.select(F.col("year").alias("_cf_year"), F.col("floor_amount").alias("_cf_floor")))
    df = (
        df.join(caps, (F.col("year") == F.col("_cc_year")) & (F.col("_r_trim") == F.col("_cc_sector")), "left")
        .join(floors, F.col("year") == F.col("_cf_year"), "left")
    )
    amount = F.col(consumption).cast("double")

    def charge_for(rate):
        return compat_charge(amount, rate, F.col("_cc_cap"), F.col("_cf_floor"))

    charges = F.when(F.size(matches) == 0, F.array(charge_for(F.lit(None).cast("double")))).otherwise(
        F.transform(matches, lambda r: charge_for(r["rate"]))
    )
    return df.withColumn("compat_charges", charges).drop(
        "_r_trim", "_ct_key", "_ct_rules", "_cc_year", "_cc_sector", "_cc_cap", "_cf_year", "_cf_floor"
    )
