"""Billing summaries over rated readings or loaded facts.

All are grouped aggregates that Spark computes partially in every task before
the shuffle, so a heavily used group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.batches import charge_sum
from chargeflow.sources.rules import RuleSet

RESIDENTIAL_SECTOR_ID = 6
SUMMARY_LABELS = ["n_rows", "avg_charge", "sum_charge", "min_charge", "max_charge"]


def _avg(col: str = "charge") -> F.Column:
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def charge_summary(df: DataFrame, value: str = "charge") -> DataFrame:
    """count of rows, and average, sum, minimum and maximum of the non-null charges."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        _avg(value).alias("avg_charge"),
        F.sum(value).cast("decimal(38,2)").alias("sum_charge"),
        F.min(value).alias("min_charge"),
        F.max(value).alias("max_charge"),
    )


def summary_by(rated: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, charged rows, total, average, minimum and maximum charge per group."""
    return rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("charge").alias("n_charged"),
        F.sum("charge").cast("decimal(38,2)").alias("sum_charge"),
        _avg().alias("avg_charge"),
        F.min("charge").alias("min_charge"),
        F.max("charge").alias("max_charge"),
    )


def summary_by_sector(rated: DataFrame, rules: RuleSet) -> DataFrame:
    """summary_by over sector_id, with the dimension's sector name."""
    names = rules.lookup("sectors", rules.sectors.select(F.col("sector_id").alias("_sid"), "sector_name"))
    out = summary_by(rated, ["sector_id"])
    return out.join(names, F.col("sector_id") == F.col("_sid"), "left").select(
        "sector_id", "sector_name", "n_rows", "n_charged", "sum_charge", "avg_charge", "min_charge", "max_charge"
    )


def charge_rollup(rated: DataFrame) -> DataFrame:
    """Totals per (year, sector_id), per year and overall, labelled by level."""
    out = rated.rollup("year", "sector_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        charge_sum().alias("sum_charge"),
    )
    level = F.when(F.col("_gid") == 0, "year_sector").when(F.col("_gid") == 1, "year").otherwise("all")
    return out.select(level.alias("level"), "year", "sector_id", "n_rows", "sum_charge")


def charge_by_stratum(rated: DataFrame, sector_id: int = RESIDENTIAL_SECTOR_ID) -> DataFrame:
    """Residential rows by stratum: rows, charged rows, rows paying only the floor."""
    at_floor = (F.col("charge") == F.col("floor_amount")) & (F.col("raw_charge") < F.col("floor_amount"))
    return rated.where(F.col("sector_id") == F.lit(sector_id)).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("charge").alias("n_charged"),
        F.count(F.when(at_floor, F.lit(1))).alias("n_at_floor"),
        charge_sum().alias("sum_charge"),
        _avg().alias("avg_charge"),
    )


def cap_floor_impact(rated: DataFrame) -> DataFrame:
    """What caps removed and floors added, per (year, sector_id)."""
    capped = F.col("raw_charge") > F.col("cap_amount")
    floored = F.col("capped_charge") < F.col("floor_amount")
    zero = F.lit(0).cast("decimal(38,2)")
    return rated.where(F.col("raw_charge").isNotNull()).groupBy("year", "sector_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(capped, F.lit(1))).alias("n_capped"),
        F.count(F.when(floored, F.lit(1))).alias("n_floored"),
        F.count(F.when(capped & F.col("floor_amount").isNull(), F.lit(1))).alias("n_capped_no_floor"),
        F.coalesce(F.sum(F.when(capped, F.col("raw_charge") - F.col("cap_amount"))), zero).cast("decimal(38,2)").alias("cap_removed"),
        F.coalesce(F.sum(F.when(floored, F.col("floor_amount") - F.col("capped_charge"))), zero).cast("decimal(38,2)").alias("floor_added"),
    )


def rule_coverage(encoded: DataFrame, rules: RuleSet) -> DataFrame:
    """For each (year, sector_id) among readings, whether tariff, cap and floor exist."""
    groups = encoded.where(F.col("year").isNotNull() & F.col("sector_id").isNotNull()).groupBy("year", "sector_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = rules.lookup("sectors", rules.sectors.select(F.col("sector_id").alias("_sid"), F.col("sector_key").alias("_key")))
    tariff_keys = rules.lookup("tariffs", rules.tariffs.select(F.col("sector_key").alias("_tkey")).distinct())
    cap_keys = rules.lookup("caps", rules.caps.select(F.col("year").alias("_cy"), F.col("sector_key").alias("_ckey")).distinct())
    floor_years = rules.lookup("floors", rules.floors.select(F.col("year").alias("_fy")).distinct())
    out = (
        groups.join(keys, F.col("sector_id") == F.col("_sid"), "left")
        .join(tariff_keys, F.col("_key") == F.col("_tkey"), "left")
        .join(cap_keys, (F.col("year") == F.col("_cy")) & (F.col("_key") == F.col("_ckey")), "left")
        .join(floor_years, F.col("year") == F.col("_fy"), "left")
    )
    return out.select(
        "year", "sector_id", "n_rows",
        F.col("_tkey").isNotNull().alias("has_tariff"),
        F.col("_cy").isNotNull().alias("has_cap"),
        F.col("_fy").isNotNull().alias("has_floor"),
    )


def unmatched_readings(with_rate: DataFrame) -> DataFrame:
    """Readings without a tariff, grouped by normalised sector and stratum."""
    return with_rate.where(F.col("rate").isNull()).groupBy("sector_key", "stratum").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")
    )


def top_charges(facts: DataFrame, k: int = 10, by: str = "year") -> DataFrame:
    """The k largest charges per group, ties by id; Spark keeps a partial top k per
    task before shuffling."""
    w = Window.partitionBy(by).orderBy(F.col("charge").desc(), F.col("id").asc())
    return (
        facts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(by, F.col("rank").cast("int").alias("rank"), "id", "sector_id", "charge")
    )


def charge_quantiles(rated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per sector in one pass.

    With accuracy 10,000 the rank error is at most n / 10,000.
    """
    qs = F.percentile_approx(F.col("charge"), [0.5, 0.9, 0.99], accuracy)
    out = rated.where(F.col("charge").isNotNull()).groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n_charged"), qs.alias("_q")
    )
    return out.select(
        "sector_id", "n_charged",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def distinct_ids(encoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per sector and overall (HyperLogLog++)."""
    out = encoded.where(F.col("id").isNotNull()).rollup("sector_id").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).alias("approx_ids"),
    )
    return out.select(
        F.when(F.col("_gid") == 0, "sector").otherwise("all").alias("scope"), "sector_id", "n_rows", "approx_ids"
    )


def as_label_values(summary: DataFrame) -> DataFrame:
    """A one-row summary as (label, value) pairs, values as double."""
    return summary.select(
        *[F.col(c).cast("double").alias(c) for c in SUMMARY_LABELS]
    ).unpivot([], SUMMARY_LABELS, "label", "value")


def sector_totals(facts: DataFrame) -> DataFrame:
    """Rows, sum, minimum and maximum charge per sector of a fact table, as doubles."""
    return facts.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("charge").cast("double").alias("sum_charge"),
        F.min("charge").cast("double").alias("min_charge"),
        F.max("charge").cast("double").alias("max_charge"),
    )


def rule_change(rated_twice: DataFrame) -> DataFrame:
    """Per sector and year, the charges under current and proposed rules and how many
    facts pay more or less. Takes current_charge and proposed_charge per fact, null where
    a rule set gives none; such a fact adds nothing to that side's sum."""
    current, proposed = F.col("current_charge"), F.col("proposed_charge")
    total = lambda charge: F.coalesce(F.sum(charge), F.lit(0)).cast("decimal(38,2)")
    return rated_twice.groupBy("sector_id", "year").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count(current).alias("n_current"),
        F.count(proposed).alias("n_proposed"),
        total(current).alias("current_charge"),
        total(proposed).alias("proposed_charge"),
        (total(proposed) - total(current)).cast("decimal(38,2)").alias("change"),
        F.count_if(proposed > current).alias("n_raised"),
        F.count_if(proposed < current).alias("n_lowered"),
    )
