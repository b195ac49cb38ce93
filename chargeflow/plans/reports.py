"""Billing reports over the rated readings and the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from chargeflow.operators import loading, outliers, reports
from chargeflow.operators.lookups import encode_sector, join_tariff
from chargeflow.plans.loads import load_with_quarantine, upsert_facts
from chargeflow.plans.quality import classified
from chargeflow.plans.rating import rated
from chargeflow.sources.tables import Tables


def charge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, average, sum, minimum and maximum charge over all rated readings."""
    return reports.charge_summary(rated(spark, root))


def charge_summary_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """The billing summary per sector, with the sector's name."""
    t = Tables(spark, root)
    return reports.summary_by_sector(rated(spark, root), t.rules())


def charge_summary_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The billing summary per billing year."""
    return reports.summary_by(rated(spark, root), ["year"]).select(
        "year", "n_rows", "n_charged", "sum_charge", "avg_charge", "min_charge", "max_charge"
    )


def charge_by_year_sector(spark: SparkSession, root: str) -> DataFrame:
    """Charge totals by year and sector, with year subtotals and a grand total."""
    return reports.charge_rollup(rated(spark, root))


def charge_by_stratum(spark: SparkSession, root: str) -> DataFrame:
    """Residential billing by stratum, with the rows paying only the floor."""
    return reports.charge_by_stratum(rated(spark, root))


def cap_floor_impact(spark: SparkSession, root: str) -> DataFrame:
    """What caps removed and floors added, per year and sector."""
    return reports.cap_floor_impact(rated(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each year and sector in the readings, whether tariff, cap and floor exist."""
    t = Tables(spark, root)
    rules = t.rules(()).one_per_key()
    return reports.rule_coverage(encode_sector(t.readings(), rules), rules)


def unmatched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings without a tariff, grouped by normalised sector and stratum."""
    t = Tables(spark, root)
    return reports.unmatched_readings(join_tariff(t.readings(), t.rules(()).one_per_key()))


def top_charges_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest loaded charges of each billing year."""
    return reports.top_charges(loading.accepted_facts(classified(spark, root)))


def approx_charge_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge per sector."""
    return reports.charge_quantiles(rated(spark, root))


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reading ids per sector and overall."""
    t = Tables(spark, root)
    return reports.distinct_ids(encode_sector(t.readings(), t.rules(("sectors",))))


def query_report(spark: SparkSession, root: str) -> DataFrame:
    """The summary of the fact table as loaded, as label and value pairs."""
    return reports.as_label_values(reports.charge_summary(load_with_quarantine(spark, root)))


def facts_summary_after_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-sector totals of the fact table after merging the readings."""
    return reports.sector_totals(upsert_facts(spark, root))


def abnormal_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Readings far above their sector's median, to look at before they are billed."""
    t = Tables(spark, root)
    return outliers.abnormal_consumption(t.readings(), t.rules(("sectors",)))
