"""Readings far above what is usual in their sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.charges import at_cents
from chargeflow.operators.lookups import encode_sector
from chargeflow.operators.ordering import running_totals
from chargeflow.sources.rules import RuleSet

DEFAULT_FACTOR = 100


def sector_medians(consumed: DataFrame) -> DataFrame:
    """The exact lower median of `consumption` per sector_id, as `usual`.

    Equal amounts are counted first; running counts over the distinct amounts then show
    where half of a sector's rows is reached, so no task holds a whole sector.
    """
    amounts = consumed.groupBy("sector_id", "consumption").agg(F.count(F.lit(1)).alias("_n"))
    counted = running_totals(amounts, ["consumption"], within="sector_id", sums={"_up_to": "_n"})
    sizes = counted.groupBy("sector_id").agg(F.max("_up_to").alias("_size"))
    return (
        counted.join(sizes, "sector_id").where(2 * F.col("_up_to") >= F.col("_size"))
        .groupBy("sector_id").agg(F.min("consumption").alias("usual"))
    )


def abnormal_consumption(readings: DataFrame, rules: RuleSet, factor: int = DEFAULT_FACTOR) -> DataFrame:
    """Readings whose consumption is at least `factor` times their sector's median.

    Amounts are taken at cents; readings without a known sector or with nothing consumed
    take no part. Every copy of a line is listed.
    """
    amount = at_cents(F.col("consumption").cast("double"))
    consumed = encode_sector(readings.withColumn("consumption", amount), rules).where(
        (F.col("consumption") > 0) & F.col("sector_id").isNotNull()
    )
    usual = rules.lookup("sectors", sector_medians(consumed))
    return consumed.join(usual, "sector_id").where(F.col("consumption") >= factor * F.col("usual")).select(
        "file_name", "line_no", "id", "sector_id", "consumption", "usual"
    )
