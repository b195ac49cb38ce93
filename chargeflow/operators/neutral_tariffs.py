"""The factor on proposed tariffs that brings in what the current rules do.

A sector's income rises with the factor in steps of cents, caps and floors, so it has no
formula. Each pass over the facts tries about fifty factors at once and leaves one of the gaps
between them, so three passes find the least of the 100,001 factors from 0 to 10.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.charges import apply_cap, apply_floor, percent_of
from chargeflow.operators.quality import stored
from chargeflow.operators.rating import rated_facts, rerate_facts
from chargeflow.sources.rules import RuleSet

LARGEST = 100_000  # ten-thousandths
STEPS = (2_500, 50, 1)


def revenue_neutral_factors(facts: DataFrame, current: RuleSet, proposed: RuleSet) -> DataFrame:
    """Per sector_id: n_facts, current_charge, factor and neutral_charge.

    Facts count that have a consumption above zero and a charge under both rule sets. `factor`
    is the least at which their charges under the proposed rules, with every rate multiplied by
    it, sum to `current_charge` or more; `neutral_charge` is that sum. Both are null where
    even a factor of 10 falls short.
    """
    priced = rerate_facts(facts.select("sector_id", "year", "stratum", "consumption"), current, "now")
    alike = ["sector_id", "consumption", "rate", "cap_amount", "floor_amount"]
    rated = rated_facts(priced, proposed).where("consumption > 0 AND charge IS NOT NULL AND _fact.now IS NOT NULL")
    # Facts that every factor treats alike are charged once and counted.
    counted = stored(rated.select(F.col("_fact.sector_id").alias("sector_id"), *alike[1:], F.col("_fact.now").alias("now"))
                     .groupBy(*alike).agg(F.count(F.lit(1)).alias("n"), F.sum("now").alias("now")))
    wanted = stored(counted.groupBy("sector_id").agg(
        F.sum("n").alias("n_facts"), F.sum("now").cast("decimal(38,2)").alias("current_charge")))

    found = wanted.select("sector_id", "current_charge", F.lit(0).alias("low"), F.lit(LARGEST).alias("high"))
    for step in STEPS:
        factor = (F.col("k").cast("decimal(6,0)") * F.lit(Decimal("0.0001"))).cast("decimal(6,4)")
        charge = apply_floor(apply_cap(percent_of(F.col("consumption"), F.col("rate") * factor), F.col("cap_amount")), F.col("floor_amount"))
        tried = counted.join(proposed.lookup("sectors", found), "sector_id").withColumn("k", F.explode(F.sequence("low", "high", F.lit(step))))
        sums = tried.groupBy("sector_id", "current_charge", "k").agg(F.sum(charge * F.col("n")).cast("decimal(38,2)").alias("neutral_charge"))
        least = sums.where("neutral_charge >= current_charge").groupBy("sector_id", "current_charge").agg(
            F.min("k").alias("high"), F.min_by("neutral_charge", "k").alias("neutral_charge"))
        found = stored(least.withColumn("low", F.greatest(F.col("high") - step, F.lit(0))))
    factor = (F.col("high") * F.lit(Decimal("0.0001"))).cast("decimal(6,4)")
    return wanted.join(found.select("sector_id", factor.alias("factor"), "neutral_charge"), "sector_id", "left").select(
        "sector_id", "n_facts", "current_charge", "factor", "neutral_charge")
