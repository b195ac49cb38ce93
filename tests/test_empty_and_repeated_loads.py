"""Loads that accept nothing, loads repeated under other rules, and files in several parts."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F
from rules_fixture import TARIFFS, rule_frames

from chargeflow.operators import loading, quality, rating
from chargeflow.sources.rules import load_rules
from chargeflow.sources.tables import with_row_ref

SCHEMA = ("id string, year int, sector string, stratum int, consumption double, "
          "file_name string, line_no bigint, loaded_at timestamp")
T0 = dt.datetime(2024, 1, 1)
BAD = [("x", 1995, "Rural", None, 1.0, "f0", 2, T0)]
GOOD = [("a", 1995, "Oficial", None, 100.0, "f1", 2, T0), ("b", 1995, "Especial", None, 5.0, "f1", 3, T0)]


def frame(spark, rows):
    return with_row_ref(spark.createDataFrame(rows, SCHEMA))


def facts(spark, store):
    return sorted(r["id"] for r in loading.read_partitioned(spark, store.facts, loading.FACT_SCHEMA).collect())


def test_a_merge_without_valid_rows_changes_nothing(spark, scratch):
    rules = load_rules(*rule_frames(spark))
    rate = lambda rows: loading.accepted_facts(loading.classify(rating.rate_readings(frame(spark, rows), rules), keep="last"))
    loading.create_bucketed_facts(rate(GOOD), scratch + "/facts", 4)
    assert sorted(r["id"] for r in loading.upsert_facts(spark, scratch + "/facts", rate(BAD)).collect()) == ["a", "b"]


def test_a_hot_id_and_missing_ids_are_spread_over_tasks(spark):
    """Most rows carry one id or none; still no task gets most of them."""
    def largest_share(share_of):
        rows = spark.range(60_000).select(
            F.when(F.col("id") % 10 < 7, share_of).otherwise(F.col("id").cast("string")).alias("id"),
            F.lit(1995).alias("year"), F.lit("Oficial").alias("sector"), F.lit(None).cast("int").alias("stratum"),
            F.lit(100.0).alias("consumption"), F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.lit(T0).alias("loaded_at"))
        rated = rating.rate_readings(with_row_ref(rows), load_rules(*rule_frames(spark)))
        placed = loading.classify(rated).withColumn("task", F.spark_partition_id())
        sizes = quality.stored(placed).groupBy("task").count().collect()
        return max(r["count"] for r in sizes) / 60_000

    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        assert largest_share(F.lit("hot")) < 0.6
        assert largest_share(F.lit(None).cast("string")) < 0.6
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_repeated_rule_keys_do_not_stop_existence_reports(spark):
    rules = load_rules(*rule_frames(spark, tariffs=[*TARIFFS, ("Oficial", None, "9,0%")]), checked=()).one_per_key()
    assert rules.tariffs.where("sector_key = 'oficial'").count() == 1
    assert quality.id_counts(frame(spark, GOOD)).count() == 2


def test_the_job_runs_from_the_command_line_without_settings(data_root, scratch):
    env = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS")}
    env["SPARK_CONF_DIR"] = scratch
    run = subprocess.run([sys.executable, "-m", "chargeflow", "job", "--data", f"{data_root}/sf0.001", "--target", f"{scratch}/star"],
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "fact rows" in run.stdout
