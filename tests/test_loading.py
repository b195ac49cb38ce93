"""Acceptance, quarantine and idempotent loads on small made-up readings."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rules_fixture import rule_frames

from chargeflow.operators import loading, quality
from chargeflow.operators.rating import rate_readings
from chargeflow.sources import versions
from chargeflow.sources.rules import load_rules

T0 = dt.datetime(2024, 1, 1)
SCHEMA = ("id string, year int, sector string, stratum int, consumption double, "
          "file_name string, line_no bigint, loaded_at timestamp")
LONG_ID = "x" * 256


def _readings(spark):
    rows = [
        ("a", 1995, "Oficial", None, 100.0, "f1", 2, T0),
        ("a", 1995, "Oficial", None, 100.0, "f1", 2, T0),            # the same line ingested twice
        ("a", 1995, "Oficial", None, 300.0, "f2", 2, T0 + dt.timedelta(days=1)),  # re-sent later
        (None, 1995, "Oficial", None, 100.0, "f1", 3, T0),
        (None, 1995, "Oficial", None, 100.0, "f1", 4, T0),
        (LONG_ID, 1995, "Oficial", None, 100.0, "f1", 5, T0),
        ("b", 1995, "Rural", None, 100.0, "f1", 6, T0),
        ("c", 1995, "Residencial", None, 100.0, "f1", 7, T0),
        ("d", 1995, "Oficial", None, None, "f1", 8, T0),
        ("e", 1995, " oficial\t", None, 100.0, "f2", 3, T0 + dt.timedelta(days=1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def rules(spark):
    return load_rules(*rule_frames(spark))


def test_reasons_and_one_accepted_row_per_id(spark, rules):
    classified = loading.classify(rate_readings(_readings(spark), rules))
    got = sorted((r["id"] or "", r["file_name"], r["line_no"], r["reason"] or "") for r in classified.collect())
    assert got == sorted([
        ("a", "f1", 2, ""), ("a", "f1", 2, "duplicate_id"), ("a", "f2", 2, "duplicate_id"),
        ("", "f1", 3, "missing_id"), ("", "f1", 4, "missing_id"), (LONG_ID, "f1", 5, "id_too_long"),
        ("b", "f1", 6, "unknown_sector"), ("c", "f1", 7, "no_tariff"), ("d", "f1", 8, "missing_charge"),
        ("e", "f2", 3, ""),
    ])


def test_latest_version_wins_when_keeping_last(spark, rules):
    facts = loading.accepted_facts(loading.classify(rate_readings(_readings(spark), rules), keep="last"))
    a = facts.where("id = 'a'").collect()
    assert len(a) == 1 and float(a[0]["consumption"]) == 300.0


def test_already_loaded_ids_are_refused(spark, rules):
    loaded = spark.createDataFrame([("e",)], "id string")
    classified = loading.classify(rate_readings(_readings(spark), rules), loaded_ids=loaded, loaded_reason="already_loaded")
    assert classified.where("id = 'e'").collect()[0]["reason"] == "already_loaded"


def test_incremental_load_resumes_without_duplicates(spark, rules, scratch):
    store = loading.FactStore(scratch + "/store")
    rated = rate_readings(_readings(spark), rules)
    loading.load_new_files(spark, rated.where("file_name = 'f1'"), store)
    loading.load_new_files(spark, rated, store)
    loading.load_new_files(spark, rated, store)
    once = loading.FactStore(scratch + "/once")
    loading.load_new_files(spark, rated, once)
    a = loading.read_partitioned(spark, store.facts, loading.FACT_SCHEMA)
    b = loading.read_partitioned(spark, once.facts, loading.FACT_SCHEMA)
    assert a.count() == 2 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_twice_equals_merge_once(spark, rules, scratch):
    target = scratch + "/target"
    spark.createDataFrame(
        [("a", 1995, 3, None, 1.0, 1.0, 9.0), ("z", 1995, 3, None, 1.0, 1.0, 9.0)],
        "id string, year int, sector_id int, stratum int, consumption double, rate double, charge double",
    ).write.parquet(target)
    winners = loading.accepted_facts(loading.classify(rate_readings(_readings(spark), rules), keep="last"))
    first = {tuple(r) for r in loading.upsert_facts(spark, target, winners).collect()}
    second = {tuple(r) for r in loading.upsert_facts(spark, target, winners).collect()}
    assert first == second
    assert {r[0] for r in first} == {"a", "e", "z"}


def test_year_partitions_read_back_unchanged(spark, rules, scratch):
    df = _readings(spark).withColumn("year", F.when(F.col("id") == "e", F.lit(None)).otherwise(F.col("year")))
    facts = loading.accepted_facts(loading.classify(rate_readings(df, rules)))
    back = loading.write_partitioned_by_year(facts, scratch + "/by_year")
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0


def test_id_length_limit_counts_characters(spark):
    ids = ["é" * 255, "é" * 256]  # two-byte characters, so bytes would exceed 255 for both
    df = spark.createDataFrame([(i, 1.0, "f", n) for n, i in enumerate(ids)], "id string, consumption double, file_name string, line_no bigint")
    got = quality.nonconforming(df).collect()
    assert [(r["line_no"], r["violation"], r["length"]) for r in got] == [(1, "id_too_long", 256)]


def test_missing_sector_orphans_its_facts(spark):
    sectors = [(1, "Comercial"), (2, "Industrial"), (3, "Oficial"), (4, "Especial"), (6, "Residencial")]
    rules = load_rules(*rule_frames(spark, sectors=sectors))
    facts = spark.createDataFrame([("a", 5), ("b", 3), ("c", None)], "id string, sector_id int")
    assert [r["id"] for r in quality.orphans(facts, rules).collect()] == ["a"]


def test_bucketed_merge_rewrites_only_touched_buckets(spark, scratch):
    target = scratch + "/bucketed"
    schema = "id string, year int, sector_id int, stratum int, consumption double, rate double, charge double"
    facts = spark.createDataFrame([(f"id{i}", 1995, 3, None, 1.0, 1.0, float(i)) for i in range(200)], schema)
    loading.create_bucketed_facts(facts, target, 8)

    def files():
        return {str(path.relative_to(target)) for path in Path(target).rglob("*.parquet") if "id_bucket=" in str(path)}

    before, old = files(), versions.current(spark, target)
    winner = spark.createDataFrame([("id7", 2000, 3, None, 2.0, 2.0, 99.0)], schema)
    after_rows = {r["id"]: r["charge"] for r in loading.upsert_facts(spark, target, winner).collect()}
    assert len(after_rows) == 200 and after_rows["id7"] == 99.0 and after_rows["id8"] == 8.0
    new = versions.current(spark, target)
    changed = {bucket for bucket in range(8) if old.folders[bucket] != new.folders[bucket]}
    assert len(changed) == 1 and before <= files()
    assert {Path(path).parent.name for path in files() - before} == {f"id_bucket={changed.pop()}"}
