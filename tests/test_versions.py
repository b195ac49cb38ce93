"""Fact tables change as a whole or not at all. All rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from rules_fixture import rule_frames

from chargeflow.operators import loading
from chargeflow.operators.rating import rate_readings
from chargeflow.sources import versions
from chargeflow.sources.rules import load_rules

SCHEMA = "id string, year int, sector_id int, stratum int, consumption double, rate double, charge double"
T0 = dt.datetime(2024, 1, 1)


def facts(spark, charges: dict[str, float]):
    return spark.createDataFrame([(i, 1995, 3, None, 1.0, 1.0, c) for i, c in charges.items()], SCHEMA)


def charges(df) -> dict:
    return {r["id"]: float(r["charge"]) for r in df.collect()}


def broken(df):
    """The rows of df, until a task fails at the last of them."""
    return df.withColumn("charge", F.when(F.col("id") == "last", F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("charge")))


OLD = {f"id{i}": float(i) for i in range(50)}


@pytest.fixture()
def table(spark, scratch):
    loading.create_bucketed_facts(facts(spark, OLD), scratch + "/facts", 8)
    return scratch + "/facts"


def test_merge_stopped_while_writing_leaves_the_old_table(spark, table):
    with pytest.raises(Exception, match="stopped"):
        loading.upsert_facts(spark, table, broken(facts(spark, {"id3": 99.0, "new": 1.0, "last": 1.0})))
    assert charges(loading.read_facts(spark, table)) == OLD
    merged = loading.upsert_facts(spark, table, facts(spark, {"id3": 99.0, "new": 1.0}))
    assert charges(merged) == charges(loading.read_facts(spark, table)) == {**OLD, "id3": 99.0, "new": 1.0}


def test_reload_stopped_before_the_switch_leaves_the_old_table(spark, table, monkeypatch):
    rows = facts(spark, {"other": 1.0}).withColumn("reason", F.lit(None).cast("string"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_name_current", stop)
        with pytest.raises(KeyboardInterrupt):
            loading.replace_facts(spark, rows, table)
    assert charges(loading.read_facts(spark, table)) == OLD
    assert charges(loading.replace_facts(spark, rows, table)) == {"other": 1.0}


def test_readers_keep_their_version_and_late_writers_fail(spark, table):
    before = versions.current(spark, table)
    reader = before.read(spark)
    loading.upsert_facts(spark, table, facts(spark, {"id1": 7.0}))
    assert charges(reader) == OLD
    rows = facts(spark, {"lost": 1.0}).withColumn(loading.ID_BUCKET, F.lit(0))
    with pytest.raises(versions.Conflict):
        versions.publish(rows, table, 8, before)
    assert charges(loading.read_facts(spark, table)) == {**OLD, "id1": 7.0}
    assert charges(versions.current(spark, table, number=1).read(spark)) == OLD


def test_empty_reload_and_merge_of_nothing(spark, table):
    nothing = facts(spark, {"x": 1.0}).where("false")
    assert charges(loading.upsert_facts(spark, table, nothing)) == OLD
    assert charges(loading.replace_facts(spark, nothing.withColumn("reason", F.lit(None).cast("string")), table)) == {}
    assert charges(loading.upsert_facts(spark, table, facts(spark, {"a": 1.0}))) == {"a": 1.0}


def test_merge_of_readings_sets_refused_rows_aside(spark, table):
    readings = spark.createDataFrame(
        [("id1", 1995, "Oficial", None, 100.0, "f1", 2, T0), ("id1", 1995, "Oficial", None, 300.0, "f2", 2, T0 + dt.timedelta(days=1)),
         ("b", 1995, "Rural", None, 100.0, "f1", 3, T0), (None, 1995, "Oficial", None, 100.0, "f1", 4, T0)],
        "id string, year int, sector string, stratum int, consumption double, file_name string, line_no bigint, loaded_at timestamp")
    merged = loading.merge_readings(rate_readings(readings, load_rules(*rule_frames(spark))), table)
    assert {r["id"]: r["consumption"] for r in merged.collect()} == {**dict.fromkeys(OLD, 1.0), "id1": 300.0}
    rejected = loading.read_partitioned(spark, loading.rejected_by_merge(table), loading.QUARANTINE_SCHEMA)
    assert sorted((r["line_no"], r["reason"]) for r in rejected.collect()) == [(3, "unknown_sector"), (4, "missing_id")]


def test_publishing_reads_no_rows_back(spark, table, monkeypatch):
    before = versions.current(spark, table)
    rows = facts(spark, {"id1": 7.0}).withColumn(versions.BUCKET, loading.id_bucket(before.buckets))
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "read", property(lambda _: pytest.fail("rows were read back")))
        after = versions.publish(rows, table, before.buckets, before, keep=True)
    changed = {bucket for bucket in after.folders if after.folders[bucket] != before.folders.get(bucket)}
    assert changed == {r[versions.BUCKET] for r in rows.collect()} and after.folders.keys() == before.folders.keys()
    assert charges(after.read(spark, changed)) == {"id1": 7.0}
