"""Hand-worked results for charge history, rule changes, outliers, withdrawals and late
files. All readings are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from rules_fixture import TARIFFS, rule_frames

from pyspark.sql import functions as F

from chargeflow.operators import history, loading, outliers, rating, reports
from chargeflow.sources.rules import load_rules
from chargeflow.sources.tables import with_row_ref
from chargeflow.streaming import arrivals

SCHEMA = ("id string, year int, sector string, stratum int, consumption double, "
          "file_name string, line_no bigint, loaded_at timestamp")
T = [dt.datetime(2024, 1, day) for day in range(1, 8)]


def frame(spark, rows):
    return with_row_ref(spark.createDataFrame(rows, SCHEMA))


def reading(id, consumption, file, line, at, sector="Oficial", year=2001):
    return (id, year, sector, None, consumption, file, line, at)


def test_versions_start_only_where_values_change(spark):
    rows = [
        reading("a", 100.0, "f1", 2, T[0]), reading("a", 100.0, "f1", 2, T[0]),
        reading("a", 900.0, "f2", 2, T[1]), reading("a", 300.0, "f2", 3, T[1]),
        reading("a", 300.0, "f3", 2, T[2]), reading("a", 100.0, "f4", 2, T[3]),
        reading("a", 5.0, "f5", 2, T[4], sector="Rural"), reading(None, 5.0, "f5", 3, T[4]),
    ]
    rated = rating.rate_readings(frame(spark, rows), load_rules(*rule_frames(spark)))
    got = [(r["id"], r["version_no"], r["valid_from"], r["valid_to"], r["charge"])
           for r in history.charge_versions(rated).orderBy("version_no").collect()]
    assert got == [("a", 1, T[0], T[1], D("1.00")), ("a", 2, T[1], T[3], D("3.00")), ("a", 3, T[3], None, D("1.00"))]


def test_rule_change_counts_who_pays_more(spark):
    dearer = [("Oficial", None, "2,0%") if t[0] == "Oficial" else t for t in TARIFFS if t[0] != "Especial"]
    current, proposed = load_rules(*rule_frames(spark)), load_rules(*rule_frames(spark, tariffs=dearer))
    facts = spark.createDataFrame(
        [(3, 2001, None, 100.0), (3, 2001, None, None), (4, None, None, 100.0), (5, 2001, None, 100.0)],
        "sector_id int, year int, stratum int, consumption double",
    )
    both = rating.rerate_facts(rating.rerate_facts(facts, current, "current_charge"), proposed, "proposed_charge")
    assert {tuple(r) for r in reports.rule_change(both).collect()} == {
        (3, 2001, 2, 1, 1, D("1.00"), D("2.00"), D("1.00"), 1, 0),
        (4, None, 1, 1, 0, D("1.70"), D("0.00"), D("-1.70"), 0, 0),
        (5, 2001, 1, 1, 1, D("1.70"), D("1.70"), D("0.00"), 0, 0),
    }


def test_outliers_are_measured_by_the_lower_median(spark):
    amounts = [1.0, 2.0, 2.0, 199.99, 200.0, 0.001, -5.0, None]
    rows = [reading("a", c, "f", i, T[0]) for i, c in enumerate(amounts)]
    rows += [reading(None, 200.0, "f", 4, T[0]), reading("b", 0.5, "f", 9, T[0]), reading("x", 9e9, "f", 10, T[0], sector="Rural")]
    rules = load_rules(*rule_frames(spark))
    # In order: 0.50, 1, 2, 2, 199.99, 200, 200; the fourth of seven is the median.
    got = outliers.abnormal_consumption(frame(spark, rows), rules).collect()
    assert sorted((r["line_no"], r["id"] or "", r["consumption"], r["usual"]) for r in got) == [
        (4, "", D("200.00"), D("2.00")), (4, "a", D("200.00"), D("2.00"))]
    assert outliers.abnormal_consumption(frame(spark, rows[5:8]), rules).collect() == []


def test_a_withdrawn_file_gives_way_to_the_readings_it_displaced(spark, scratch):
    rules = load_rules(*rule_frames(spark))
    rows = [
        reading("a", 100.0, "wrong", 2, T[0]), reading("a", 200.0, "f1", 2, T[1]), reading("a", 300.0, "f2", 2, T[2]),
        reading("b", 100.0, "wrong", 3, T[0]), reading(None, 1.0, "wrong", 4, T[0]), reading(None, 1.0, "f1", 3, T[1]),
        reading("c", 100.0, "f0", 2, T[0]), reading("c", 500.0, "wrong", 5, T[0]), reading("a", None, "f2", 3, T[2]),
    ]

    def contents(store):
        facts = loading.read_partitioned(spark, store.facts, loading.FACT_SCHEMA).collect()
        rejected = loading.read_partitioned(spark, store.quarantine, loading.QUARANTINE_SCHEMA).collect()
        return sorted(map(tuple, facts)), sorted(map(str, rejected))

    def load(rows, name):
        store = loading.FactStore(f"{scratch}/{name}", buckets=4)
        loading.write_load(loading.classify(rating.rate_readings(frame(spark, rows), rules)), store)
        return store

    rated = rating.rate_readings(frame(spark, rows), rules)
    loaded = load(rows, "loaded")
    before = contents(loaded)
    want = contents(load([r for r in rows if r[5] != "wrong"], "without"))
    once, twice, other = (loading.FactStore(f"{scratch}/{name}", buckets=4) for name in ("once", "twice", "other"))
    loading.withdraw_file(rated, loaded, "wrong", once)
    loading.withdraw_file(rated, once, "wrong", twice)
    loading.withdraw_file(rated, loaded, "never loaded", other)
    assert [f[0] for f in want[0]] == ["a", "c"]
    assert contents(once) == contents(twice) == want
    assert contents(loaded) == contents(other) == before


def test_late_files_do_not_depend_on_the_increments(spark, scratch):
    rows = [reading("a", 1.0, name, line, at) for name, at, lines in
            [("f1", T[3], 2), ("f2", T[1], 3), ("f3", T[3], 1), ("f4", T[5], 1), ("f5", T[4], 2)] for line in range(lines)]
    for name, cuts in {"one": [0, 9], "many": [0, 1, 3, 4, 6, 8, 9]}.items():
        path = f"{scratch}/{name}"
        for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2):
                arrivals.note_arrivals(frame(spark, rows[start:end]), number, path)
        got = arrivals.late_files(spark, path).drop("trigger_id").collect()
        assert sorted(map(tuple, got)) == [("f2", T[1], T[3], 3), ("f5", T[4], T[5], 2)]


def test_only_readings_that_may_share_an_id_are_moved_to_compare_arrivals(spark):
    rows = [reading(f"id{i}", 100.0, "f1", i, T[0]) for i in range(200)] + [reading("id7", 300.0, "f2", 1, T[1])]
    readings = frame(spark, rows).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        got = loading.classify(rating.rate_readings(readings, load_rules(*rule_frames(spark)))).select(
            "id", "consumption", "reason", "task", F.spark_partition_id().alias("now")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r["id"], r["consumption"]) for r in got if r["reason"] is None) == sorted((f"id{i}", D("100.00")) for i in range(200))
    assert [(r["id"], r["consumption"], r["reason"]) for r in got if r["reason"]] == [("id7", D("300.00"), "duplicate_id")]
    assert sum(r["task"] != r["now"] for r in got) <= 2 + 1  # one more id may look repeated
