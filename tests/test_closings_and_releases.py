"""Month's-end closings, neutral tariffs, released quarantines and stored summaries against
hand-worked results and plain Python. All readings and rules are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from rules_fixture import TARIFFS, rule_frames
from test_rule_change_and_history import T, frame, reading

from chargeflow.operators import file_summaries, history, loading, neutral_tariffs, rating, releases
from chargeflow.sources.rules import load_rules


def test_closings_equal_a_count_per_month(spark):
    day = lambda m, d, y=2024: dt.datetime(y, m, d)
    rows = [
        ("a", 1, day(1, 5), day(2, 1), 2020, D("1.00")), ("a", 2, day(2, 1), day(2, 9), 2021, D("2.00")),
        ("a", 3, day(2, 9), None, 2020, D("3.00")), ("b", 1, day(1, 31), day(5, 2), None, D("4.00")),
        ("b", 2, day(5, 2), None, None, D("4.00")), ("c", 1, day(12, 31), None, 2020, D("5.00")),
    ]
    versions = spark.createDataFrame(rows, "id string, version_no int, valid_from timestamp, valid_to timestamp, year int, charge decimal(18,2)")
    last = {r[0]: r[5] for r in rows}
    want = {}
    for closing in [day(m, 1) for m in range(2, 13)] + [day(1, 1, 2025)]:
        for id, _, start, end, year, charge in rows:
            if start < closing and (end is None or end >= closing):
                n, now, final, restated = want.get((closing, year), (0, 0, 0, 0))
                want[closing, year] = (n + 1, now + charge, final + last[id], restated + (charge != last[id]))
    got = history.monthly_closings(versions).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert history.monthly_closings(versions.limit(0)).collect() == []


def test_the_neutral_factor_is_the_least_that_reaches_the_current_charges(spark):
    # Oficial pays 1,0 % now and 1,5 % then; Otros is free then; Especial has no tariff then.
    change = {"Oficial": ("Oficial", None, "1,5%"), "Otros": ("Otros", None, "0,0%")}
    proposed = [change.get(t[0], t) for t in TARIFFS if t[0] != "Especial"]
    rules = load_rules(*rule_frames(spark)), load_rules(*rule_frames(spark, tariffs=proposed))
    amounts = [100.0, 333.33, 333.33, 1250.0, -8.0, None]
    facts = spark.createDataFrame([(s, 2001, None, c) for s in (3, 4, 5) for c in amounts],
                                  "sector_id int, year int, stratum int, consumption double")
    cents = lambda x: x.quantize(D("0.01"), "ROUND_HALF_UP")
    counted = [D(str(c)) for c in amounts[:4]]
    now = sum(cents(c / 100) for c in counted)
    income = lambda k: sum(cents(c * D("0.015") * k / 10_000) for c in counted)
    k = next(k for k in range(100_001) if income(k) >= now)
    got = {tuple(r) for r in neutral_tariffs.revenue_neutral_factors(facts, *rules).collect()}
    assert got == {(3, 4, now, D(k) / 10_000, income(k)), (5, 4, sum(cents(c * D("0.017")) for c in counted), None, None)}
    assert neutral_tariffs.revenue_neutral_factors(facts.limit(0), *rules).collect() == []


def test_a_release_loads_what_passes_now_and_survives_a_stop(spark, scratch, monkeypatch):
    known = [t for t in TARIFFS if t[0] != "Especial"]
    dearer = [("Oficial", None, "9,0%") if t[0] == "Oficial" else t for t in TARIFFS]
    before, after = (load_rules(*rule_frames(spark, tariffs=t)) for t in (known, dearer))
    rows = [
        reading("a", 100.0, "f1", 2, T[0]), reading("a", 100.0, "f1", 2, T[0]), reading("a", 100.0, "f2", 2, T[1], sector="Especial"),
        reading("b", 200.0, "f2", 3, T[1], sector="Especial"), reading("b", 300.0, "f1", 3, T[0], sector="Especial"),
        reading("b", 300.0, "f1", 3, T[0], sector="Especial"), reading(None, 1.0, "f1", 4, T[0]), reading("c", 1.0, "f1", 5, T[0], sector="Rural"),
    ]
    store = loading.FactStore(f"{scratch}/store", buckets=4)
    loading.write_load(loading.classify(rating.rate_readings(frame(spark, rows), before)), store)

    def contents():
        facts = [(r["id"], r["charge"], r["released"]) for r in releases.current_facts(spark, store).collect()]
        return sorted(facts), sorted((r["file_name"], r["line_no"], r["reason"]) for r in releases.current_quarantine(spark, store).collect())

    loaded = contents()
    assert loaded[0] == [("a", D("1.00"), False)] and len(loaded[1]) == 7
    readings = spark.createDataFrame(frame(spark, rows).drop("row_ref").collect(), frame(spark, rows).drop("row_ref").schema)
    releases.release_quarantine(readings, before, store)
    assert contents() == loaded

    with monkeypatch.context() as patch:
        patch.setattr(loading, "write_seen_ids", lambda *_: 1 / 0)
        try:
            releases.release_quarantine(readings, after, store)
        except ZeroDivisionError:
            pass
    assert contents() == loaded
    want = ([("a", D("1.00"), False), ("b", D("5.10"), True)],
            [("f1", 2, "duplicate_id"), ("f1", 3, "duplicate_id"), ("f1", 4, "missing_id"), ("f1", 5, "unknown_sector"),
             ("f2", 2, "duplicate_id"), ("f2", 3, "duplicate_id")])
    for _ in range(2):
        releases.release_quarantine(readings, after, store)
        assert contents() == want


def test_stored_summaries_merge_into_the_totals_of_the_files_left(spark, scratch):
    rules = load_rules(*rule_frames(spark))
    rows = [reading(f"i{i % 50}", float(100 * i), f"f{i % 4}", i, T[i % 4]) for i in range(400)] + [reading("x", None, "f0", 900, T[0], sector="Rural")]
    summaries = file_summaries.FileSummaries(scratch)
    rated = lambda kept: rating.rate_readings(frame(spark, kept), rules)
    first, second = [r for r in rows if r[5] < "f2"], [r for r in rows if r[5] >= "f2"]
    for _ in range(2):
        assert summaries.add(rated(first), "0") == {"n_rows": 201, "n_charged": 200, "sum_charge": sum(D(int(r[4])) / 100 for r in first[:-1])}
    summaries.add(rated(second), "1")
    summaries.withdraw(spark, "f1")
    left = [r for r in rows[:-1] if r[5] != "f1"]
    by_sector = {r["sector_id"]: r for r in file_summaries.sector_summary(summaries.read(spark)).collect()}
    got = by_sector[3]
    assert (got["n_rows"], got["sum_charge"], got["max_charge"]) == (300, sum(D(int(r[4])) / 100 for r in left), D("399.00"))
    assert abs(got["n_ids"] - len({r[0] for r in left})) <= 2
    rank = sorted(r[4] / 100 for r in left)
    assert rank[140] <= got["median_charge"] <= rank[160] and got["p99_charge"] >= rank[285]
    assert by_sector[None]["n_rows"] == 1 and by_sector[None]["median_charge"] is None
    totals = [(r["file_name"], r["cum_rows"]) for r in file_summaries.file_totals(summaries.read(spark)).orderBy("seq").collect()]
    assert totals == [("f0", 101), ("f2", 201), ("f3", 301)]
    summaries.add(rated([r for r in rows if r[5] == "f1"]), "2")
    assert file_summaries.file_totals(summaries.read(spark)).count() == 4
