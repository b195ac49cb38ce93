"""Rating edge cases in both rule modes, on made-up rules and readings."""

from decimal import Decimal

import pytest
from rules_fixture import rule_frames

from chargeflow.operators.rating import rate_readings, rate_readings_compat
from chargeflow.sources.rules import load_compat_rules, load_rules

D = Decimal
# case: year, sector, stratum, consumption, exact charge, compat charges
CASES = {
    "plain": (1995, "Oficial", None, 1000000.00, D("10000.00"), [10000.00]),
    "cap applies": (1995, "Comercial", None, 19000000.00, D("200000.00"), [200000.00]),
    "single precision rate": (1995, "Otros", None, 19000000.00, D("323000.00"), [323000.01]),
    "zero tariff pays floor": (1995, "Residencial", 2, 5000000.00, D("2120.60"), [2120.60]),
    "stratum lookup": (1995, "Residencial", 5, 5000000.00, D("100000.00"), [100000.00]),
    "stratum ignored": (1995, "Oficial", 3, 1000000.00, D("10000.00"), [10000.00]),
    "trim": (1995, "  Oficial  ", None, 1000000.00, D("10000.00"), [10000.00]),
    "cap without floor": (2000, "Comercial", None, 19000000.00, D("205000.00"), [323000.01]),
    "no bounds": (2001, "Residencial", 1, 5000000.00, D("0.00"), [0.00]),
    "no tariff": (1995, "Residencial", None, 5000000.00, None, [2120.60]),
    "unknown sector": (1995, "Rural", None, 5000000.00, None, [2120.60]),
    "no consumption": (1995, "Oficial", None, None, None, [2120.60]),
    "lower-case sector": (1995, "comercial", None, 19000000.00, D("200000.00"), [323000.01]),
    "fan-out": (1995, "residencial", 5, 5000000.00, D("100000.00"),
                [2120.60, 2120.60, 2120.60, 2120.60, 50000.00, 100000.00, 100000.00]),
    "negative amount": (1995, "Oficial", None, -500.00, D("2120.60"), [2120.60]),
    "no year": (None, "Oficial", None, 100.00, D("1.00"), [1.00]),
    "half-up tie": (2001, "Oficial", None, 100.50, D("1.01"), [1.01]),
    "no consumption, no floor": (2001, "Oficial", None, None, None, [None]),
    "single precision cap": (1995, "Industrial", None, 19000000.00, D("250000.10"), [250000.09]),
}


def _readings(spark, case):
    year, sector, stratum, consumption, _, _ = CASES[case]
    return spark.createDataFrame(
        [("r1", year, sector, stratum, consumption)],
        "id string, year int, sector string, stratum int, consumption double",
    )


@pytest.fixture(scope="module")
def rules(spark):
    return load_rules(*rule_frames(spark))


@pytest.fixture(scope="module")
def compat(spark):
    return load_compat_rules(*rule_frames(spark))


@pytest.mark.parametrize("case", sorted(CASES))
def test_exact_charge(spark, rules, case):
    rows = rate_readings(_readings(spark, case), rules).collect()
    assert len(rows) == 1
    assert rows[0]["charge"] == CASES[case][4]


@pytest.mark.parametrize("case", sorted(CASES))
def test_compat_charges(spark, compat, case):
    rows = rate_readings_compat(_readings(spark, case), compat).collect()
    got = sorted([r["charge"] for r in rows], key=lambda v: (v is not None, v))
    want = sorted(CASES[case][5], key=lambda v: (v is not None, v))
    assert got == pytest.approx(want) if None not in want else got == want


def test_floor_wins_over_cap(spark):
    cap_rows = [("1995", "Oficial", "100,00")]
    floor_rows = [("1995", "120,00")]
    rules = load_rules(*rule_frames(spark, cap_rows=cap_rows, floor_rows=floor_rows))
    df = spark.createDataFrame([("r1", 1995, "Oficial", None, 15000.0)], "id string, year int, sector string, stratum int, consumption double")
    assert rate_readings(df, rules).collect()[0]["charge"] == D("120.00")
