"""Parsing of the locale notations and refusal of untrustworthy rule tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rules_fixture import TARIFFS, caps, floors, rule_frames

from chargeflow.functions.money import parse_money, parse_money_lenient, parse_percent
from chargeflow.sources.rules import RuleError, load_rules
from chargeflow.sources.tables import Tables


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("text,value", [
    ("1.234.567,50", Decimal("1234567.50")), ('"1.234.567,50"', Decimal("1234567.50")),
    ("12", Decimal("12.00")), (None, None), ("280.000,37", Decimal("280000.37")),
])
def test_parse_money(spark, text, value):
    assert _one(spark, parse_money, text) == value


@pytest.mark.parametrize("text", ["1.5", "abc", "", "1,2,3"])
def test_strict_money_refuses_other_notations(spark, text):
    assert _one(spark, parse_money, text) is None


def test_lenient_money_reads_dots_as_groups(spark):
    assert _one(spark, parse_money_lenient, "1.5") == Decimal("15.00")
    assert _one(spark, parse_money_lenient, "abc") is None


@pytest.mark.parametrize("text,value", [
    ("1,7%", Decimal("1.70")), ("0,0%", Decimal("0.00")), ("2%", Decimal("2.00")), ("1,25%", Decimal("1.25")),
])
def test_parse_percent(spark, text, value):
    assert _one(spark, parse_percent, text) == value


def test_repeated_tariff_key_is_refused(spark):
    with pytest.raises(RuleError, match="repeated key"):
        load_rules(*rule_frames(spark, tariffs=TARIFFS + [(" comercial ", None, "2,0%")]))


def test_repeated_cap_key_is_refused(spark):
    with pytest.raises(RuleError, match="repeated key"):
        load_rules(*rule_frames(spark, cap_rows=caps() + [("1995", "Industrial", "1,00")]))


@pytest.mark.parametrize("bad", ["1.5", "abc", ""])
def test_malformed_floor_is_refused(spark, bad):
    with pytest.raises(RuleError, match="malformed floor"):
        load_rules(*rule_frames(spark, floor_rows=floors() + [("2001", bad)]))


def test_odd_folder_rules_are_refused(spark, data_root):
    with pytest.raises(RuleError):
        Tables(spark, f"{data_root}/odd").rules()


def test_sizes_bound_broadcasts(spark):
    rules = load_rules(*rule_frames(spark))
    assert rules.sizes == {"tariffs": 12, "caps": 12, "floors": 5, "sectors": 6}


def test_validation_covers_only_the_tables_a_job_reads(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    assert t.rules(("sectors",)).sizes["sectors"] == 6
    with pytest.raises(RuleError, match="tariffs"):
        t.rules(("tariffs",))


def test_rule_problems_lists_every_repeated_key(spark, data_root):
    from chargeflow.plans.rating import rule_problems

    folder = f"{data_root}/odd"
    got = rule_problems(spark, folder).collect()
    tariffs = spark.read.parquet(f"{folder}/tariff_rules.parquet").toPandas()
    key = tariffs["sector"].str.strip(" \t ").str.lower() + "|" + tariffs["stratum"].fillna("∅")
    repeated_tariffs = int((key.value_counts() > 1).sum())
    assert sum(1 for r in got if r["kind"] == "tariffs" and r["problem"] == "repeated key") == repeated_tariffs
    assert rule_problems(spark, f"{data_root}/sf0.001").count() == 0


def test_rule_files_in_delivered_notation(spark, scratch):
    from chargeflow.sources.rules import read_rule_files

    # Made-up rule files in the delivered layout: header, quoted values, CRLF, no final newline.
    files = {
        "tariffs.csv": 'Destino,Estrato,Tarifa sobre consumo\r\nComercial,,"1,7%"\r\nResidencial,5,"2,0%"',
        "caps.csv": 'Año,Destino,Máximo\r\n2024,Comercial,"1.647.275,00"',
        "floors.csv": 'Año,Mínimo\r\n2024,"2.353,25"\r\n2023,"2.120,60"',
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as handle:
            handle.write(text)
    tariffs, caps, floors = read_rule_files(spark, f"{scratch}/tariffs.csv", f"{scratch}/caps.csv", f"{scratch}/floors.csv")
    sectors = spark.createDataFrame([(1, "Comercial"), (6, "Residencial")], "sector_id int, sector_name string")
    rules = load_rules(tariffs, caps, floors, sectors)
    assert sorted((r["sector"], r["stratum"], r["rate"]) for r in rules.tariffs.collect()) == [
        ("Comercial", None, Decimal("1.70")), ("Residencial", 5, Decimal("2.00"))]
    assert [(r["year"], r["cap_amount"]) for r in rules.caps.collect()] == [(2024, Decimal("1647275.00"))]
    assert sorted((r["year"], r["floor_amount"]) for r in rules.floors.collect()) == [
        (2023, Decimal("2120.60")), (2024, Decimal("2353.25"))]


def test_other_money_notations(spark):
    from chargeflow.functions.money import parse_money, parse_percent

    assert _one(spark, lambda c: parse_money(c, group=",", decimal="."), "1,234,567.50") == Decimal("1234567.50")
    assert _one(spark, lambda c: parse_money(c, group=",", decimal="."), "1.234,50") is None
    assert _one(spark, lambda c: parse_percent(c, decimal="."), "1.25%") == Decimal("1.25")
