"""The rating job from delivered text. All files and amounts are made up for the test."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from rules_fixture import TARIFFS, caps, floors
from chargeflow.operators.loading import FactStore
from chargeflow.plans.job import run_job_from_files
from chargeflow.sources.rules import RuleError

FIRST = (
    "id,year,sector,stratum,consumption\r\n"
    "a,1995,Comercial,,1000000.00\r\n"
    "\r\n"
    'b,1995,"Industrial",,100000\r\n'
    "c,1995,Comercial,,1000,5\r\n"
    'd,1995,"",,10.0\r\n'
    ",1995,Comercial,,10.0"
)
SECOND = (
    "id,year,sector,stratum,consumption\n"
    "a,1995,Comercial,,5.00\n"
    "e,1995, comercial ,,100000000.00\n"
    "f,next,Comercial,,10.0\n"
    "g,1995,Comercial\n"
)
HEADER_ONLY = "id,year,sector,stratum,consumption\n"
CHARGES = {"a": Decimal("17000.00"), "b": Decimal("2120.60"), "e": Decimal("200000.00")}
REJECTED = {
    ("first.csv", 5, "malformed_line"), ("first.csv", 6, "unknown_sector"), ("first.csv", 7, "missing_id"),
    ("second.csv", 2, "duplicate_id"), ("second.csv", 4, "malformed_line"), ("second.csv", 5, "malformed_line"),
}


def _deliver(folder: str, day: int, name: str, text: str) -> None:
    path = Path(folder, "readings", f"loaded_at=2024-01-0{day} 00%3A00%3A00", f"file_name={name}")
    path.mkdir(parents=True)
    (path / "lines.txt").write_bytes(text.encode())


def _rule_files(folder: str, tariffs=TARIFFS) -> list[str]:
    paths = []
    for name, header, rows in [
        ("tariffs", ["sector", "stratum", "rate"], tariffs), ("caps", ["year", "sector", "cap"], caps()),
        ("floors", ["year", "floor"], floors()),
    ]:
        paths.append(f"{folder}/{name}.csv")
        with open(paths[-1], "w", newline="") as out:
            csv.writer(out).writerows([header, *rows])
    return paths


def _rejected(rows) -> set:
    return {(r["file_name"], r["line_no"], r["reason"]) for r in rows.collect()}


def test_job_rates_text_files_and_sets_bad_lines_aside(spark, scratch):
    _deliver(scratch, 1, "first.csv", FIRST)
    _deliver(scratch, 2, "second.csv", SECOND)
    _deliver(scratch, 3, "empty.csv", HEADER_ONLY)
    rules = _rule_files(scratch)
    for _ in range(2):
        facts = run_job_from_files(spark, f"{scratch}/readings", *rules, target=f"{scratch}/out")
        assert {r["id"]: r["charge"] for r in facts.collect()} == CHARGES
        assert _rejected(spark.read.parquet(f"{scratch}/out/quarantine")) == REJECTED
    progress = spark.read.parquet(f"{scratch}/out/progress_files").collect()
    assert {r["file_name"]: r["cum_rows"] for r in progress} == {"first.csv": 5, "second.csv": 9}

    repeated = _rule_files(scratch, [*TARIFFS, TARIFFS[0]])
    with pytest.raises(RuleError):
        run_job_from_files(spark, f"{scratch}/readings", *repeated, target=f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == len(REJECTED)


SHUFFLED = (
    '"Consumo", note,AÑO , destino,id,Estrato\n'
    "1000000.00,x,1995,Comercial,a,\n"
    '100000,"a, b",1995,Industrial,b,""\n'
    "5.00,y,1995,Comercial,a,\n"
    "10.0,1995,Comercial,c,\n"
)
LACKING = "id,year,sector,stratum\nh,1995,Comercial,\n\ni,1995\n"
TWICE = "id,year,año,sector,stratum,consumption\nj,1995,1995,Comercial,,10.0\n"
QUOTED_EMPTY = (
    "id,year,sector,stratum,consumption\n"
    '"",1995,Comercial,,10.0\n'
    'k,"",Comercial,,100000.0\n'
    'l,1995,"",,10.0\n'
    'm,1995,Comercial,"",1000000.00\n'
    'n,1995,Comercial,,""\n'
)
BY_HEADER_REJECTED = {
    ("shuffled.csv", 4, "duplicate_id"), ("shuffled.csv", 5, "malformed_line"),
    ("lacking.csv", 2, "bad_header"), ("lacking.csv", 4, "bad_header"), ("twice.csv", 2, "bad_header"),
    ("quoted.csv", 2, "missing_id"), ("quoted.csv", 4, "unknown_sector"), ("quoted.csv", 6, "missing_charge"),
}
FILES = [("shuffled.csv", SHUFFLED), ("lacking.csv", LACKING), ("twice.csv", TWICE), ("quoted.csv", QUOTED_EMPTY)]


def test_columns_are_taken_by_header_and_quoted_empty_fields_are_null(spark, scratch):
    for day, (name, text) in enumerate(FILES, start=1):
        _deliver(scratch, day, name, text)
    facts = run_job_from_files(spark, f"{scratch}/readings", *_rule_files(scratch), target=f"{scratch}/out")
    found = {r["id"]: (r["year"], r["stratum"], r["charge"]) for r in facts.collect()}
    assert found["a"] == found["m"] == (1995, None, Decimal("17000.00")) and found["b"] == (1995, None, Decimal("2120.60"))
    assert found.keys() == {"a", "b", "k", "m"} and found["k"][:2] == (None, None)
    assert _rejected(spark.read.parquet(f"{scratch}/out/quarantine")) == BY_HEADER_REJECTED
