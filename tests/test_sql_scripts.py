"""Saved SQL scripts run as Spark parses them. All rows are made up for the test."""

import pytest
from pyspark.errors import ParseException

from chargeflow.sources.catalog import run_sql, run_sql_files


def test_blocks_semicolons_in_texts_and_braces(spark, scratch):
    values = {"notes": "notes_" + scratch.rsplit("-", 1)[-1].lower(), "folder": scratch + "/notes"}
    create = """
        CREATE TABLE IF NOT EXISTS IDENTIFIER(:notes) (n INT, note STRING) USING parquet LOCATION :folder;
        INSERT INTO IDENTIFIER(:notes) VALUES (1, 'first;
second {a}'); -- a note; at the end
    """
    seed = """
        BEGIN
            IF NOT EXISTS (SELECT 1 FROM IDENTIFIER(:notes) WHERE n = 2) THEN
                INSERT INTO IDENTIFIER(:notes) VALUES (2, 'once');
            END IF;
        END
    """
    report = "SELECT n, note FROM IDENTIFIER(:notes) ORDER BY n"
    paths = []
    for name, text in (("create", create), ("seed", seed), ("again", seed), ("report", report)):
        paths.append(f"{scratch}/{name}.sql")
        with open(paths[-1], "w") as out:
            out.write(text)
    rows = run_sql_files(spark, paths, values).collect()
    assert [tuple(r) for r in rows] == [(1, "first;\nsecond {a}"), (2, "once")]


def test_several_statements_without_a_last_semicolon(spark):
    assert run_sql(spark, ["SELECT 1 AS a;\nSELECT 2 AS a"]).first()["a"] == 2
    assert run_sql(spark, ["SELECT 3 AS a;"]).first()["a"] == 3
    with pytest.raises(ParseException):
        run_sql(spark, ["SELECT 1; SELEKT 2"])
