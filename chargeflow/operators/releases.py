"""Releasing quarantined readings once the rules they lacked are in force.

A release writes two loads of its own, the facts that now pass and what stays quarantined,
and last of all a note that names the quarantined loads it replaces. Until that note is there,
`current_facts` and `current_quarantine` read the tables as they were; a release that was
stopped is repeated whole under the same load id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import loading
from chargeflow.operators.loading import FACT_SCHEMA, ID_BUCKET, LOAD_ID, QUARANTINE_SCHEMA, FactStore
from chargeflow.operators.quality import stored
from chargeflow.operators.rating import FACT_COLUMNS, rate_readings
from chargeflow.sources import folders
from chargeflow.sources.rules import RuleSet
from chargeflow.sources.tables import with_row_ref

_RELEASE = "release-"
_LINE = ["file_name", "line_no"]


def _notes(store: FactStore) -> str:
    return f"{store.root}/releases"


def _finished(spark: SparkSession, store: FactStore) -> tuple[set[str], set[str]]:
    """The releases that are complete, and the quarantined loads that they replaced."""
    if not folders.exists(spark, _notes(store)):
        return set(), set()
    rows = loading.read_loads(spark, _notes(store), "replaced string").select(LOAD_ID, "replaced").collect()
    return {r[LOAD_ID] for r in rows}, {r["replaced"] for r in rows}


def _current(spark: SparkSession, path: str, done: set[str], replaced: set[str]) -> list[str]:
    loads = [name.removeprefix(f"{LOAD_ID}=") for name in folders.names(spark, path) if name.startswith(f"{LOAD_ID}=")]
    return sorted(x for x in loads if x not in replaced and (x in done or not x.startswith(_RELEASE)))


def current_facts(spark: SparkSession, store: FactStore) -> DataFrame:
    """The facts of all loads and complete releases; `released` tells the latter."""
    done, _ = _finished(spark, store)
    facts = loading.read_loads(spark, store.facts, FACT_SCHEMA)
    return facts.where(F.col(LOAD_ID).isin(_current(spark, store.facts, done, set()))).select(
        *FACT_COLUMNS, F.col(LOAD_ID).startswith(_RELEASE).alias("released"))


def current_quarantine(spark: SparkSession, store: FactStore) -> DataFrame:
    """The rows that are still set aside, with the reason that holds now."""
    rows = loading.read_loads(spark, store.quarantine, QUARANTINE_SCHEMA)
    return rows.where(F.col(LOAD_ID).isin(_current(spark, store.quarantine, *_finished(spark, store)))).drop(LOAD_ID, ID_BUCKET)


def release_quarantine(readings: DataFrame, rules: RuleSet, store: FactStore) -> None:
    """Load the quarantined rows of `store` that pass under `rules`; renew the reasons of the others.

    `readings` holds the delivered lines. Ids that have a fact keep it, so a valid row of such
    an id stays as duplicate_id; of several valid rows of a new id the first arrival is loaded.
    A quarantined line that `readings` lacks stays, as missing_id.
    """
    spark = readings.sparkSession
    done, replaced = _finished(spark, store)
    load_id = f"{_RELEASE}{len(done) + 1}"
    held = current_quarantine(spark, store).select(*_LINE)
    # A line loaded twice is two equal readings; each quarantined copy takes its values once.
    lines = readings.join(held.distinct(), _LINE, "left_semi").dropDuplicates(_LINE)
    rows = with_row_ref(stored(held.join(lines, _LINE, "left")))
    earlier = loading.loaded_ids(spark, store, rows, exclude_load=load_id)
    written = loading.write_load(loading.classify(rate_readings(rows, rules), loaded_ids=earlier), store, load_id)
    loading.write_seen_ids(written, store, load_id)
    names = [(name,) for name in _current(spark, store.quarantine, done, replaced)]
    loading.write_partition(spark.createDataFrame(names, "replaced string").coalesce(1), _notes(store), load_id)
