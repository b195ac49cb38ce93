"""Loading the fact table: quarantine, reload, checked append, merge and more.

The data folder's own tables are inputs and are never written; where a job
changes an existing fact table, that table is first copied into a fresh work
folder under spark.checkpoint.dir and the job runs on the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import file_summaries, loading, rating, releases
from chargeflow.operators.loading import FactStore
from chargeflow.plans.quality import classified
from chargeflow.session import work_dir
from chargeflow.sources.tables import PROPOSED, Tables

ID_BUCKETS = 16


def _fact_copy(spark: SparkSession, t: Tables, purpose: str) -> str:
    """A writable copy of the data folder's fact table."""
    target = work_dir(spark, purpose) + "/facts"
    t.facts().write.parquet(target)
    return target


def load_with_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows into a new fact table, rejected rows into its quarantine."""
    store = FactStore(work_dir(spark, "load"))
    loading.write_load(classified(spark, root), store)
    return loading.read_partitioned(spark, store.facts, loading.FACT_SCHEMA)


def truncate_reload(spark: SparkSession, root: str) -> DataFrame:
    """The fact table replaced by this run's accepted rows; rules are validated
    before the target is touched."""
    t = Tables(spark, root)
    rows = classified(spark, root)
    return loading.replace_facts(spark, rows, _fact_copy(spark, t, "reload"), ID_BUCKETS)


def append_facts_checked(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows whose id is not loaded yet appended to the fact table."""
    t = Tables(spark, root)
    target = _fact_copy(spark, t, "append")
    existing = spark.read.parquet(target)
    rows = loading.classify(
        rating.rate_readings(t.readings(with_ref=True), t.rules()),
        loaded_ids=existing.select("id"),
        loaded_reason="already_loaded",
    )
    store = FactStore(work_dir(spark, "append-load"))
    loading.write_load(rows, store, stored_types=True)
    appended = loading.read_partitioned(spark, store.facts, loading.STORED_SCHEMA)
    appended.write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*rating.FACT_COLUMNS)


def _latest_valid(t: Tables) -> DataFrame:
    rows = loading.classify(rating.rate_readings(t.readings(with_ref=True), t.rules()), keep="last")
    return loading.accepted_facts(rows)


def upsert_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after merging the latest valid version of each reading.

    Readings that the table would refuse are set aside with their reasons.
    """
    t = Tables(spark, root)
    target = work_dir(spark, "upsert") + "/facts"
    loading.create_bucketed_facts(t.facts(), target, ID_BUCKETS)
    return loading.merge_readings(rating.rate_readings(t.readings(with_ref=True), t.rules()), target)


def write_facts_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows written with one folder per year, read back."""
    facts = loading.accepted_facts(classified(spark, root))
    return loading.write_partitioned_by_year(facts, work_dir(spark, "by-year") + "/facts")


def reconcile_facts_with_readings(spark: SparkSession, root: str) -> DataFrame:
    """Loaded charges next to those the current rules give for the same ids."""
    t = Tables(spark, root)
    new = _latest_valid(t).select("id", F.col("charge").alias("new_charge"))
    old = t.facts().select("id", F.col("charge").cast("double").alias("old_charge"))
    out = old.join(new, "id")
    diff = (F.col("new_charge").cast("double") - F.col("old_charge"))
    return out.select(
        "id", "old_charge", "new_charge", diff.alias("diff"),
        F.when(F.abs(diff) < 0.005, "same").otherwise("changed").alias("status"),
    )


BULK_BACKFILL = "backfill/historico_lecturas_2017_2022.csv"


def withdraw_file(spark: SparkSession, root: str, file_name: str = BULK_BACKFILL) -> DataFrame:
    """The fact table after a full load from which one file is then withdrawn."""
    t = Tables(spark, root)
    rated = rating.rate_readings(t.readings(with_ref=True), t.rules())
    loaded, kept = FactStore(work_dir(spark, "load")), FactStore(work_dir(spark, "withdrawal"))
    loading.write_load(loading.classify(rated), loaded)
    loading.withdraw_file(rated, loaded, file_name, kept)
    return loading.read_partitioned(spark, kept.facts, loading.FACT_SCHEMA)


def release_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after a full load and the release of what passes under the proposed rules.

    Both rule sets are validated before a table is written.
    """
    t = Tables(spark, root)
    proposed = t.rules(prefix=PROPOSED)
    store = FactStore(work_dir(spark, "release"))
    loading.write_load(classified(spark, root), store)
    releases.release_quarantine(t.readings(), proposed, store)
    return releases.current_facts(spark, store)


def _summaries_without(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    t = Tables(spark, root)
    stored = file_summaries.FileSummaries(work_dir(spark, "summaries"))
    stored.add(rating.rate_readings(t.readings(), t.rules()), "0")
    stored.withdraw(spark, file_name)
    return stored.read(spark)


def sector_summary_after_withdrawal(spark: SparkSession, root: str, file_name: str = BULK_BACKFILL) -> DataFrame:
    """Charges per sector without one file, from the summaries stored when the files were loaded."""
    return file_summaries.sector_summary(_summaries_without(spark, root, file_name))


def file_totals_after_withdrawal(spark: SparkSession, root: str, file_name: str = BULK_BACKFILL) -> DataFrame:
    """Running totals per file without one file, from the summaries stored when the files were loaded."""
    out = file_summaries.file_totals(_summaries_without(spark, root, file_name))
    return out.select("seq", "file_name", "loaded_at", "n_rows", "sum_charge", "cum_rows", "cum_charge")
