"""The whole rating job and the star-table steps it is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.operators import batches as B
from chargeflow.operators import loading, rating
from chargeflow.operators.quality import stored
from chargeflow.session import work_dir
from chargeflow.sources import catalog
from chargeflow.sources.catalog import StarSchema
from chargeflow.sources.reading_files import read_deliveries
from chargeflow.sources.rules import RuleSet, load_rules, read_rule_files
from chargeflow.sources.tables import Tables


def _replace_facts(spark: SparkSession, readings: DataFrame, rules: RuleSet, star: StarSchema, target: str) -> DataFrame:
    """Rate the readings, replace the fact table by the accepted ones, and write
    quarantine, progress and summary under `target`, each replaced as a whole."""
    classified = stored(loading.classify(rating.rate_readings(readings, rules)))
    catalog.replace_table_rows(loading.accepted_facts(classified), star.fact_table)
    loading.rejected_rows(classified).write.mode("overwrite").parquet(f"{target}/quarantine")
    B.running_file_totals(B.file_totals(classified)).write.mode("overwrite").parquet(f"{target}/progress_files")
    batched = B.assign_batches(B.number_rows(classified), 1000)
    B.running_batch_totals(B.batch_totals(batched)).write.mode("overwrite").parquet(f"{target}/progress_batches")
    catalog.summary_report(spark, star).write.mode("overwrite").parquet(f"{target}/summary")
    return spark.table(star.fact_table).select(*rating.FACT_COLUMNS)


def run_rating_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Prepare the star tables, validate the rules, rate all readings, replace the
    fact table, and write quarantine, progress and summary next to it.

    Rules are validated before anything under `target` is written, and every
    output is replaced as a whole, so a rerun or a run after a failure gives the
    same tables. Returns the fact table as loaded.
    """
    target = target or work_dir(spark, "rating-job")
    t = Tables(spark, root)
    rules = t.rules()
    star = StarSchema(target)
    catalog.ensure_star_tables(spark, star)
    catalog.seed_if_empty(spark, star.dim_table)
    return _replace_facts(spark, t.readings(with_ref=True), rules, star, target)


def run_job_from_files(spark: SparkSession, deliveries: str, tariffs: str, caps: str, floors: str,
                       target: str | None = None) -> DataFrame:
    """The rating job from delivered text: reading files under `deliveries`, one folder
    per arrival and file (loaded_at=.../file_name=...), and the three rule files.

    The star tables are created and the sectors filled in where they are missing. Repeated
    rule keys and malformed rule values end the job before the fact table changes. Lines
    that cannot be parsed are counted in the progress and set aside with the other rejected
    ones. Returns the fact table as loaded; running again changes nothing.
    """
    target = target or work_dir(spark, "rating-job")
    star = StarSchema(target)
    catalog.ensure_star_tables(spark, star)
    catalog.seed_if_empty(spark, star.dim_table)
    rules = load_rules(*read_rule_files(spark, tariffs, caps, floors), spark.table(star.dim_table))
    return _replace_facts(spark, read_deliveries(spark, deliveries), rules, star, target)


def seed_if_empty(spark: SparkSession, root: str) -> DataFrame:
    """The sector dimension after seeding: unchanged unless it was empty.

    The data folder's sectors are copied into a new dimension table first.
    """
    star = StarSchema(work_dir(spark, "seed"))
    catalog.ensure_star_tables(spark, star)
    catalog.replace_table_rows(Tables(spark, root).sectors(), star.dim_table)
    catalog.seed_if_empty(spark, star.dim_table)
    return spark.table(star.dim_table)


def run_sql_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Create the star tables, load the accepted rows and run the saved summary,
    all through the packaged SQL scripts."""
    star = StarSchema(work_dir(spark, "scripts"))
    catalog.ensure_star_tables(spark, star)
    catalog.seed_if_empty(spark, star.dim_table)
    t = Tables(spark, root)
    facts = loading.accepted_facts(loading.classify(rating.rate_readings(t.readings(with_ref=True), t.rules())))
    catalog.replace_table_rows(facts, star.fact_table)
    return catalog.summary_report(spark, star)
