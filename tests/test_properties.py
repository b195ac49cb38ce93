"""Invariants of the jobs over a real data folder."""

from chargeflow.plans import batches, job, loads, quality, reports
from chargeflow.session import work_dir


def _folder(data_root):
    return f"{data_root}/sf0.001"


def test_last_running_total_equals_summary(spark, data_root):
    folder = _folder(data_root)
    files = batches.running_file_totals(spark, folder).orderBy("seq").collect()
    summary = reports.charge_summary(spark, folder).collect()[0]
    assert files[-1]["cum_rows"] == summary["n_rows"]
    assert files[-1]["cum_charge"] == summary["sum_charge"]
    per_batch = batches.running_batch_totals(spark, folder).orderBy("seq").collect()
    assert (per_batch[-1]["cum_rows"], per_batch[-1]["cum_charge"]) == (files[-1]["cum_rows"], files[-1]["cum_charge"])


def test_accepted_plus_rejected_is_every_reading(spark, data_root):
    folder = _folder(data_root)
    accepted = loads.load_with_quarantine(spark, folder)
    rejected = quality.validate_readings(spark, folder)
    readings = spark.read.parquet(f"{folder}/readings.parquet").count()
    assert accepted.count() + rejected.count() == readings
    assert accepted.select("id").distinct().count() == accepted.count()


def test_rerunning_the_job_changes_nothing(spark, data_root):
    folder = _folder(data_root)
    target = work_dir(spark, "rerun-test")
    first = {tuple(r) for r in job.run_rating_job(spark, folder, target).collect()}
    second = {tuple(r) for r in job.run_rating_job(spark, folder, target).collect()}
    assert first == second and len(first) > 0
    summary = spark.read.parquet(f"{target}/summary").collect()[0]
    assert summary["n_rows"] == len(second)
