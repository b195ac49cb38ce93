"""Shapes of the physical plans that must hold at any data size."""

from chargeflow.operators.batches import number_rows
from chargeflow.operators.rating import project_fact, rate_readings
from chargeflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_moves_no_reading_rows(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = _plan(project_fact(rate_readings(t.readings(), t.rules())))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and all("BroadcastExchange" in line for line in exchanges)
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rating_scan_reads_only_needed_columns(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    plan = _plan(rate_readings(t.readings(), t.rules()).select("id", "charge"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "readings.parquet" in line][0]
    assert "file_name" not in scan and "loaded_at" not in scan and "line_no" not in scan


def test_large_files_are_not_numbered_in_one_partition(spark, data_root):
    readings = Tables(spark, f"{data_root}/sf0.001").readings(with_ref=True)
    plan = _plan(number_rows(readings))
    # Rows are numbered within blocks of lines, never over a whole file.
    windows = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert windows and all("windowspecdefinition(_file" in line and ", _block" in line for line in windows)
    assert "SinglePartition" not in plan
