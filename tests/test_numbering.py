"""Row numbers and running totals do not depend on partitioning or group size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chargeflow.operators.batches import assign_batches, number_rows
from chargeflow.operators.ordering import running_totals
from chargeflow.sources.tables import Tables


def _lines(spark, files):
    rows = []
    for name, n in files.items():
        rows += [(f"{name}-{i}", name, i + 2) for i in range(n)]
    return spark.createDataFrame(rows, "id string, file_name string, line_no bigint")


@pytest.mark.parametrize("block_lines", [1, 7, 1 << 16])
def test_numbers_match_window_at_any_block_size(spark, data_root, block_lines):
    readings = Tables(spark, f"{data_root}/sf0.001").readings(with_ref=True)
    got = number_rows(readings, block_lines=block_lines).select("file_name", "line_no", "row_no")
    want = readings.select(
        "file_name", "line_no", F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")).alias("row_no")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_copies_of_one_line_spread_over_partitions(spark):
    # One line copied 5,000 times next to a short file.
    rows = [("x", "hot.csv", 2)] * 5000 + [("y", "small.csv", 2), ("z", "small.csv", 3)]
    df = spark.createDataFrame(rows, "id string, file_name string, line_no bigint")
    out = number_rows(df, block_lines=100)
    hot = sorted(r["row_no"] for r in out.where("file_name = 'hot.csv'").collect())
    assert hot == list(range(1, 5001))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # these few rows would share one
    try:
        per_task = out.where("file_name = 'hot.csv'").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert len(per_task) > 1


def test_batches_restart_in_each_file(spark):
    df = _lines(spark, {"a": 500, "b": 1000, "c": 1001})
    batched = assign_batches(number_rows(df, block_lines=64), 1000)
    counts = {(r["file_name"], r["batch_no"]): r["count"] for r in batched.groupBy("file_name", "batch_no").count().collect()}
    assert counts == {("a", 0): 500, ("b", 0): 1000, ("c", 0): 1000, ("c", 1): 1}


def test_running_sum_over_whole_table(spark):
    df = spark.range(0, 1000).withColumn("v", F.col("id") * 2)
    out = running_totals(df, ["id"], count_as="seq", sums={"cum": "v"}, num_partitions=6).collect()
    by_id = {r["id"]: r for r in out}
    assert by_id[999]["seq"] == 1000 and by_id[999]["cum"] == sum(range(0, 2000, 2))
    assert all(r["seq"] == r["id"] + 1 for r in out)


def test_rows_without_a_group_are_numbered_as_one_group(spark):
    df = spark.range(0, 100).withColumn("g", F.lit(None).cast("string"))
    out = running_totals(df, ["id"], within="g", count_as="n", num_partitions=4)
    assert sorted((r["id"], r["n"]) for r in out.collect()) == [(i, i + 1) for i in range(100)]


def test_sums_of_doubles_match_a_window(spark, data_root):
    readings = Tables(spark, f"{data_root}/sf0.001").readings().select("file_name", "line_no", "consumption").distinct()
    out = running_totals(readings, ["line_no"], within="file_name", sums={"c": "consumption"}, num_partitions=7)
    window = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    want = readings.withColumn("c", F.sum(F.coalesce("consumption", F.lit(0))).over(window))
    by_line = {(r["file_name"], r["line_no"]): r["c"] for r in want.collect()}
    got = {(r["file_name"], r["line_no"]): r["c"] for r in out.collect()}
    assert got == pytest.approx(by_line, rel=1e-12)


def test_running_totals_continue_from_carried_figures(spark):
    from decimal import Decimal

    from chargeflow.operators.batches import running_file_totals

    rows = [("f1", None, 3, Decimal("1.50")), ("f2", None, 2, Decimal("2.00"))]
    totals = spark.createDataFrame(rows, "file_name string, loaded_at timestamp, n_rows bigint, sum_charge decimal(38,2)")
    out = {r["file_name"]: r for r in running_file_totals(totals, start_rows=10, start_charge=Decimal("100.00")).collect()}
    assert (out["f2"]["cum_rows"], out["f2"]["cum_charge"]) == (15, Decimal("103.50"))
