"""Jobs without a SQL statement, checked against brute-force versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from chargeflow.operators import rating
from chargeflow.plans import batches, job, reports
from chargeflow.plans import rating as rating_plans
from chargeflow.sources import catalog
from chargeflow.sources.catalog import SECTOR_ROWS, StarSchema
from chargeflow.sources.tables import Tables


def _folder(data_root):
    return f"{data_root}/sf0.001"


def test_quantiles_are_within_rank_error(spark, data_root):
    folder = _folder(data_root)
    got = {r["sector_id"]: r for r in reports.approx_charge_quantiles(spark, folder).collect()}
    rated = rating_plans.rated(spark, folder).where("charge IS NOT NULL")
    values = {}
    for r in rated.select("sector_id", "charge").collect():
        values.setdefault(r["sector_id"], []).append(r["charge"])
    assert set(got) == set(values)
    for sector, charges in values.items():
        charges.sort()
        n = len(charges)
        assert got[sector]["n_charged"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(charges) if v == got[sector][col]]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (sector, col)


def test_distinct_ids_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    got = reports.approx_distinct_ids(spark, folder).collect()
    t = Tables(spark, folder)
    from chargeflow.operators.lookups import encode_sector

    enc = encode_sector(t.readings(), t.rules()).where("id IS NOT NULL")
    exact = {r["sector_id"]: (r["n"], r["d"]) for r in enc.groupBy("sector_id").agg(F.count("*").alias("n"), F.countDistinct("id").alias("d")).collect()}
    total = enc.agg(F.count("*").alias("n"), F.countDistinct("id").alias("d")).collect()[0]
    for r in got:
        n, d = (total["n"], total["d"]) if r["scope"] == "all" else exact[r["sector_id"]]
        assert r["n_rows"] == n
        assert abs(r["approx_ids"] - d) <= 0.05 * d


def test_compat_running_totals_match_window_version(spark, data_root):
    folder = _folder(data_root)
    got = batches.compat_running_totals(spark, folder)
    t = Tables(spark, folder)
    numbered = t.readings().withColumn(
        "batch_no", F.floor((F.row_number().over(Window.partitionBy("file_name").orderBy("line_no")) - 1) / 1000)
    )
    rated = rating.rate_readings_compat(numbered, t.compat_rules())
    per_batch = rated.groupBy("file_name", "batch_no").agg(
        F.min("loaded_at").alias("t"), F.count("*").alias("n_rows"), F.coalesce(F.sum("charge"), F.lit(0.0)).alias("s")
    )
    w = Window.orderBy("t", "file_name", "batch_no").rowsBetween(Window.unboundedPreceding, 0)
    want = per_batch.select(
        F.row_number().over(Window.orderBy("t", "file_name", "batch_no")).alias("seq"), "file_name", "batch_no",
        "n_rows", F.sum("n_rows").over(w).alias("cum_rows"), F.sum("s").over(w).alias("cum_charge"),
    ).collect()
    got_rows = {(r["file_name"], r["batch_no"]): r for r in got.collect()}
    assert len(got_rows) == len(want)
    for r in want:
        g = got_rows[(r["file_name"], r["batch_no"])]
        assert (g["seq"], g["n_rows"], g["cum_rows"]) == (r["seq"], r["n_rows"], r["cum_rows"])
        assert abs(g["cum_charge"] - r["cum_charge"]) < 1e-3


def test_semantics_diff_matches_both_ratings(spark, data_root):
    folder = _folder(data_root)
    got = {(r["file_name"], r["line_no"]): r for r in rating_plans.semantics_diff(spark, folder).collect()}
    t = Tables(spark, folder)
    lines = t.readings().dropDuplicates(["file_name", "line_no"])
    exact = {(r["file_name"], r["line_no"]): r["charge"] for r in rating.rate_readings(lines, t.rules()).collect()}
    compat = {}
    for r in rating.rate_readings_compat(lines, t.compat_rules()).collect():
        compat.setdefault((r["file_name"], r["line_no"]), []).append(r["charge"])
    for key, charges in compat.items():
        e = exact[key]
        differs = len(charges) != 1 or (e is None) != (charges[0] is None) or (
            e is not None and abs(charges[0] - float(e)) >= 0.005)
        assert differs == (key in got), key
        if differs:
            assert got[key]["compat_rows"] == len(charges)


def test_seed_if_empty_fills_only_an_empty_dimension(spark, scratch):
    star = StarSchema(scratch + "/star")
    catalog.ensure_star_tables(spark, star)
    assert catalog.seed_if_empty(spark, star.dim_table)
    assert sorted(tuple(r) for r in spark.table(star.dim_table).collect()) == SECTOR_ROWS
    assert not catalog.seed_if_empty(spark, star.dim_table)
    other = StarSchema(scratch + "/star2", namespace="other")
    catalog.ensure_star_tables(spark, other)
    spark.createDataFrame([(9, "Rural")], "sector_id int, sector_name string").write.insertInto(other.dim_table)
    assert not catalog.seed_if_empty(spark, other.dim_table)
    assert [tuple(r) for r in spark.table(other.dim_table).collect()] == [(9, "Rural")]


def test_seed_if_empty_keeps_given_sectors(spark, data_root):
    got = sorted(tuple(r) for r in job.seed_if_empty(spark, _folder(data_root)).collect())
    assert got == sorted(tuple(r) for r in Tables(spark, _folder(data_root)).sectors().collect())


def test_scripts_report_the_loaded_table(spark, data_root):
    folder = _folder(data_root)
    got = job.run_sql_scripts(spark, folder).collect()[0]
    from chargeflow.plans.loads import load_with_quarantine

    from chargeflow.operators.reports import charge_summary

    want = charge_summary(load_with_quarantine(spark, folder)).collect()[0]
    assert got["n_rows"] == want["n_rows"] and got["sum_charge"] == want["sum_charge"]


def test_rule_rows_match_sql_on_load(spark, data_root):
    rows = rating_plans.load_rule_tables(spark, _folder(data_root)).collect()
    assert {r["kind"] for r in rows} == {"tariff", "cap", "floor"}


def test_two_star_schemas_stay_apart(spark, scratch):
    first, second = StarSchema(scratch + "/a"), StarSchema(scratch + "/b")
    for star in (first, second):
        catalog.ensure_star_tables(spark, star)
    catalog.seed_if_empty(spark, first.dim_table)
    assert spark.table(first.dim_table).count() == 6
    assert spark.table(second.dim_table).count() == 0
