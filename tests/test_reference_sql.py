"""Each job against its DuckDB statement over the smallest data folder."""

import pytest

from compare import differences

from chargeflow.plans import batches, history, loads, quality, rating, reports
from chargeflow.plans import reference_sql as sql

CASES = {
    "rate_readings": (rating.rate_readings, sql.RATED_READINGS_SQL),
    "rate_readings_compat": (rating.rate_readings_compat, sql.COMPAT_SQL),
    "join_tariff": (rating.join_tariff, sql.JOIN_TARIFF_SQL),
    "join_cap": (rating.join_cap, sql.JOIN_CAP_SQL),
    "join_floor": (rating.join_floor, sql.JOIN_FLOOR_SQL),
    "percent_charge": (rating.percent_charge, sql.PERCENT_CHARGE_SQL),
    "apply_cap": (rating.apply_cap, sql.APPLY_CAP_SQL),
    "apply_floor": (rating.apply_floor, sql.APPLY_FLOOR_SQL),
    "encode_sector": (rating.encode_sector, sql.ENCODE_SECTOR_SQL),
    "normalize_key": (rating.normalize_key, sql.NORMALIZE_KEY_SQL),
    "parse_locale_money": (rating.parse_locale_money, sql.PARSE_LOCALE_MONEY_SQL),
    "parse_locale_percent": (rating.parse_locale_percent, sql.PARSE_LOCALE_PERCENT_SQL),
    "load_rule_tables": (rating.load_rule_tables, sql.LOAD_RULE_TABLES_SQL),
    "rename_columns": (rating.rename_columns, sql.RENAME_COLUMNS_SQL),
    "rerate_loaded_facts": (rating.rerate_loaded_facts, sql.RERATE_LOADED_FACTS_SQL),
    "number_rows": (batches.number_rows, sql.NUMBER_ROWS_SQL),
    "assign_batches": (batches.assign_batches, sql.ASSIGN_BATCHES_SQL),
    "filter_row_range": (batches.filter_row_range, sql.FILTER_ROW_RANGE_SQL),
    "count_rows": (batches.count_rows, sql.COUNT_ROWS_SQL),
    "batch_totals": (batches.batch_totals, sql.BATCH_TOTALS_SQL),
    "running_batch_totals": (batches.running_batch_totals, sql.RUNNING_BATCH_TOTALS_SQL),
    "running_file_totals": (batches.running_file_totals, sql.RUNNING_FILE_TOTALS_SQL),
    "check_primary_key": (quality.check_primary_key, sql.CHECK_PRIMARY_KEY_SQL),
    "check_not_null": (quality.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_foreign_key": (quality.check_foreign_key, sql.CHECK_FOREIGN_KEY_SQL),
    "check_column_types": (quality.check_column_types, sql.CHECK_COLUMN_TYPES_SQL),
    "validate_readings": (quality.validate_readings, sql.VALIDATE_READINGS_SQL),
    "quarantine_by_file": (quality.quarantine_by_file, sql.QUARANTINE_BY_FILE_SQL),
    "load_with_quarantine": (loads.load_with_quarantine, sql.ACCEPTED_FACTS_SQL),
    "truncate_reload": (loads.truncate_reload, sql.ACCEPTED_FACTS_SQL),
    "write_facts_partitioned": (loads.write_facts_partitioned, sql.ACCEPTED_FACTS_SQL),
    "append_facts_checked": (loads.append_facts_checked, sql.APPEND_FACTS_CHECKED_SQL),
    "upsert_facts": (loads.upsert_facts, sql.UPSERT_FACTS_SQL),
    "reconcile_facts_with_readings": (loads.reconcile_facts_with_readings, sql.RECONCILE_SQL),
    "facts_summary_after_upsert": (reports.facts_summary_after_upsert, sql.FACTS_SUMMARY_AFTER_UPSERT_SQL),
    "query_report": (reports.query_report, sql.QUERY_REPORT_SQL),
    "top_charges_per_year": (reports.top_charges_per_year, sql.TOP_CHARGES_PER_YEAR_SQL),
    "charge_summary": (reports.charge_summary, sql.CHARGE_SUMMARY_SQL),
    "charge_summary_by_sector": (reports.charge_summary_by_sector, sql.CHARGE_SUMMARY_BY_SECTOR_SQL),
    "charge_summary_by_year": (reports.charge_summary_by_year, sql.CHARGE_SUMMARY_BY_YEAR_SQL),
    "charge_by_year_sector": (reports.charge_by_year_sector, sql.CHARGE_BY_YEAR_SECTOR_SQL),
    "charge_by_stratum": (reports.charge_by_stratum, sql.CHARGE_BY_STRATUM_SQL),
    "cap_floor_impact": (reports.cap_floor_impact, sql.CAP_FLOOR_IMPACT_SQL),
    "rule_coverage": (reports.rule_coverage, sql.RULE_COVERAGE_SQL),
    "unmatched_readings": (reports.unmatched_readings, sql.UNMATCHED_READINGS_SQL),
    "latest_reading_per_id": (history.latest_reading_per_id, sql.LATEST_READING_PER_ID_SQL),
    "duplicate_rows_report": (history.duplicate_rows_report, sql.DUPLICATE_ROWS_REPORT_SQL),
    "conflicting_readings": (history.conflicting_readings, sql.CONFLICTING_READINGS_SQL),
    "late_readings": (history.late_readings, sql.LATE_READINGS_SQL),
    "file_arrival_report": (history.file_arrival_report, sql.FILE_ARRIVAL_REPORT_SQL),
    "file_quality_profile": (history.file_quality_profile, sql.FILE_QUALITY_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name):
    job, statement = CASES[name]
    folder = f"{data_root}/sf0.001"
    assert differences(job(spark, folder), statement, folder) == []
