"""Command line: run the rating job, or one report, over a data folder.

    python -m chargeflow job  --data /folder --target /shared/star
    python -m chargeflow show --data /folder --report charge_summary_by_sector
"""

from __future__ import annotations

import argparse

from chargeflow.plans import batches, history, job, quality, rating, reports
from chargeflow.session import build_session

REPORTS = {
    "rate_readings": rating.rate_readings,
    "charge_summary": reports.charge_summary,
    "charge_summary_by_sector": reports.charge_summary_by_sector,
    "charge_summary_by_year": reports.charge_summary_by_year,
    "charge_by_year_sector": reports.charge_by_year_sector,
    "cap_floor_impact": reports.cap_floor_impact,
    "rule_coverage": reports.rule_coverage,
    "rule_problems": rating.rule_problems,
    "semantics_diff": rating.semantics_diff,
    "validate_readings": quality.validate_readings,
    "quarantine_by_file": quality.quarantine_by_file,
    "running_file_totals": batches.running_file_totals,
    "file_arrival_report": history.file_arrival_report,
    "file_quality_profile": history.file_quality_profile,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the job or print the report."""
    parser = argparse.ArgumentParser(prog="chargeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="rate all readings and replace the fact table")
    run.add_argument("--data", required=True, help="folder with one parquet dataset per table")
    run.add_argument("--target", required=True, help="shared folder of the star tables")
    show = sub.add_parser("show", help="print a report")
    show.add_argument("--data", required=True)
    show.add_argument("--report", required=True, choices=sorted(REPORTS))
    show.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "job":
        facts = job.run_rating_job(spark, args.data, args.target)
        print(f"loaded {facts.count()} fact rows into {args.target}")
    else:
        REPORTS[args.report](spark, args.data).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
