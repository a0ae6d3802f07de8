"""Data quality reports for input that a job skipped."""

import logging

from pyspark.sql import DataFrame

from transitloom.sources.tables import export_table

log = logging.getLogger(__name__)


def write_report(issues: DataFrame, report_dir: str, description: str) -> DataFrame:
    """Write the issues to a new directory and log a warning if there are any."""
    report = export_table(issues, report_dir)
    if not report.isEmpty():
        log.warning("Found %s; see %s", description, report_dir)
    return report
