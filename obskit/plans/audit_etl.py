"""File form of the audit cleaning: station CSV files in; cleaned CSV with flat z-score columns, the
audit report and the cleaning summary out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obskit.operators import stats
from obskit.plans.cleaning import AuditResult, audit_clean
from obskit.sinks import files
from obskit.sources.lines import read_text_lines
from obskit.sources.station_csv import station_rows


def audit_lines(lines: DataFrame, output_path: str, rel_error: float = 0.0) -> AuditResult:
    """Audit cleaning of station files given as a lines table.

    Columns are matched by slug-normalised name, whatever a file's delimiter and column order; a
    weather value that is no number is missing. Prints the table shape and null profile and writes
    ``clean_data/``, ``etl_report/`` and ``summary/`` as headed CSV."""
    rows = station_rows(lines.select("file_path", "line_no", "line"))
    stats.print_profile(rows)
    result = audit_clean(rows, rel_error=rel_error)
    files.write_csv(result.clean, f"{output_path}/clean_data")
    files.write_csv(result.report, f"{output_path}/etl_report")
    files.write_csv(result.summary, f"{output_path}/summary")
    return result


def audit_etl_job(spark: SparkSession, input_path: str, output_path: str, rel_error: float = 0.0) -> AuditResult:
    """:func:`audit_lines` over every ``*.csv`` under ``input_path``."""
    return audit_lines(read_text_lines(spark, input_path, glob="*.csv"), output_path, rel_error)
