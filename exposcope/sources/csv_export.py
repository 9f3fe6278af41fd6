"""CSV export of findings: header, the 19 finding columns in order, UTF-8, no index column.

Options are chosen so that text reads back unchanged: fields are quoted with
``"`` and a quote inside a field is doubled; leading and trailing spaces are
kept; line breaks inside a quoted field are allowed (read back with
``multiLine``). A NULL string is written as an empty field, so NULL and ''
read back alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposcope.operators.explore import FINDING_COLUMNS

EXPORT_SCHEMA = (
    "ip string, hostname string, port string, service string, product string, version string, "
    "malicious_reports bigint, suspicious_count bigint, harmless_count bigint, community_score bigint, "
    "country string, network string, categories string, risk_score double, severity string, "
    "vulnerability string, cve_ref string, cvss double, action string"
)

# A file whose fields may hold line breaks is read by one task, so none gets more rows.
FILE_ROWS = 500_000

WRITE_OPTIONS = {
    "maxRecordsPerFile": str(FILE_ROWS),
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def export_csv(findings: DataFrame, path: str) -> None:
    """Write ``findings`` as CSV files under ``path`` (one header line per file)."""
    findings.select(*FINDING_COLUMNS).write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its fixed schema."""
    return spark.read.schema(EXPORT_SCHEMA).options(**READ_OPTIONS).csv(path)


def _exported(column: str, ddl: str) -> str:
    return f"nullif({column}, '') AS {column}" if ddl == "string" else column


# What an export reads back as: every row, the 19 columns in order, empty text as NULL.
CSV_EXPORT_SQL = "SELECT " + ", ".join(
    _exported(*part.split()) for part in EXPORT_SCHEMA.split(", ")
) + " FROM scan_records"
