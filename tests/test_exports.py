"""CSV export: a round trip keeps every value, including awkward text."""

from __future__ import annotations

from pyspark.sql import functions as F

from exposcope.operators.explore import FINDING_COLUMNS
from exposcope.session import new_work_dir
from exposcope.sources.csv_export import EXPORT_SCHEMA, WRITE_OPTIONS, export_csv, read_export
from tests.conftest import same_rows


def _null_as_empty(rows):
    return [tuple("" if v is None else v for v in r) for r in rows]


def test_round_trip_of_awkward_text(spark):
    # Made-up findings with commas, quotes, line breaks, non-ASCII and outer spaces.
    awkward = [
        ("10.0.0.1", " host, one ", "22", "ssh", 'Open"SSH"', "8.9\r\nx", 1, 2, 3, -4, "DE", "AS 1", "a, b",
         7.0, "High", "Weak, \"old\"", "CVE-1", 7.5, "Line 1\nLine 2"),
        ("10.0.0.2", None, "0", "unknown", "Café ☕", "", 0, 0, 0, 0, "Unknown", "Unknown", "", 1.0,
         "Low", "", "N/A", 0.0, "  "),
    ]
    df = spark.createDataFrame(awkward, EXPORT_SCHEMA)
    out = new_work_dir(spark, "test-csv")
    export_csv(df, out)
    back = read_export(spark, out)
    assert back.columns == FINDING_COLUMNS
    assert same_rows(_null_as_empty(back.collect()), _null_as_empty(df.collect()))
    header = spark.read.text(out).first().value
    assert header == ",".join(FINDING_COLUMNS)


def test_round_trip_of_records(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/scan_records.parquet")
    out = new_work_dir(spark, "test-csv")
    export_csv(records, out)
    back = read_export(spark, out)
    assert same_rows(_null_as_empty(back.collect()), _null_as_empty(records.select(*FINDING_COLUMNS).collect()))


def test_no_file_gets_all_rows(spark, monkeypatch):
    path = new_work_dir(spark, "test-csv")
    monkeypatch.setitem(WRITE_OPTIONS, "maxRecordsPerFile", "10")
    findings = spark.range(0, 35, 1, 1).select(*[F.lit(None).cast("string").alias(c) for c in FINDING_COLUMNS])
    export_csv(findings, path)
    back = read_export(spark, path)
    assert back.count() == 35 and len(back.inputFiles()) == 4
