"""Access to the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "scan_requests",
    "scan_runs",
    "scan_reports",
    "reputation_responses",
    "scan_records",
    "service_catalog",
    "threat_objects",
    "mail_contacts",
)


class Tables:
    """Lazy readers for the tables under ``base_dir``.

    ``Tables(spark, path).scan_records`` is a plain Parquet scan, so column
    pruning and filter pushdown reach the files.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
