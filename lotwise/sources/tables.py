"""Typed scans of the snapshot tables and request logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotwise.schemas import TABLES


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` under ``data_dir``: ``<table>.parquet`` or a folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema (no inference, pushdown intact)."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def scan_tables(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, DataFrame]:
    return {t: scan_table(spark, data_dir, t) for t in tables}


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``seq``: a log delivers at least once, and rows sharing a
    ``seq`` are identical copies, so any one of them stands for the request."""
    return log.dropDuplicates(["seq"])
