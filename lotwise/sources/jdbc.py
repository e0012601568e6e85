"""Parallel extract of the operational tables from a relational database.

Each table is read over JDBC in ``partitions`` id ranges (Spark issues one
query per range, in parallel on the executors), cast to its declared schema
and written to the lake as a new published version. The id bounds come from
one ``MIN/MAX`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotwise.schemas import TABLES
from lotwise.sources.sinks import write_table

OPERATIONAL_TABLES = ("medicines", "batches", "retail_orders", "order_items")


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """One operational table, read in id ranges and typed as its schema."""
    name = source_table or table
    bounds = _reader(spark, url, properties).option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}").load()
    row = bounds.first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    reader = _reader(spark, url, properties).option("dbtable", name)
    if lo is not None and hi is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(int(lo)))
            .option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(partitions))
        )
    raw = reader.load()
    by_lower = {c.lower(): c for c in raw.columns}
    schema = TABLES[table]
    return raw.select(*[F.col(by_lower[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_operational_tables(
    spark: SparkSession,
    url: str,
    out_dir: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Extract the four tables into ``out_dir``; returns (table, rows)."""
    counts = []
    for table in OPERATIONAL_TABLES:
        obs = Observation(f"extract_{table}")
        df = extract_table(spark, url, table, partitions, properties)
        write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), out_dir, table)
        counts.append((table, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table string, rows bigint")
