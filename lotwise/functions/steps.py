"""Cutting the lineage of loops, and keeping large joins out of the driver."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotwise.session import ensure_checkpoint_dir


def settle(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and go on from there.

    Unlike a checkpoint, which keeps the plan's estimate of its size, the table read
    back has its true size. In a loop of joins the estimates multiply each time, until
    planning alone exhausts the driver. With ``spark``, the table is read in that session.
    """
    spark = spark or df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Plan the joins made inside with broadcasts of at most 1 MB.

    Spark compares its limit with compressed sizes. Ids and statuses take up to a
    hundred times as much memory once a broadcast has unpacked them on the driver.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    if not before.startswith("-"):
        spark.conf.set(name, "1m")
    try:
        yield
    finally:
        spark.conf.set(name, before)
