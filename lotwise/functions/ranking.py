"""Dense 1-based positions over a total order, computed without a
single-partition window.

Rows are range-partitioned on the order, sorted inside each partition and
tagged with their partition and in-partition index; that tagged table is
checkpointed to the shared checkpoint folder so both passes below see the
same rows. Per-partition counts (one row per partition, a bounded table) give
each partition its offset, which is broadcast back. Work and memory per task
stay bounded by the partition size, however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.session import ensure_checkpoint_dir, shuffle_partitions


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row by ``order``.

    ``order`` must be a total order (end it with a unique key) so the
    positions are deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = shuffle_partitions(spark)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per partition: the window below spans at most n rows.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_m0", "_off")
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")
    )
    cols = [name] + [c for c in df.columns]
    return out.select(*cols)
