"""Cut a table into shards of near equal bytes with sampled splitters.

Rows are ordered by a hash of their text and then of their id. A sample in
which longer rows are likelier gives the splitters of many small ranges; the
exact bytes of each range are then counted, ranges that came out overfull are
sampled again and cut further, and the ranges in order are packed into shards.
The sample's size is bounded by a parameter, whatever the table's.

Equal texts stay side by side. A group of them is cut between shards only
where it is long against a shard.

Defined results: a null text has no bytes; rows equal in id and text stay in
one range; an empty table gives no rows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.common import keep, read_table, unit_interval

SHARDS = 24
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
GROUP_SHARE = 0.05
ROWS_PER_BUCKET = 10_000
LOWEST = -(1 << 63)


def row_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def sort_key(doc_id: Column, text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("h"), F.xxhash64(doc_id).alias("g"))


def _splitters(keys: DataFrame, total: int, ranges: int, light: float) -> list[tuple[int, int]]:
    """At most ``ranges`` - 1 keys that cut ``keys`` into ranges of about equal bytes."""
    step = total / (ranges * SAMPLES_PER_RANGE)
    drawn = keys.where(F.col("size") >= F.lit(step) * unit_interval("h", "g", "size")).select(
        "h", "g", F.greatest("size", F.lit(step)).alias("weight")
    )
    group = F.sum("weight").over(Window.partitionBy("h"))
    # The sample is bounded, so one task can order it.
    below = F.sum("weight").over(Window.orderBy("h", "g").rowsBetween(Window.unboundedPreceding, -1))
    found = (
        drawn.select("h", F.when(group <= light, F.lit(LOWEST)).otherwise(F.col("g")).alias("g"), "weight")
        .groupBy("h", "g")
        .agg(F.sum("weight").alias("weight"))
        .select("h", "g", F.floor(F.coalesce(below, F.lit(0.0)) * ranges / total).alias("k"))
        .groupBy("k")
        .agg(F.min(F.struct("h", "g")).alias("at"))
        .where("k > 0")
    )
    return sorted((r["at"]["h"], r["at"]["g"]) for r in found.collect())


def _range_of(splitters: list[tuple[int, int]], h: Column, g: Column) -> Column:
    """How many splitters are at or below the key."""
    if not splitters:
        return F.lit(0)
    table = F.from_json(F.lit(json.dumps([{"h": a, "g": b} for a, b in splitters])), "array<struct<h:bigint,g:bigint>>")
    return F.size(F.filter(table, lambda s: (s.h < h) | ((s.h == h) & (s.g <= g))))


def assign_shards(rows: DataFrame, keys: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (gapless from 0 in each shard).

    ``keys`` has ``(h, g, size)`` for each row; ``rows`` carries ``h`` and ``g`` too.
    """
    n, total = keys.agg(F.count(F.lit(1)), F.sum("size")).first()
    total = total or 1
    splitters = _splitters(keys, total, shards * RANGES_PER_SHARD, GROUP_SHARE * total / shards)
    most = 3 * total / (shards * RANGES_PER_SHARD)
    at = _range_of(splitters, F.col("h"), F.col("g"))
    filled = keys.select(at.alias("range"), "h", "g", "size").groupBy("range").agg(
        F.sum("size").alias("bytes"), F.countDistinct("h", "g").alias("keys")
    )
    overfull = {r["range"]: r["bytes"] for r in filled.where((F.col("bytes") > most) & (F.col("keys") > 1)).collect()}
    if overfull:
        inside = keys.where(at.isin(*overfull))
        held = sum(overfull.values())
        parts = int(held * shards * RANGES_PER_SHARD / total) + 1
        more = _splitters(inside, held, parts, GROUP_SHARE * total / shards)
        splitters = sorted({*splitters, *more})
    buckets = max(1, round(n / (ROWS_PER_BUCKET * (len(splitters) + 1))))
    place = [
        _range_of(splitters, F.col("h"), F.col("g")).alias("_range"),
        F.pmod("g", F.lit(buckets)).alias("_bucket"),
    ]
    cells = keep(keys.select(*place, "size").groupBy("_range", "_bucket").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("n")))
    # One row per range below, of which there are a fixed number.
    ranges = cells.groupBy("_range").agg(F.sum("b").alias("b"))
    middle = F.sum("b").over(Window.orderBy("_range")) - F.col("b") / 2
    ranges = ranges.select(
        F.col("_range").alias("_r"), F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard")
    )
    before = Window.partitionBy("shard").orderBy("_range", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.join(ranges, F.col("_range") == F.col("_r")).select(
        F.col("_range").alias("_r"), F.col("_bucket").alias("_b"), "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy("_range", "_bucket").orderBy("h", "g"))
    numbered = rows.select("*", *place).select("*", within.alias("_nth"))
    return (
        numbered.join(starts, (F.col("_range") == F.col("_r")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("slot", (F.col("_start") + F.col("_nth") - 1).cast("long"))
        .drop("_r", "_b", "_range", "_bucket", "_nth", "_start")
    )


def shard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each row of ``documents``."""
    text = F.col("text")
    keys = keep(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            row_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
            sort_key(F.col("doc_id"), text).alias("key"),
        ).select("doc_id", "size", "text_crc32", "key.*")
    )
    return assign_shards(keys, keys).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with ``shard`` and ``slot`` after their own columns (of which two such are replaced)."""
    key = sort_key(F.col("doc_id"), F.col("text"))
    keys = keep(docs.select(key.alias("key"), row_bytes(F.col("text")).alias("size")).select("key.*", "size"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key")).select("doc", "key.*")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return assign_shards(rows, keys, shards).select(*own, "shard", "slot")
