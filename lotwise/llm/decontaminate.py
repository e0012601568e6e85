"""Find and remove passages of benchmark items in training documents.

A benchmark item is cut into windows of ``window`` words; a shorter item is one
window. Finding them takes two steps. First the documents are scanned with a
set of hashed word groups: any window that a document repeats contains, at one
of every few positions, a whole group of the item's words, so only those
positions are looked up. Then the documents with a find are cut into all their
windows, and these are compared with the item's as text, so a hash never decides.

The window tables follow the benchmark in size. Spark broadcasts them while
they are small and joins them by key otherwise.

Defined results: null and empty texts have no words and are clean; an item
without words has no window; repeated rows each get their result; a benchmark
without windows leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import ALNUM_WORD, ascii_lower, keep, read_table, words

WINDOW = 10


def _windows(w: Column, length: int, step: int = 1) -> Column:
    """The runs of ``length`` words that start at every ``step``-th word, as arrays."""
    last = F.size(w) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))).otherwise(
        F.expr("cast(array() as array<int>)")
    )
    return F.transform(starts, lambda i: F.slice(w, i, length))


def _probe(length: int) -> tuple[int, int]:
    """``(group, step)``: each run of ``length`` words holds a group of ``group``
    words that starts at a multiple of ``step``."""
    step = max(1, length // 2)
    return length - step + 1, step


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item, length, passage)``: the distinct windows of each item, words parted by a space."""
    w = words(ascii_lower(F.col("text")), ALNUM_WORD)
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), w.alias("w")).where(F.size("w") > 0)
    whole = items.where(F.size("w") < window).select("item", F.size("w").alias("length"), F.col("w").alias("run"))
    cut = items.select("item", F.lit(window).alias("length"), F.explode(_windows(F.col("w"), window)).alias("run"))
    return whole.unionByName(cut).select("item", "length", "run", F.concat_ws(" ", "run").alias("passage")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, text_hash, rows, n_words, n_hit, items)`` for each distinct id and text of ``docs``."""
    found = keep(item_windows(benchmark, window))
    lengths = sorted(r["length"] for r in found.select("length").distinct().collect())
    groups = None
    for length in lengths:
        group, _ = _probe(length)
        g = found.where(F.col("length") == length).select(F.explode(_windows(F.col("run"), group)).alias("g"))
        g = g.select(F.xxhash64("g").alias("known")).distinct()
        groups = g if groups is None else groups.unionByName(g).distinct()
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(ascii_lower(F.col("text")), ALNUM_WORD).alias("w"))
    probes = F.concat(
        F.array(F.lit(None).cast("bigint")),  # one entry that every row has, to count rows by
        *[F.transform(_windows(F.col("w"), *_probe(n)), lambda g: F.xxhash64(g)) for n in lengths],
    )
    looked_up = cut.select("doc_id", "text_hash", F.size("w").alias("n_words"), F.posexplode(probes).alias("at", "probe"))
    if groups is None:
        looked_up = looked_up.withColumn("known", F.lit(None).cast("bigint"))
    else:
        looked_up = looked_up.join(groups, F.col("probe") == F.col("known"), "left")
    scanned = keep(
        looked_up.groupBy("doc_id", "text_hash", "n_words").agg(
            F.count_if(F.col("at") == 0).alias("rows"), F.count("known").alias("finds")
        )
    )
    suspects = scanned.where("finds > 0").select(F.col("doc_id").alias("_d"), F.col("text_hash").alias("_t"))
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("text_hash") == F.col("_t"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(suspects, same, "left_semi")
    texts = texts.select("doc_id", "text_hash", words(ascii_lower(F.col("text")), ALNUM_WORD).alias("w"))
    runs = [
        F.transform(_windows(F.col("w"), n), lambda r, i: F.struct(i.alias("start"), F.concat_ws(" ", r).alias("run")))
        for n in lengths
    ]
    if not runs:
        runs = [F.expr("cast(array() as array<struct<start:int,run:string>>)")]
    hits = texts.select("doc_id", "text_hash", F.inline(F.concat(*runs))).join(
        found.select("item", "length", "passage"), F.col("run") == F.col("passage")
    )
    spans = hits.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item").alias("items")
    )
    covered = F.array_distinct(
        F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1)))
    )
    spans = spans.select(
        F.col("doc_id").alias("_d"), F.col("text_hash").alias("_t"), F.size(covered).alias("n_hit"), F.array_sort("items").alias("items")
    )
    return scanned.join(spans, same, "left").select(
        "doc_id",
        "text_hash",
        "rows",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row of ``documents``, how many of its words repeat benchmark passages, and of which items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_row"),
    ).drop("_row")


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that repeat a benchmark passage."""
    bad = benchmark_hits(docs, benchmark, window).where("n_hit > 0").select(F.col("doc_id").alias("_d"), F.col("text_hash").alias("_t"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("_d")) & (F.col("text_hash") == F.col("_t"))
    return rows.join(bad, same, "left_anti").select("doc.*")
