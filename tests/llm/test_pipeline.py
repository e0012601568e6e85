"""The whole corpus pipeline over given tables: what it drops and what it must keep."""

from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import decontaminate, similar_sets
from lotwise.llm.common import read_table


def test_pipeline_keeps_clean_documents_in_even_shards(spark, sf0001):
    docs, benchmark = read_table(spark, sf0001, "documents"), read_table(spark, sf0001, "benchmark")
    out = corpus_pipeline.run(spark, sf0001).cache()
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.select("doc_id", "text").distinct()
    assert rows.join(docs, ["doc_id", "text"], "left_anti").isEmpty()

    groups = {r["doc_id"]: r["label"] for r in similar_sets.similar_documents(rows, 5, 80).where("label is not null").collect()}
    assert len(set(groups.values())) == len(groups)
    assert decontaminate.clean_documents(rows, benchmark).count() == rows.count()

    # A source's documents may be taken never or twice, so the mix is compared before it is drawn.
    known = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    unique = corpus_pipeline.keep_one_of_similar(spark, known, sf0001)
    clean = corpus_pipeline.drop_benchmark_passages(spark, unique, sf0001)
    assert known.where(F.length("text") > 200).count() > 0.95 * docs.where(F.length("text") > 200).count()
    assert rows.join(clean, "doc_id", "left_anti").isEmpty() and clean.count() > 0.5 * docs.count()

    slots = out.groupBy("shard").agg(F.count("slot").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high")).collect()
    assert all((r["low"], r["high"]) == (0, r["n"] - 1) for r in slots)
