"""From raw documents to shards for training, in five stages.

1. Documents whose text reads like no language go.
2. Of similar documents one stays.
3. Documents that repeat benchmark passages go.
4. Sources are mixed to their target weights: documents are taken never, once or several times.
5. The mix is cut into shards of near equal bytes, with ``shard`` and ``slot`` added.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the
columns they came with. Between stages they are written as Parquet to the
shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.common import read_table, scratch_folder
from lotwise.llm.decontaminate import clean_documents
from lotwise.llm.language import identified_documents
from lotwise.llm.mixing import mix_documents
from lotwise.llm.sharding import shard_documents
from lotwise.llm.similar_sets import one_of_each_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return identified_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
