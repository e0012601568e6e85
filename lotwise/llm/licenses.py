"""Find licence notices in documents with a positional index of rare words.

The templates' words form an index: word, template, place in the template. A
document's licence words are looked up in it, and each find says where the
template would have to start. Only finds of the rarest word of a template's key
phrase, by document frequency over the whole table, open a candidate; the other
words then have to agree on the start, and the key phrase has to be complete.

Documents without any of the words that open a candidate cost one scan. The
rest keep only the places of their licence words, so texts are never moved. Every
document counts for the words' frequencies.

Defined results: null and empty texts have no words and no label; overlapping
and repeated notices are all counted; repeated rows each get their result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import ALNUM_WORD, ascii_lower, keep, read_table, words

# Label, template in lower-case words, and its key phrase, which has to be whole.
BASE = [
    ("gpl", "gnu general public license", "gnu general public license"),
    ("apache", "apache license", "apache license"),
    ("cc-by", "cc by", "cc by"),
    ("mit", "mit license", "mit license"),
]
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("bsd", "bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
]


def _postings(spark: SparkSession) -> DataFrame:
    """``(word, template, label, base, place, key, n_key, key_at)``, a row for each word of each template."""
    rows = []
    for i, (label, text, phrase) in enumerate(BASE + NOTICES):
        template, key = text.split(), phrase.split()
        at = next(j for j in range(len(template)) if template[j : j + len(key)] == key)
        rows += [(w, i, label, i < len(BASE), j, at <= j < at + len(key), len(key), at) for j, w in enumerate(template)]
    return spark.createDataFrame(
        rows, "word string, template int, label string, base boolean, place int, key boolean, n_key int, key_at int"
    )


def license_words(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, n_words, present, found)``: each document's distinct licence words, and
    their places in documents that may hold a notice."""
    templates = [text.split() for _, text, _ in BASE + NOTICES]
    every = sorted({w for t in templates for w in t})
    # Each key phrase holds at least one of these; one of them has to be there.
    telling = ["license", "cc", "hereby", "redistribution"]
    w = F.col("w")
    places = F.filter(
        F.transform(w, lambda x, i: F.when(x.isin(*every), F.struct(i.alias("place"), x.alias("word")))),
        lambda x: x.isNotNull(),
    )
    return (
        docs.select("doc_id", words(ascii_lower(F.col("text")), ALNUM_WORD).alias("w"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("w").cast("long").alias("n_words"),
            F.array_intersect(w, F.array(*[F.lit(x) for x in every])).alias("present"),
            F.when(F.arrays_overlap(w, F.array(*[F.lit(x) for x in telling])), places).alias("found"),
        )
    )


def license_notices(found: DataFrame) -> DataFrame:
    """``(row, label, base, start, score)`` for each place where a template's key phrase stands whole.

    ``score`` is the share of the template that stands there, words weighed by rarity.
    """
    spark = found.sparkSession
    hits = found.where(F.col("found").isNotNull()).select("row", F.inline("found"))
    seen = found.select(F.explode("present").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    total = found.count()
    rarity = F.log((F.lit(total) + 1.0) / (F.coalesce("docs", F.lit(0)) + 0.5))
    postings = _postings(spark).join(seen, "word", "left").withColumn("idf", F.greatest(rarity, F.lit(0.001)))
    # The templates are a short fixed list.
    rarest = postings.where("key").groupBy("template").agg(F.max_by("place", F.struct("idf", "place")).alias("rarest"))
    whole = postings.groupBy("template").agg(F.sum("idf").alias("whole"))
    index = F.broadcast(keep(postings.join(rarest, "template").join(whole, "template")))
    return (
        hits.withColumnRenamed("place", "at")
        .join(index, "word")
        .groupBy("row", "template", (F.col("at") - F.col("place")).alias("offset"))
        .agg(
            F.first("label").alias("label"),
            F.first("base").alias("base"),
            F.first("key_at").alias("key_at"),
            (F.sum("idf") / F.first("whole")).alias("score"),
            F.bool_or(F.col("place") == F.col("rarest")).alias("opened"),
            (F.count_if("key") == F.first("n_key")).alias("complete"),
        )
        .where("opened and complete")
        .select("row", "label", "base", (F.col("offset") + F.col("key_at")).cast("long").alias("start"), "score")
    )


def _joined(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(labels))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of each row of ``documents``."""
    found = keep(license_words(read_table(spark, data_dir, "documents")))
    notices = license_notices(found).groupBy("row").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).alias("last_word"),
        _joined(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
        _joined(F.collect_set("label")).alias("labels"),
        F.least(F.max("score"), F.lit(1.0)).alias("score"),
    )
    return found.drop("present", "found").join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
