"""Identify a document's language from its text, what it declares and where it lives.

Four kinds of evidence are combined by Bayes' rule:

* the text, by the likelihood of its character trigrams in each language;
* the declared language (a ``lang`` column, or the ``lang`` of the markup);
* the suffix of the address, where it has one;
* the host: how the texts of the same host read, smoothed by those of its
  domain's suffix, and these by those of all documents.

The trigram model is fitted on about ``FIT_ROWS`` different texts of each
declared language, or all where there are fewer, so a rare language is learned
as well as a frequent one. A declared language is taken for a typing error if
it has under ``LEAST_ROWS`` rows in the whole table and these are under a
thousandth of it. Suffix and host counts cover every row, by grouped aggregation.

A document is rejected where its text reads like none of the languages: without
letters it says nothing, and where every language finds it less likely than
letters drawn at random it is something else.

Defined results: null and empty texts have no language and are rejected; a
null host is a host of its own; repeated rows each get their result; in an
empty table, or one without declared languages, nothing is identified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import keep, read_table, unit_interval

FIT_ROWS = 4_000
LEAST_ROWS = 5
BUCKETS = 1 << 15
# The declared language is right this often, and a host's texts weigh as many documents of their parent's.
TRUST_DECLARED = 0.9
PARENT_WEIGHT = 20.0
# Trigrams overlap, so each counts for less than an independent one; a long text still doesn't silence all else.
TEXT_WEIGHT, MOST_TRIGRAMS = 0.3, 400.0


def _trigrams(text: str) -> np.ndarray:
    """Hashed character trigrams of the letters; runs of anything else count as one space."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = ((code >= 97) & (code <= 122)) | (code >= 0xAA)
    code = np.where(letter, code, 32)
    code = code[letter | np.concatenate(([True], letter[:-1]))] if len(code) else code
    if not letter.any() or len(code) < 3:
        return np.empty(0, dtype=np.int64)
    mixed = code[:-2] * np.uint32(0x9E3779B1) ^ code[1:-1] * np.uint32(0x85EBCA77) ^ code[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)


def fit_trigrams(docs: DataFrame, text: Column, declared: Column, fit_rows: int = FIT_ROWS) -> tuple[list[str], np.ndarray]:
    """The declared languages and their log trigram probabilities; the last column is chance."""
    labelled = docs.select(text.alias("text"), F.lower(declared).alias("lang")).where("lang is not null and lang <> '' and text is not null")
    sizes = keep(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("text").alias("texts")))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    sizes = sizes.where(F.col("rows") >= min(LEAST_ROWS, total / 1000))
    langs = sorted(row["lang"] for row in sizes.select("lang").collect())
    place = {lang: i for i, lang in enumerate(langs)}
    # Copies of a text are drawn together, so they count once.
    drawn = labelled.join(F.broadcast(sizes), "lang").where(unit_interval("text") * F.col("texts") < fit_rows).select("lang", "text").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, value in zip(batch["lang"], batch["text"]):
                found = np.bincount(_trigrams(value), minlength=BUCKETS)
                sums[lang] = sums[lang] + found if lang in sums else found
        for lang, found in sums.items():
            used = np.flatnonzero(found)
            yield pd.DataFrame({"lang": place[lang], "bucket": used, "n": found[used]})

    counted = drawn.mapInPandas(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    # Texts without letters teach nothing.
    learned = sorted(counted["lang"].unique())
    table = np.full((BUCKETS, len(learned) + 1), 0.5)
    at = np.searchsorted(learned, counted["lang"].to_numpy())
    table[counted["bucket"].to_numpy(), at] += counted["n"].to_numpy()
    langs = [langs[i] for i in learned]
    table[:, len(langs)] = 1.0
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def text_evidence(text: Column, model: tuple[list[str], np.ndarray], spark: SparkSession) -> Column:
    """Weighed log likelihoods by language, then chance's, then the number of trigrams."""
    shared = spark.sparkContext.broadcast(model[1])

    @F.pandas_udf("array<double>")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for texts in batches:
            out = []
            for value in texts:
                found = _trigrams(value) if value else np.empty(0, dtype=np.int64)
                sums = np.bincount(found, minlength=BUCKETS) @ table if len(found) > BUCKETS else table[found].sum(axis=0, dtype=np.float64)
                weight = TEXT_WEIGHT * min(1.0, MOST_TRIGRAMS / max(1, len(found)))
                out.append(np.append(sums * weight, len(found)))
            yield pd.Series(out)

    return evidence(text)


def _host(address: Column) -> Column:
    """The host of a URL, or the whole value where it is no URL."""
    host = F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.lower(F.when(host == "", address).otherwise(host))


def _suffix(host: Column) -> Column:
    return F.when(F.instr(host, ".") > 0, F.substring_index(host, ".", -1)).otherwise("")


def markup_language(html: Column) -> Column:
    """The language that a page's ``html`` element declares, without its region."""
    found = F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([A-Za-z]{2,3})", 1)
    return F.when(found != "", F.lower(found))


def identify(rows: DataFrame, text: Column, declared: Column, address: Column) -> DataFrame:
    """Add one struct column ``identified`` to ``rows``: ``language``, ``probability``, ``accepted``."""
    spark = rows.sparkSession
    langs, _ = model = fit_trigrams(rows, text, declared)
    nothing = F.struct(F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    if not langs:
        return rows.withColumn("identified", nothing)
    n = len(langs)
    host = _host(address)
    read = rows.select(
        F.struct("*").alias("row"),
        F.lower(declared).alias("declared"),
        host.alias("host"),
        _suffix(host).alias("suffix"),
        text_evidence(text, model, spark).alias("text"),
    )
    by_text = [F.col("text")[i] for i in range(n)]
    best = F.array_max(F.slice("text", 1, n))
    votes = [F.count_if((F.col("text")[n + 1] > 0) & (x == best)).cast("double").alias(f"n{i}") for i, x in enumerate(by_text)]
    hosts = keep(read.select("host", "suffix", "text").groupBy("host", "suffix").agg(*votes))

    def counts(prefix: str) -> Column:
        return F.array(*[F.col(f"{prefix}{i}") for i in range(n)])

    def smoothed(own: Column, parent: Column) -> Column:
        """Shares of a level's counts, drawn towards those of the level above."""
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, parent, lambda x, p: (x + p * PARENT_WEIGHT) / (total + PARENT_WEIGHT))

    everywhere = hosts.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]).first()
    held = sum(x or 0 for x in everywhere) + n
    top = F.array(*[F.lit(((x or 0) + 1) / held) for x in everywhere])
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(n)])
    suffixes = suffixes.select(F.col("suffix").alias("_suffix"), smoothed(counts("s"), top).alias("above"))
    priors = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        F.col("host").alias("_host"), smoothed(counts("n"), F.col("above")).alias("prior")
    )
    known = F.col("declared").isin(*langs)
    scores = [
        x
        + F.log(F.col("prior")[i])
        + F.when(known, F.log(F.when(F.col("declared") == lang, TRUST_DECLARED).otherwise((1 - TRUST_DECLARED) / max(1, n - 1) + 1e-9))).otherwise(0.0)
        for i, (lang, x) in enumerate(zip(langs, by_text))
    ]
    joined = read.join(priors, F.col("host").eqNullSafe(F.col("_host"))).select(
        "row", (F.col("text")[n + 1] > 0).alias("letters"), (best - F.col("text")[n]).alias("gain"), F.array(*scores).alias("scores")
    )
    most = F.array_max("scores")
    place = F.array_position("scores", most).cast("int")
    share = 1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - most))
    accepted = F.col("letters") & (F.col("gain") > 0)
    names = F.array(*[F.lit(lang) for lang in langs])
    return joined.select(
        "row.*",
        F.struct(
            F.when(F.col("letters"), F.element_at(names, place)).alias("language"),
            F.when(F.col("letters"), share).otherwise(0.0).alias("probability"),
            accepted.alias("accepted"),
        ).alias("identified"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each row of ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    found = identify(docs, F.col("text"), F.col("lang"), F.col("source"))
    return found.select("doc_id", F.col("lang").alias("declared"), "source", "identified.*")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each row of ``pages``, from its markup, text and address."""
    body = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"(?s)<[^>]*>", " ")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", markup_language(F.col("html")).alias("markup"), body.alias("text"))
    found = identify(pages, F.col("text"), F.col("markup"), F.col("url"))
    return found.select("page_id", F.col("markup").alias("declared"), "url", "identified.*")


def identified_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text reads like no language."""
    rows = docs.select(F.struct("*").alias("doc"))
    found = identify(rows, F.col("doc.text"), F.col("doc.lang"), F.col("doc.source"))
    return found.where("identified.accepted").select("doc.*")
