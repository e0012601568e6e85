"""Score documents with a gated recurrent language model that Spark trains on the corpus.

A word's probability has two factors, and the network predicts both from all
that came before in the document: that of the word's class, and that of the word
within its class. The most frequent words and the end of a document are classes
of their own; the others are grouped by how they end, into about as many classes
as each has words to choose from, which costs least. The ``WORD_VECTORS`` most frequent words have vectors
of their own, as input and as output. In each class the rarer ones share one,
and are told apart by how often they were counted.

Counts, training and scoring are Spark jobs over whole texts. Training goes
through all training documents: each task trains on its own, and the weights
are averaged by the tokens behind them, in a few rounds over different parts.
Frequent words' counts, a bounded table, are sent to every task; other words
find theirs in a join.

Defined results: a null text is read as empty, and an empty text has one token,
its end; a word never seen in training has the probability that its class
keeps for unseen words; repeated rows each get their score; with no training
documents all tokens are equally unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import keep, portions, read_table
from lotwise.llm.recurrent import Trainer, initial, log_likelihood
from lotwise.llm.shingles import words_and_endings

SENT_WORDS = 1 << 18
WORD_VECTORS = 1 << 10
OWN_CLASSES = 24
ROUNDS = 2
ADDED = 0.1
PORTION_CHARS = 10_000_000
END_TOKEN, END_ENDING = np.uint64(1), 0


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and endings of all texts, one after the other, each followed by the end token; and their numbers."""
    found = [words_and_endings(text) for text in texts]
    end, ending = np.array([END_TOKEN], dtype=np.uint64), np.array([END_ENDING], dtype=np.int64)
    return (
        np.concatenate([x for w, _ in found for x in (w, end)]),
        np.concatenate([x for _, e in found for x in (e, ending)]),
        np.array([len(w) + 1 for w, _ in found], dtype=np.int64),
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over all of ``texts``, words as hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in portions((batch["text"] for batch in batches), PORTION_CHARS):
            words, endings, _ = _tokens(texts)
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "ending": endings[first], "n": n})

    return texts.select("text").mapInPandas(count, "word long, ending long, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


@dataclass
class Vocabulary:
    """What every task needs to know of the counts."""

    total: int
    distinct: int
    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    own: np.ndarray  # words with a vector of their own, sorted
    own_token: np.ndarray  # the network's token for each of them
    token_of_ending: np.ndarray  # and for other words
    class_of: np.ndarray  # by token
    rare_total: np.ndarray  # by token, log10 of what the counts of rarer words are divided by; NaN for words with a vector
    log_prior: np.ndarray  # by class
    log_share: np.ndarray  # by token, within its class

    @property
    def classes(self) -> int:
        return len(self.log_prior)

    def tokens(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        token = self.token_of_ending[endings]
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
            token = np.where(self.own[at] == words, self.own_token[at], token)
        return token


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect totals and the most frequent words, at most ``SENT_WORDS``."""
    step = F.floor(F.log2("n") * 16)
    by_step = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    held, least = 0, float("inf")
    for row in by_step:
        held += row["words"]
        if held > SENT_WORDS:
            break
        least = row["step"]
    top = counts.where(step >= F.lit(least)).toPandas()
    words = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    words, n, ends = words[order], top["n"].to_numpy(dtype=np.int64)[order], top["ending"].to_numpy(dtype=np.int64)[order]
    frequent = np.lexsort((words, -n))[:WORD_VECTORS]
    single, grouped = frequent[:OWN_CLASSES], frequent[OWN_CLASSES:]
    # Endings are two bytes, so this table is bounded.
    table = counts.groupBy("ending").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).toPandas()
    size, types = np.zeros(1 << 16), np.zeros(1 << 16)
    size[table["ending"].to_numpy(dtype=np.int64)] = table["n"]
    types[table["ending"].to_numpy(dtype=np.int64)] = table["words"]
    total, distinct = int(size.sum()), int(types.sum())
    np.subtract.at(size, ends[single], n[single])
    np.subtract.at(types, ends[single], 1)
    by_ending = 1 + int(len(frequent) ** 0.5)
    last = len(single) + by_ending
    class_of_ending = np.full(1 << 16, last, dtype=np.int64)
    class_of_ending[np.argsort(-size, kind="stable")[:by_ending]] = len(single) + np.arange(by_ending)
    np.subtract.at(size, ends[grouped], n[grouped])
    np.subtract.at(types, ends[grouped], 1)
    # The tokens: words with a vector, then what is left of each class by ending, put in the order of their classes.
    rare_size, rare_types = (np.bincount(class_of_ending, weights=x, minlength=last + 1)[len(single) :] for x in (size, types))
    kinds = np.concatenate([np.arange(len(single)), class_of_ending[ends[grouped]], np.arange(len(single), last + 1)])
    rare_mass = rare_size + ADDED * (rare_types + 1)
    mass = np.concatenate([n[frequent] + ADDED, rare_mass])
    order = np.argsort(kinds, kind="stable")
    token = np.empty(len(order), dtype=np.int64)
    token[order] = np.arange(len(order))
    class_of, mass = kinds[order], mass[order]
    class_mass = np.bincount(class_of, weights=mass)
    rare_total = np.full(len(order), np.nan)
    rare_total[token[len(frequent) :]] = np.log10(rare_mass)
    sort = np.argsort(words[frequent])
    return Vocabulary(
        total=total,
        distinct=distinct,
        words=words,
        counts=n,
        own=words[frequent][sort],
        own_token=token[: len(frequent)][sort],
        token_of_ending=token[len(frequent) :][class_of_ending - len(single)],
        class_of=class_of,
        rare_total=rare_total,
        log_prior=np.log(class_mass / class_mass.sum()),
        log_share=np.log(mass / class_mass[class_of]),
    )


def train(texts: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """The network's weights after every text has been used once."""
    weights = initial(known.classes, known.log_prior, known.log_share)
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(known)
    part = F.pmod(F.xxhash64("text"), F.lit(rounds))
    for turn in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            trainer = Trainer(start.value, shared.value.classes, shared.value.class_of)
            for texts in portions((batch["text"] for batch in batches), PORTION_CHARS):
                words, endings, lengths = _tokens(texts)
                trainer.learn(shared.value.tokens(words, endings), lengths)
            if trainer.seen:
                yield pd.DataFrame(
                    {"at": np.arange(len(trainer.weights)), "value": trainer.weights.astype(float) * trainer.seen, "seen": float(trainer.seen)}
                )

        learned = texts.where(part == turn).select("text").mapInPandas(learn, "at int, value double, seen double")
        mean = learned.groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
        if len(mean):
            weights = weights.copy()
            weights[mean["at"].to_numpy()] = mean["value"].to_numpy().astype(np.float32)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all of them."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = keep(word_counts(training))
    known = vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((known, train(training, known)))

    @F.pandas_udf("n_tokens long, n_known long, words double, network double, rare array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, weights = shared.value
        logs = np.log10(known.counts + ADDED)
        for texts in portions(batches, PORTION_CHARS):
            words, endings, lengths = _tokens(texts)
            tokens = known.tokens(words, endings)
            divided = known.rare_total[tokens]
            of = np.repeat(np.arange(len(lengths)), lengths)
            found = np.zeros(len(words), dtype=bool)
            value = np.zeros(len(words))
            if len(known.words):
                at = np.minimum(np.searchsorted(known.words, words), len(known.words) - 1)
                found = known.words[at] == words
                value[found] = logs[at[found]]
            rare = np.split(words[~found].view(np.int64), np.cumsum(np.bincount(of[~found], minlength=len(lengths)))[:-1])
            # Rare words get their share of what the network gives to all rare words of the class.
            shares = np.where(np.isnan(divided), 0.0, value - divided)
            by_network = log_likelihood(weights, known.classes, tokens, lengths, known.class_of) / np.log(10)
            yield pd.DataFrame(
                {
                    "n_tokens": lengths,
                    "n_known": np.bincount(of, weights=found, minlength=len(lengths)).astype(np.int64),
                    "words": np.bincount(of, weights=value, minlength=len(lengths)),
                    "network": by_network + np.bincount(of, weights=shares, minlength=len(lengths)),
                    "rare": rare,
                }
            )

    scored = keep(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", score("text").alias("s")))
    scored = scored.select("row", "doc_id", "held_out", "s.*")
    # The words that were not sent are rare, so none of them is a hot key.
    others = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("more"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    divisor = float(np.log10(known.total + ADDED * (known.distinct + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("words") + more - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("network") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of ``documents``; a tenth of them, by id, is held out of training."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(10)) == 0
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
