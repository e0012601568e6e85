"""Document fingerprints by I-Match with several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a band:
words that many documents use say little about one of them, and very rare ones
are often misspelt. A document's lexicon terms are sorted and hashed, once for
each of several random parts of the lexicon, so that an edit changes only the
hashes of the parts that it touches. The parts are chosen fine enough for a
document's length that one or two of its terms fall into each; of a long text's
many parts the first ``LEXICONS`` tell how alike two texts are. One more hash
covers all its lexicon terms, so texts with different ones never share a
fingerprint.

The least document frequency is a share of all documents, so the lexicon's size
is bounded by the mean number of terms in a document divided by that share. It
travels as a bit table by hash. A term outside the lexicon that shares a bit
with one inside is taken for it in every document alike.

Defined results: a null text is read as empty; equal texts have equal
fingerprints; a text without lexicon terms is hashed by all its terms, and
texts without any share one fingerprint; where an id is repeated, the text that
sorts first stands for it as somebody's next document.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.ranking import with_position
from lotwise.llm.common import ALNUM_WORD, ascii_lower, keep, let, read_table, words

COMMON_SHARE = 0.05
RARE_SHARE = 0.001
LEXICONS = 16
BITS_PER_TERM = 16
MOST_BITS = 1 << 22


def terms(text: Column) -> Column:
    """The hashes of a text's distinct words."""
    return F.array_distinct(F.transform(words(ascii_lower(text), ALNUM_WORD), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, common_share: float = COMMON_SHARE, rare_share: float = RARE_SHARE) -> list[int]:
    """A table of 64-bit words with a bit for each term of the band."""
    counts = keep(docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs")).where(
        F.col("docs") >= F.lit(rare_share) * F.lit(docs.count())
    ))
    band = counts.where(F.col("docs") <= F.lit(common_share) * F.lit(docs.count()))
    bits = 1 << 12
    while bits < min(MOST_BITS, BITS_PER_TERM * band.count()):
        bits *= 2
    slot = F.pmod("term", F.lit(bits))
    rows = band.groupBy(F.floor(slot / 64).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(term, {bits}L), 64) as int))")).alias("word")
    )
    table = [0] * (bits // 64)
    for at, word in rows.collect():
        table[at] = word
    return table


def _subset_hashes(found: Column, level: Column) -> Column:
    """A hash for each of the first random parts of the lexicon, of 2 ^ ``level``; 0 for a part without terms.

    ``let`` keeps what all parts share from being worked out again for each of them.
    """

    def part(term: Column, last: Column) -> Column:
        return F.shiftrightunsigned(term, 24).bitwiseAND(last)

    def hashed(terms_of_part: Column) -> Column:
        return F.when(F.size(terms_of_part) > 0, F.xxhash64(terms_of_part)).otherwise(F.lit(0).cast("bigint"))

    def each(own: Column, last: Column) -> Column:
        numbers = F.sequence(F.lit(0).cast("bigint"), F.least(last, F.lit(LEXICONS - 1).cast("bigint")))
        return F.transform(numbers, lambda r: let(F.filter(own, lambda t: part(t, last) == r), hashed))

    return let(
        (F.pow(F.lit(2), level) - 1).cast("long"),
        lambda last: let(F.filter(found, lambda t: part(t, last) < LEXICONS), lambda own: each(own, last)),
    )


def with_fingerprint(df: DataFrame, text: str, table: list[int], name: str) -> DataFrame:
    """Replace column ``text`` by ``name``: ``(level, whole, fine, coarse)``."""
    bits = F.from_json(F.lit(json.dumps(table)), "array<bigint>")
    size = len(table) * 64  # a power of two
    others = [c for c in df.columns if c != text]

    def listed(t: Column) -> Column:
        slot = t.bitwiseAND(F.lit(size - 1))
        return F.getbit(F.element_at(bits, F.shiftright(slot, 6).cast("int") + 1), slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    cut = df.select(*others, terms(F.col(text)).alias("_all"))
    cut = cut.select(*others, "_all", F.filter("_all", listed).alias("_in"))
    cut = cut.select(*others, F.array_sort(F.when(F.size("_in") > 0, F.col("_in")).otherwise(F.col("_all"))).alias("_in"))
    level = F.floor(F.log2(F.greatest(F.size("_in"), F.lit(1)))).cast("int")
    cut = cut.select(*others, "_in", level.alias("_level"))
    return cut.select(
        *others,
        F.struct(
            F.col("_level").alias("level"),
            F.xxhash64("_in").alias("whole"),
            _subset_hashes(F.col("_in"), F.col("_level")).alias("fine"),
            _subset_hashes(F.col("_in"), F.greatest(F.col("_level") - 1, F.lit(0))).alias("coarse"),
        ).alias(name),
    )


def likeness(a: Column, b: Column) -> Column:
    """Of the lexicon parts in which either document has terms, the share on which both agree, 0 to 1."""

    def agree(x: Column, y: Column) -> Column:
        used = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p != 0) | (q != 0)), lambda u: u))
        same = F.size(F.filter(F.zip_with(x, y, lambda p, q: (p != 0) & (p == q)), lambda u: u))
        return F.when(used > 0, same / used).otherwise(0.0)

    return (
        F.when(a == b, 1.0)
        .when(a["level"] == b["level"], agree(a["fine"], b["fine"]))
        .when(a["level"] == b["level"] + 1, agree(a["coarse"], b["fine"]))
        .when(a["level"] + 1 == b["level"], agree(a["fine"], b["coarse"]))
        .otherwise(0.0)
    )


def as_text(f: Column) -> Column:
    """The fingerprint as text: level, then the hashes in hexadecimal, that of all terms first."""
    short = F.transform(F.concat(F.array(f["whole"]), f["fine"], f["coarse"]), lambda h: F.lower(F.hex(h)))
    return F.concat_ws("-", f["level"].cast("string"), F.array_join(short, "."))


def _next_ids(docs: DataFrame) -> DataFrame:
    """``(id, next_id)``: each id's successor in ascending order; the first follows the last."""
    placed = keep(with_position(docs.select(F.col("doc_id").alias("id")).distinct(), [F.col("id").asc()]))
    n = placed.count()
    after = placed.select(F.when(F.col("position") == 1, F.lit(n)).otherwise(F.col("position") - 1).alias("position"), F.col("id").alias("next_id"))
    return placed.join(after, "position").select("id", "next_id")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its last quarter replaced by the next document's start."""
    table = lexicon(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = keep(_next_ids(docs))
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    lengths = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).groupBy("doc_id").agg(F.max(quarter).alias("wanted"))
    asked = follows.join(lengths, F.col("id").eqNullSafe(F.col("doc_id"))).select("id", "next_id", "wanted")
    starts = (
        texts.join(asked, F.col("doc_id").eqNullSafe(F.col("next_id")))
        .select("id", F.expr("left(text, wanted)").alias("start"))
        .groupBy("id")
        .agg(F.min("start").alias("start"))
    )
    both = texts.join(starts, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id",
        "text",
        F.concat(
            F.substring("text", F.lit(1), F.char_length("text") - quarter), F.substring("start", F.lit(1), quarter)
        ).alias("edited"),
        F.char_length("text").cast("long").alias("n_chars"),
    )
    both = both.select("*", F.sha2("edited", 256).alias("edited_sha256"))
    marked = keep(with_fingerprint(with_fingerprint(both, "text", table, "own"), "edited", table, "changed"))
    firsts = marked.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("next_own"))
    firsts = firsts.join(follows.withColumnRenamed("next_id", "_n"), F.col("next_id").eqNullSafe(F.col("_n"))).select("id", "next_own")
    return marked.join(firsts, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` and how well they survive an edit."""
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
