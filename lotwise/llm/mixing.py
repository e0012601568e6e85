"""Mix sources to target weights by dependent rounding.

Each source gets a share of the mix by its weight, but never more than
``max_repeats`` times its own words. A document is then due ``target / source
size`` copies. The whole part is taken as it is. The fractional parts are
rounded together by the pivotal method: two documents meet, words move at
random from one to the other until one of them is wholly in or out, and the
other goes on. Every move keeps the sum of words, so a source's total stays at
its target while each document keeps its expected number of copies.

The meetings form a reduction tree. A task folds at most a few hundred
documents of one source and similar length and passes on the one that is left,
so a source with a third of all rows is spread over many tasks. The leftovers,
one for each power of two in length, are settled from the longest to the
shortest, each one making good the words that the last rounding added or lost.

Defined results: a null text has no words; a null source is a source of its
own, last in order; rows equal in id, source and size share one decision;
documents without words, and sources without any, take no words but still get
copies; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.ranking import with_position
from lotwise.llm.common import SPACED_WORD, keep, let, read_table, unit_interval, words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
FAN_IN = 128


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn. Words
    above a source's limit go to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_position(totals, [F.col("source").asc_nulls_last()])
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int") + 1
    ranked = keep(
        ranked.select(
            "source",
            "source_size",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
            (F.col("source_size") * max_repeats).alias("most"),
        )
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight. It only rises, so a source at its limit stays there.
    level, full = 0.0, -1
    while True:
        at_limit = F.col("most") <= F.col("weight") * level
        spent, open_weight, n = ranked.agg(
            F.sum(F.when(at_limit, F.col("most"))), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)
        ).first()
        if n == full or not open_weight:
            break
        full, level = n, max(level, (total * share - (spent or 0)) / open_weight)
    return ranked.select(
        "source", "source_size", F.least(F.col("most"), F.col("weight") * level).cast("double").alias("target")
    )


def _meet(a: Column, b: Column, seed: int) -> Column:
    """Move words between two documents until one is in or out: ``(settled, left)``."""
    more_a = F.least(a.words * (1 - a.part), b.words * b.part)
    less_a = F.least(a.words * a.part, b.words * (1 - b.part))

    def moved(x: Column) -> Column:
        by = F.when(x.draw * (x.more + x.less) < x.less, x.more).otherwise(-x.less)
        return F.struct((a.part + by / a.words).alias("a"), (b.part - by / b.words).alias("b"))

    def sort_out(part: Column) -> Column:
        new_a, new_b = a.withField("part", part.a), b.withField("part", part.b)
        a_settled = F.least(part.a, 1 - part.a) <= F.least(part.b, 1 - part.b)
        return F.when(
            a_settled, F.struct(new_a.withField("part", F.round(part.a)).alias("settled"), new_b.alias("left"))
        ).otherwise(F.struct(new_b.withField("part", F.round(part.b)).alias("settled"), new_a.alias("left")))

    draw = unit_interval(a.id, b.id, a.draw, b.draw, F.lit(seed))
    return let(let(F.struct(more_a.alias("more"), less_a.alias("less"), draw.alias("draw")), moved), sort_out)


def _settle_leftovers(items: Column, item_type: str) -> Column:
    """Round the longest document first and carry the words gained or lost on to the next."""
    start = F.struct(F.lit(0.0).alias("owed"), F.expr(f"cast(array() as array<{item_type}>)").alias("done"))

    def step(acc: Column, x: Column) -> Column:
        due = x.words * x.part + acc.owed
        taken = F.when((x.part > 1e-9) & (due >= x.words / 2), 1.0).otherwise(F.when(x.part >= 1 - 1e-9, 1.0).otherwise(0.0))
        return let(
            taken,
            lambda t: F.struct(
                (due - x.words * t).alias("owed"), F.concat(acc.done, F.array(x.withField("part", t))).alias("done")
            ),
        )

    return F.aggregate(items, start, step).done


def rounded_copies(units: DataFrame, seed: int = 7, fan_in: int = FAN_IN) -> DataFrame:
    """``(id, source, size, rows, copies)`` from ``(id, source, size, rows, due)``.

    ``due`` is the expected number of copies, ``rows`` how many equal rows share the decision.
    """
    fields = ["id", "source", "size", "rows", "whole", "part", "words", "draw"]
    kind = F.floor(F.log2("words")).cast("int")
    flat = units.select(
        "id",
        "source",
        "size",
        "rows",
        F.floor("due").cast("long").alias("whole"),
        (F.col("due") - F.floor("due")).cast("double").alias("part"),
        F.greatest(F.col("size") * F.col("rows"), F.lit(1)).cast("double").alias("words"),
        F.xxhash64("id", "size", F.lit(seed)).alias("draw"),
    ).withColumn("kind", kind)
    counts = flat.groupBy("source", "kind").agg(F.ceil(F.count(F.lit(1)) / fan_in).alias("chunks"))
    c = counts.select(F.col("source").alias("_s"), F.col("kind").alias("_k"), "chunks")
    level = flat.join(c, F.col("source").eqNullSafe(F.col("_s")) & (F.col("kind") == F.col("_k"))).select(
        "source", "kind", F.pmod("draw", "chunks").alias("chunk"), F.struct(*fields).alias("item")
    )
    item_type = dict(level.dtypes)["item"]
    most = counts.agg(F.max("chunks")).first()[0] or 1
    done = []
    while True:
        items = F.array_sort(F.collect_list("item"), lambda x, y: F.when(x.draw < y.draw, -1).when(x.draw > y.draw, 1).otherwise(0))
        start = F.struct(
            F.element_at("items", 1).alias("left"), F.expr(f"cast(array() as array<{item_type}>)").alias("done")
        )
        folded = keep(
            level.groupBy("source", "kind", "chunk")
            .agg(items.alias("items"))
            .select(
                "source",
                "kind",
                "chunk",
                F.aggregate(
                    F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
                    start,
                    lambda acc, x: let(
                        _meet(acc.left, x, seed),
                        lambda m: F.struct(m.left.alias("left"), F.concat(acc.done, F.array(m.settled)).alias("done")),
                    ),
                ).alias("fold"),
            )
        )
        done.append(folded.select(F.inline("fold.done")))
        level = folded.select(
            "source", "kind", F.floor(F.col("chunk") / fan_in).alias("chunk"), F.col("fold.left").alias("item")
        )
        if most <= 1:
            break
        most = -(-most // fan_in)
    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("kind", "item"))))
    last = level.groupBy("source").agg(F.transform(longest_first, lambda x: x.item).alias("items"))
    out = last.select(F.inline(_settle_leftovers(F.col("items"), item_type)))
    for part in done:
        out = out.unionByName(part)
    return out.select("id", "source", "size", "rows", (F.col("whole") + F.col("part").cast("long")).alias("copies"))


def mixture(sized: DataFrame, **how) -> DataFrame:
    """``(id, source, size, rows, copies, source_size, target)`` for rows of ``(id, source, size)``."""
    units = keep(sized.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")))
    targets = keep(source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), **how))
    t = targets.select(F.col("source").alias("_s"), "source_size", "target")
    same = F.col("source").eqNullSafe(F.col("_s"))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    copies = rounded_copies(units.join(t, same).select("id", "source", "size", "rows", due.alias("due")))
    return copies.join(t, same).drop("_s")


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    size = F.size(words(F.col("text"), SPACED_WORD)).cast("long")
    m = mixture(docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")))
    return m.select(
        F.col("id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_row"),
    ).drop("_row")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns they came with."""
    size = F.size(words(F.col("text"), SPACED_WORD)).cast("long")
    m = mixture(docs.select(F.col("doc_id").alias("id"), "source", size.alias("size")))
    m = m.where("copies > 0").select("id", F.col("source").alias("from"), F.col("size").alias("long"), "copies")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"))
    joined = rows.join(
        m,
        F.col("doc.doc_id").eqNullSafe(F.col("id"))
        & F.col("doc.source").eqNullSafe(F.col("from"))
        & (F.col("size") == F.col("long")),
    )
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
