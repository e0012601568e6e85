"""Group documents whose word-shingle sets have a high Jaccard similarity.

The join is exact up to 64-bit hashes: two documents are in one group if and
only if a chain of links between similar texts leads from one to the other.

* Equal sets become one node, so exact copies cost nothing further.
* Shingles are ordered from rare to frequent. Sets as similar as asked share
  one of their first few shingles, and at the first that they share, only so
  many others can stand before it in both lists together. An index list is thus
  skipped wherever positions add up to more.
* In each list, all nodes are first compared with one centre. The nodes similar
  to it take over its answer: they are in its group, are never compared with
  each other, and a group of many thousand near copies stays linear. This goes on
  with new centres while it shortens the lists; only nodes of different groups are
  compared after that.
* The sets of centres that many nodes are compared with are sent to all tasks, up
  to a size in bytes, and the texts stay where they are.
* Before two sets are compared, a short summary of each rules out most pairs
  that only have a passage in common.

How frequent a shingle is comes from counters over all documents, one for each
slot of a hash table of fixed size. They decide the order and thus the speed,
never the result.

Defined results: null texts and texts without words have no shingles and are
linked with nothing; a text of fewer words than a shingle is one shingle;
repeated rows are copies of each other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.graph import connected_components
from lotwise.llm.common import keep, portions, read_table
from lotwise.llm.shingles import shingle_hashes

SLOTS = 1 << 18
# Counters travel this many to a row.
SLOTS_PER_ROW = 16
# Lists of nodes up to this size are sent to every task instead of moving the texts to them.
MOST_SENT_ROWS = 2_000_000
# Pairs for each index entry above which another round of centres is worth more than comparing all.
PAIRS_PER_ENTRY = 100
# Another round must leave fewer than this share of the pairs.
SHORTENED = 0.8
# A centre of more pairs than this has its set sent to all tasks, for so many centres and 8-byte shingles at most.
PAIRS_OF_SENT = 100
MOST_SENT_SETS = 1000
MOST_SENT_SHINGLES = 4_000_000


def slot_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for texts in portions(batch["text"] for batch in batches):
            found = [shingle_hashes(text, size) for text in texts]
            total += np.bincount((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        rows = pd.DataFrame(total.reshape(-1, SLOTS_PER_ROW), columns=names)
        rows.insert(0, "at", np.arange(len(rows)))
        yield rows[rows[names].any(axis=1)]

    names = [f"n{i}" for i in range(SLOTS_PER_ROW)]
    columns = ", ".join(f"{name} long" for name in names)
    out = np.zeros((SLOTS // SLOTS_PER_ROW, SLOTS_PER_ROW), dtype=np.int64)
    counted = texts.mapInPandas(count, f"at long, {columns}").groupBy("at").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
    out[counted["at"].to_numpy(dtype=np.int64)] = counted[names].to_numpy(dtype=np.int64)
    return out.ravel()


def _sketches(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n, node, parity, first)``: set size, a hash of the set, for
    each of about ``n`` groups of shingles whether the set holds an odd number, and its rarest shingles."""
    shared = texts.sparkSession.sparkContext.broadcast(slot_counts(texts.select("text"), size))

    @F.pandas_udf("n int, node long, parity array<long>, first array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = shared.value
        for texts in portions(batches):
            rows = []
            for text in texts:
                found = shingle_hashes(text, size)
                n = len(found)
                needed = n - -(-n * percent // 100) + 1 if n else 0
                order = np.lexsort((found, counts[(found % np.uint64(SLOTS)).astype(np.int64)]))[:needed]
                signed = found.view(np.int64)
                groups = 1 << min(max(n - 1, 63).bit_length(), 24)
                odd = np.bincount((found >> np.uint64(40)).astype(np.int64) % groups, minlength=groups) & 1
                rows.append((n, int(signed.sum()), np.packbits(odd.astype(np.uint8)).view(np.int64), signed[order]))
            yield pd.DataFrame(rows, columns=["n", "node", "parity", "first"])

    return texts.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*")


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The text of each node, given with the ``(_d, _t)``, id and text hash, of one of its documents."""
    found = texts.withColumn("text_hash", F.xxhash64("text"))
    return found.join(nodes, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("text_hash") == F.col("_t")))


def _sets(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(node, members)`` for ``nodes``."""

    @F.pandas_udf("array<long>")
    def members(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in portions(batches):
            yield pd.Series([shingle_hashes(text, size).view(np.int64) for text in texts])

    return _texts_of(texts, nodes).select("node", members("text").alias("members")).dropDuplicates(["node"])


def _linked(common: Column, a: Column, b: Column, percent: int) -> Column:
    return common * 100 >= (a + b - common) * percent


def _may_link(a: Column, i: Column, b: Column, j: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can be similar if ``i`` and ``j`` of their shingles are not shared."""
    return _linked(F.least(a - i, b - j), a, b, percent)


def _may_pair(percent: int) -> Column:
    """False where too much stands before an entry in its own set and in every other one of the list."""
    left = F.col("n") - F.col("at")
    return _linked(left, F.col("n") + F.col("_front"), left, percent)


def _folded(parity: Column, length: Column) -> Column:
    """``parity`` as it would be with fewer groups; both lengths are powers of two."""

    def together(first: Column) -> Column:
        same = F.sequence(first, F.size(parity), length)
        return F.aggregate(same, F.lit(0).cast("bigint"), lambda odd, i: odd.bitwiseXOR(F.element_at(parity, i)))

    return F.when(F.size(parity) == length, parity).otherwise(F.transform(F.sequence(F.lit(1), length), together))


def _near_parity(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that differ in more parities than similar sets differ in shingles."""
    left = nodes.select(F.col("node").alias("a"), F.col("parity").alias("_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("parity").alias("_b"))
    length = F.least(F.size("_a"), F.size("_b"))
    both = F.zip_with(_folded(F.col("_a"), length), _folded(F.col("_b"), length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(both, F.lit(0), lambda s, x: s + x)
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
        .drop("_a", "_b")
    )


def _asked(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` nodes with where to find them, sent to all tasks if they are few."""
    asked = keep(nodes.join(wanted, "node"))
    return F.broadcast(asked) if asked.count() <= MOST_SENT_ROWS else asked


def _sent_sets(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int) -> dict[int, np.ndarray]:
    """The sets of the ``b`` that most pairs have in common."""
    busiest = pairs.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.max("n_b").alias("shingles")).where(F.col("n") > PAIRS_OF_SENT)
    chosen, held = [], 0
    for row in busiest.orderBy(F.desc("n"), "b").limit(MOST_SENT_SETS).collect():
        held += row["shingles"]
        if held > MOST_SENT_SHINGLES:
            break
        chosen.append((row["b"],))
    if not chosen:
        return {}
    asked = _asked(nodes, F.broadcast(pairs.sparkSession.createDataFrame(chosen, "node long")))
    return {row["node"]: np.array(row["members"], dtype=np.int64).view(np.uint64) for row in _sets(texts, asked, size).collect()}


def _compare_with(sent: dict[int, np.ndarray], pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``_compare`` for pairs whose ``b`` is in ``sent``."""
    shared = pairs.sparkSession.sparkContext.broadcast(sent)

    @F.pandas_udf("array<int>")
    def common(texts: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for text, centres in zip(texts, others):
            own = shingle_hashes(text, size)
            found.append([int(np.isin(own, shared.value[b], assume_unique=True).sum()) for b in centres])
        return pd.Series(found)

    # A node has at most one pair with each of the sets that were sent.
    wanted = pairs.groupBy(F.col("a").alias("node")).agg(
        F.first("n_a").alias("n_a"), F.collect_list("b").alias("b"), F.collect_list("n_b").alias("n_b")
    )
    found = _texts_of(texts, _asked(nodes, wanted)).dropDuplicates(["node"])
    counted = found.select("node", "n_a", F.explode(F.arrays_zip("b", "n_b", common("text", "b").alias("common"))).alias("x"))
    return counted.select(F.col("node").alias("a"), "x.b", "n_a", "x.n_b", "x.common")


def _compare(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """``(a, b, n_a, n_b, common)`` with the number of shared shingles for each of ``pairs``.

    Only the sets of these pairs are worked out. They are bulky, so they are
    made from the texts where they are needed rather than kept.
    """

    def side(name: str) -> DataFrame:
        asked = _asked(nodes, rest.select(F.col(name).alias("node")).distinct())
        return _sets(texts, asked, size).select(F.col("node").alias(name), F.col("members").alias(f"_{name}"))

    sent, rest = _sent_sets(pairs, texts, nodes, size), pairs
    if sent:
        busy = F.broadcast(pairs.sparkSession.createDataFrame([(b,) for b in sent], "b long"))
        rest = pairs.join(busy, "b", "left_anti")
    joined = rest.join(side("a"), "a").join(side("b"), "b")
    counted = joined.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("_a", "_b")).alias("common"))
    return counted.unionByName(_compare_with(sent, pairs.join(busy, "b"), texts, nodes, size)) if sent else counted


def similar_nodes(sketches: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, label)`` for the nodes that are linked with another."""
    one = sketches.where("n > 0").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "parity")).alias("one"))
    one = keep(one.select("node", F.col("one.doc_id").alias("_d"), F.col("one.text_hash").alias("_t"), "one.parity"))
    chosen = (F.col("doc_id").eqNullSafe(F.col("_d"))) & (F.col("text_hash") == F.col("_t"))
    entries = sketches.join(one.select(F.col("node").alias("_node"), "_d", "_t"), chosen & (F.col("node") == F.col("_node"))).select(
        "node", "n", F.posexplode("first").alias("at", "shingle")
    )
    # Holds for every entry. With it both uses of the entries need the same columns, so Spark moves the sketches once, not twice.
    entries = entries.where(_linked(F.col("n") - F.col("at"), F.col("n"), F.col("n") - F.col("at"), percent))
    shared = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"), F.min("at").alias("_front")).where("_n > 1")
    index = keep(entries.join(shared, "shingle").where(_may_pair(percent)).drop("_n", "_front"))
    labels, links, turn, pairs_before = None, None, 0, float("inf")
    while True:
        # Lists whose nodes are all in one group are done.
        now = index.withColumn("label", F.col("node")) if labels is None else index.join(
            labels.withColumnRenamed("label", "_label"), "node", "left"
        ).withColumn("label", F.coalesce("_label", "node")).drop("_label")
        first = F.col("at").cast("long") if turn == 0 else F.xxhash64("node", F.lit(turn))
        lists = now.groupBy("shingle").agg(
            F.min(F.struct(first.alias("first"), "node", "n", "at", "label")).alias("centre"),
            F.min("label").alias("_low"),
            F.max("label").alias("_high"),
            F.min("at").alias("_front"),
        ).where("_low < _high")
        index_now = keep(now.join(lists.select("shingle", "centre", "_front"), "shingle").where(_may_pair(percent)).drop("_front"))
        sizes = index_now.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"))
        entries_now, pairs_now = sizes.agg(F.sum("_n"), F.sum(F.col("_n") * (F.col("_n") - 1)) / 2).first()
        if not entries_now:
            return labels if labels is not None else sketches.select("node", F.col("node").alias("label")).limit(0)
        c = F.col("centre")
        if turn == 0 or PAIRS_PER_ENTRY * entries_now < pairs_now < SHORTENED * pairs_before:
            pairs = index_now.where(
                (F.col("label") != c["label"]) & _may_link(F.col("n"), F.col("at"), c["n"], c["at"], percent)
            ).select(F.col("node").alias("a"), c["node"].alias("b"), F.col("n").alias("n_a"), c["n"].alias("n_b")).distinct()
            last = False
        else:
            other = index_now.select(
                "shingle", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("at").alias("at_b"), F.col("label").alias("label_b")
            )
            pairs = (
                index_now.select("shingle", F.col("node").alias("a"), F.col("n").alias("n_a"), "at", "label")
                .join(other, "shingle")
                .where((F.col("a") < F.col("b")) & (F.col("label") != F.col("label_b")))
                .where(_may_link(F.col("n_a"), F.col("at"), F.col("n_b"), F.col("at_b"), percent))
                .select("a", "b", "n_a", "n_b")
                .distinct()
            )
            last = True
        pairs = keep(_near_parity(pairs, one, percent))
        seen = keep(_compare(pairs, texts, one.drop("parity"), size).select("a", "b", _linked(F.col("common"), F.col("n_a"), F.col("n_b"), percent).alias("linked")))
        new = seen.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        links = new if links is None else links.unionByName(new)
        labels = keep(connected_components(links))
        if last:
            return labels
        turn, pairs_before = turn + 1, pairs_now


def similar_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, component_id, label)`` for each row of ``docs``.

    Two documents are linked if they share at least ``percent`` % of their
    distinct runs of ``size`` words. ``label`` tells groups apart whatever the
    ids are; it is null for texts without shingles.
    """
    texts = docs.select("doc_id", "text")
    sketches = keep(_sketches(texts, size, percent))
    labels = similar_nodes(sketches, texts, size, percent)
    lowest = sketches.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("lowest"))
    group = lowest.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"), "lowest")
    smallest = group.groupBy("label").agg(F.min("lowest").alias("component_id"))
    found = group.join(smallest, "label").select(F.col("node").alias("_node"), "component_id", "label")
    return sketches.join(found, (F.col("node") == F.col("_node")) & (F.col("n") > 0), "left").select(
        "doc_id", "text_hash", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "label"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal texts that each row of ``documents`` belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"), size=3, percent=90).drop("text_hash", "label")


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, for each group of similar ones.

    Ids may be missing or reused. Texts without shingles are in no group: of
    these only repeats of the same id and text go.
    """
    copies = similar_documents(docs, size, percent).groupBy("label", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("_rows"))
    alone = F.when(F.col("label").isNull(), F.struct("doc_id", "text_hash"))
    # Without an id and without words, nothing says that two rows are the same document.
    rows_of_one = F.when(F.col("label").isNull() & F.col("doc_id").isNull(), 1).otherwise(F.col("_rows"))
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("_d"), F.col("text_hash").alias("_t"), rows_of_one.alias("_rows"))
    kept = keep(copies.groupBy("label", alone.alias("_alone")).agg(F.min(first).alias("one")).select("one._d", "one._t", "one._rows"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("_text"))
    found = rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("_d")) & (F.col("_text") == F.col("_t")))
    once = found.where("_rows = 1").select("doc.*")
    if kept.where("_rows > 1").isEmpty():
        return once
    return once.unionByName(found.where("_rows > 1").dropDuplicates(["_d", "_t"]).select("doc.*"))
