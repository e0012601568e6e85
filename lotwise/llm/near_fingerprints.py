"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

A fingerprint has 64 bits. A bit is 1 if it is set in over half the hashes of
the document's word runs, so similar texts differ in few bits. Documents whose
fingerprints differ in at most ``distance`` bits are linked.

* Equal fingerprints are one entry of the index, however many documents share it.
* The bits are cut into ``distance + 1`` blocks. Fingerprints near each other
  agree on a whole block, so the index is built once for each block, turned to
  the front.
* Entries are sorted by the Gray rank of their bits, which puts those that
  differ little next to each other. Runs of ``LEAF`` entries are leaves; a leaf
  knows which bits all its entries share. Upper nodes factor out the bits that
  their leaves share, on as many levels as the fullest block needs.
* Pairs of nodes are followed downwards while their shared bits differ in at
  most ``distance`` places. Otherwise both groups are ruled out at once.

A fingerprint has at most 2,080 others within two bits, so links stay in
proportion to the number of different fingerprints.

Defined results: null texts and texts without words have fingerprint zero and
are linked like any other; a text of fewer words than a run is one run; repeated
rows are copies of each other; a document without an id is its component's
representative only if no other has one; an empty table gives no rows. Long texts
are hashed in portions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.graph import connected_components
from lotwise.llm.common import keep, read_table
from lotwise.session import shuffle_partitions

BITS = 64
SEED = 42
LEAF = 64
# Nodes are compared pair by pair up to so many in a block; beyond that another level goes on top.
FAN = 64
PORTION = 1 << 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_TO_SPACE = bytes.maketrans(_SPACES, b" " * len(_SPACES))


def fingerprint(text: str | None, size: int) -> int:
    """The SimHash of a text's runs of ``size`` words, repeats included."""
    words = [w for w in (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).translate(_TO_SPACE).split(b" ") if w]
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    size = min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    first, last = np.concatenate(([0], ends[:-size])).tolist(), (ends[size - 1 :] - 1).tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(first), PORTION):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first[at : at + PORTION], last[at : at + PORTION])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(first)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, bits)`` for each row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, size) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("bits"))


def _turned(bits: Column, by: int) -> Column:
    """``bits`` with the first ``by`` moved to the end."""
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, BITS - by)) if by % BITS else bits


def _gray_rank(bits: Column) -> Column:
    """Where ``bits`` stand in Gray order, as a signed number."""
    for by in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, by))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def _leaves(entries: DataFrame, distance: int) -> DataFrame:
    """``(turn, block, leaf, every, any, members)``: entries in Gray order, and the bits that all or any of a leaf's have."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    turns = [
        F.struct(F.lit(i).alias("turn"), F.shiftrightunsigned(_turned(F.col("bits"), start), BITS - (end - start)).alias("block"), _turned(F.col("bits"), start).alias("bits"))
        for i, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ]
    turned = entries.select(F.explode(F.array(*turns)).alias("t")).select("t.*").withColumn("rank", _gray_rank(F.col("bits")))
    ordered = turned.repartitionByRange(shuffle_partitions(entries.sparkSession), "turn", "rank").sortWithinPartitions("turn", "rank")
    placed = keep(ordered.select("turn", "block", "bits", F.expr(f"monotonically_increasing_id() div {LEAF}").alias("leaf")))
    return keep(
        placed.groupBy("turn", "block", "leaf").agg(
            F.bit_and("bits").alias("every"), F.bit_or("bits").alias("any"), F.collect_list("bits").alias("members")
        )
    )


def _apart(every_a: Column, any_a: Column, every_b: Column, any_b: Column) -> Column:
    """In how many bits each entry of one node differs from each of another, at least."""
    return F.bit_count(every_a.bitwiseAND(F.bitwise_not(any_b)).bitwiseOR(every_b.bitwiseAND(F.bitwise_not(any_a))))


def _side(nodes: DataFrame, name: str, *more: str) -> DataFrame:
    return nodes.select("turn", "block", *[F.col(c).alias(f"{c}_{name}") for c in ("leaf", "every", "any", *more)])


def near_pairs(entries: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)`` for all pairs of the distinct ``bits`` that differ in 1 to ``distance`` places."""
    leaves = _leaves(entries, distance)

    def level(up: int) -> DataFrame:
        """Nodes of ``FAN ** up`` leaves each."""
        node = F.floor(F.col("leaf") / FAN**up).cast("long")
        return leaves.groupBy("turn", "block", node.alias("leaf")).agg(F.bit_and("every").alias("every"), F.bit_or("any").alias("any"))

    def fullest(nodes: DataFrame) -> int:
        return nodes.groupBy("turn", "block").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0

    near = _apart(F.col("every_a"), F.col("any_a"), F.col("every_b"), F.col("any_b")) <= distance
    top, nodes = 0, leaves
    # Leaf numbers start anew in each partition, so the top level has at least one node for each partition of a block.
    while fullest(nodes) > FAN and FAN ** (top + 1) * LEAF <= 1 << 33:
        top += 1
        nodes = level(top)
    members = ["members"] if top == 0 else []
    pairs = _side(nodes, "a", *members).join(_side(nodes, "b", *members), ["turn", "block"]).where((F.col("leaf_a") <= F.col("leaf_b")) & near)
    for up in range(top - 1, -1, -1):
        nodes, members = (level(up), []) if up else (leaves, ["members"])
        above = keep(pairs.select("turn", "block", F.col("leaf_a").alias("up_a"), F.col("leaf_b").alias("up_b")))
        for name in ("a", "b"):
            below = _side(nodes, name, *members).withColumn(f"up_{name}", F.floor(F.col(f"leaf_{name}") / FAN).cast("long"))
            above = above.join(below, ["turn", "block", f"up_{name}"])
        pairs = above.where((F.col("leaf_a") <= F.col("leaf_b")) & near)
    a, b = F.col("a"), F.col("b")
    one = pairs.select("turn", "leaf_a", "leaf_b", "every_b", "any_b", "members_b", F.explode("members_a").alias("a"))
    one = one.where(_apart(a, a, F.col("every_b"), F.col("any_b")) <= distance)
    both = one.select("turn", "leaf_a", "leaf_b", "a", F.explode("members_b").alias("b"))
    found = both.where((F.bit_count(a.bitwiseXOR(b)) <= distance) & ((F.col("leaf_a") < F.col("leaf_b")) | (a < b)))
    back = F.lit(0).cast("long"), F.lit(0).cast("long")
    for turn in range(distance + 1):
        by = BITS - BITS * turn // (distance + 1)
        back = tuple(F.when(F.col("turn") == turn, _turned(x, by)).otherwise(other) for x, other in zip((a, b), back))
    return found.select(F.least(*back).alias("src"), F.greatest(*back).alias("dst")).distinct()


def near_documents(docs: DataFrame, size: int = 5, distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``; a component is named by its smallest ``doc_id``."""
    marked = keep(with_fingerprints(docs, size))
    entries = keep(marked.groupBy("bits").agg(F.min("doc_id").alias("lowest")))
    labels = connected_components(near_pairs(entries, distance)).withColumnRenamed("node", "bits")
    named = entries.join(labels, "bits", "left").select("bits", F.coalesce("label", "bits").alias("label"), "lowest")
    smallest = named.groupBy("label").agg(F.min("lowest").alias("component_id"))
    found = named.join(smallest, "label").select("bits", "component_id")
    return marked.join(found, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each of ``documents`` and the group of near ones it belongs to."""
    return near_documents(read_table(spark, data_dir, "documents"), size=3)
