"""Turn documents into fill-in-the-middle examples, cut at line ends.

A text is cut into prefix, middle and suffix, and these are put in another order
with a marker before each, so that a model learns to write a middle from both
sides. Where the cuts fall depends on a hash of the document's id alone.

Finding the n-th line of each text means counting lines, characters and markers.
Web text repeats itself, so this is done by chunk: a rolling hash over the last
few bytes decides where chunks end, which puts the ends at the same places in
every text that shares a passage. What a chunk holds is counted once and kept in a
table by the chunk's content. A text's counts are sums over its chunks, plus the
markers that cross a chunk's end; only the chunk with the wanted line is searched.

Defined results: a null text is read as empty; an empty text, one that holds a
marker already and those beyond the asked share stay as they are (``plain``); a
document without an id is cut as if its id were empty; repeated rows are cut alike;
an empty table gives no rows. Long texts are read in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import let, read_table

MARKERS = ("<P>", "<S>", "<M>")
WINDOW = 32  # bytes that decide on a chunk's end
CHUNK_BITS = 9  # chunks have 2 ^ 9 bytes on average
MOST_CHUNK = 1 << 16
BLOCK = 1 << 20
MOST_KEPT = 32 << 20  # bytes of chunks that a task remembers
MOST_SENT = 16 << 20  # bytes of texts in one batch

_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)
_STEP = 0x9E3779B1
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))


class Counts(NamedTuple):
    lines: int  # line ends
    chars: int
    marked: bool


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end. An end depends on the ``WINDOW`` bytes before it, or follows ``MOST_CHUNK`` bytes without one."""
    ends = []
    for start in range(0, len(data), BLOCK):
        before = min(start, WINDOW - 1)
        rolled = _CODES[np.frombuffer(data, dtype=np.uint8, count=min(BLOCK, len(data) - start) + before, offset=start - before)]
        width = 1
        while width < WINDOW:
            # A window twice as wide is this one and the one before it.
            wider = rolled.copy()
            wider[width:] += rolled[:-width] * np.uint32(pow(_STEP, width, 1 << 32))
            rolled, width = wider, 2 * width
        ends.extend((np.flatnonzero(rolled[before:] >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1).tolist())
    if not ends or ends[-1] < len(data):
        ends.append(len(data))
    out, last = [], 0
    for end in ends:
        out.extend(range(last + MOST_CHUNK, end, MOST_CHUNK))
        out.append(end)
        last = end
    return out


class ChunkTable:
    """Counts of chunks by content. It forgets all of them when it holds ``MOST_KEPT`` bytes."""

    def __init__(self, markers: tuple[str, ...]):
        self.markers = [m.encode() for m in markers]
        self.known: dict[bytes, Counts] = {}
        self.held = 0

    def marked(self, data: bytes) -> bool:
        return any(m in data for m in self.markers)

    def counts(self, chunk: bytes) -> Counts:
        found = self.known.get(chunk)
        if found is None:
            found = Counts(chunk.count(b"\n"), len(chunk.translate(None, _INSIDE_CHARACTER)), self.marked(chunk))
            if self.held > MOST_KEPT:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


class Lines:
    """The lines of one text, by way of its chunks."""

    def __init__(self, data: bytes, table: ChunkTable):
        self.data, self.ends = data, chunk_ends(data) if data else []
        self.starts = [0, *self.ends[:-1]]
        found = [table.counts(data[a:b]) for a, b in zip(self.starts, self.ends)]
        reach = max(len(m) for m in table.markers) - 1
        self.marked = any(c.marked for c in found) or any(table.marked(data[max(0, e - reach) : e + reach]) for e in self.ends[:-1])
        self.lines = list(accumulate(c.lines for c in found))
        self.chars = [0, *accumulate(c.chars for c in found)]
        self.n = (self.lines[-1] if found else 0) + (bool(data) and not data.endswith(b"\n"))

    def after(self, line: int) -> tuple[int, int]:
        """Where ``line`` lines end, in bytes and in characters."""
        if line == 0:
            return 0, 0
        chunk = bisect_left(self.lines, line)
        if chunk == len(self.lines):
            return len(self.data), self.chars[-1]
        start = at = self.starts[chunk]
        for _ in range(line - (self.lines[chunk - 1] if chunk else 0)):
            at = self.data.index(b"\n", at) + 1
        return at, self.chars[chunk] + len(self.data[start:at].translate(None, _INSIDE_CHARACTER))


def rearrange(data: bytes, key: str, table: ChunkTable, percent: int, suffix_first: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)``: the number of lines, and the text in its new order."""
    text = Lines(data, table)
    digest = hashlib.sha256(key.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not data or text.marked or h3 % 100 >= percent:
        return text.n, "plain", None, None, data
    low, high = sorted((h1 % (text.n + 1), h2 % (text.n + 1)))
    (a, a_chars), (b, b_chars) = text.after(low), text.after(high)
    p, s, m = table.markers
    prefix, middle, suffix = p + data[:a], m + data[a:b], s + data[b:]
    form, parts = ("spm", (suffix, prefix, middle)) if h4 % 100 < suffix_first else ("psm", (prefix, suffix, middle))
    return text.n, form, a_chars, b_chars - a_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each row of ``docs``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of these as suffix, prefix, middle
    (``spm``) and the others as prefix, suffix, middle (``psm``).
    """
    fields = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), fields.values())]
        return pa.RecordBatch.from_arrays(columns, list(fields))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, held = ChunkTable(markers), [], 0
        for batch in batches:
            for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = data.as_py() or b""
                key = f"{seed}:{'' if doc_id is None else doc_id}"
                rows.append((doc_id, *rearrange(text, key, table, percent, suffix_first)))
                held += len(text)
                if held > MOST_SENT:
                    yield packed(rows)
                    rows, held = [], 0
        if rows:
            yield packed(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = texts.mapInArrow(cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made from."""
    pieces = F.split(output, "|".join(re.escape(m) for m in markers), -1)

    def joined(x: Column) -> Column:
        second, third, fourth = (F.element_at(x, i) for i in (2, 3, 4))
        return F.when(form == "psm", F.concat(second, fourth, third)).otherwise(F.concat(third, fourth, second))

    return F.when(form == "plain", output).otherwise(let(pieces, joined))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each of ``documents`` is rearranged, with hashes of the example and of the text read back from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
