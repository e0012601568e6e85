"""Count word pieces by greedy longest match, without building the pieces.

The vocabulary becomes a trie over bytes. Where the trie ends, a failure link
leads to the node for what is left after the longest pieces are taken off, and
the link knows how many pieces that were. A word of any length therefore costs
one pass over its bytes. The automaton is built once and broadcast; its size
follows the vocabulary, not the data. Each worker remembers the counts of words
that it has seen, up to a fixed number.

Defined results: null and empty texts have no words and no pieces; a word that
the vocabulary cannot spell counts as one unknown piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import read_table

REMEMBERED_WORDS = 300_000
# Follows the last byte of each word. No UTF-8 text contains this byte.
END = 0xFF


class PieceCounter:
    """Greedy longest-match piece counts for words, by a trie with failure links."""

    def __init__(self, pieces: Iterable[bytes]):
        """``pieces`` as bytes; a piece that ends a word ends in ``END``."""
        self.next: dict[int, int] = {}  # node * 256 + byte -> node
        whole, come_from = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self.next:
                    self.next[edge] = len(whole)
                    whole.append(False)
                    come_from.append((node, byte))
                node = self.next[edge]
            whole[node] = bool(piece)
        # Nodes by depth, so that a node's parent and its link are settled first.
        depth = [0] * len(whole)
        for node in range(1, len(whole)):
            depth[node] = depth[come_from[node][0]] + 1
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            parent, byte = come_from[node]
            at, taken = self.link[parent], self.popped[parent]
            while at >= 0 and (at << 8 | byte) not in self.next:
                taken += self.popped[at]
                at = self.link[at]
            if at >= 0:
                self.link[node], self.popped[node] = self.next[at << 8 | byte], taken

    def count(self, word: bytes) -> int:
        """Pieces of ``word``, which should end in ``END``."""
        node, taken = 0, 0
        for byte in word:
            while (step := self.next.get(node << 8 | byte)) is None:
                if self.link[node] < 0:
                    return 1
                taken += self.popped[node]
                node = self.link[node]
            node = step
        while node:
            if self.link[node] < 0:
                return 1
            taken += self.popped[node]
            node = self.link[node]
        return taken


class _Remembered(dict):
    """Piece counts by word, worked out when first asked for."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        n = self.counter.count(word.encode("utf-8", "surrogatepass") + bytes([END]))
        if len(word) <= 64:
            self[word] = n
        return n


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file whose word-final pieces end in ``</w>``."""
    # Byte-level vocabularies print each byte as one character: visible Latin-1 as itself, others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    out = []
    for piece in vocabulary:
        body = piece.removesuffix("</w>")
        if body and all(c in letters for c in body):
            out.append(bytes(letters[c] for c in body) + (bytes([END]) if body != piece else b""))
    return out


def count_pieces(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_pieces)`` for the lower-cased words between white space."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.pandas_udf("n_words long, n_pieces long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Remembered(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                found = text.lower().split() if text else []
                rows.append((len(found), sum(map(known.__getitem__, found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_pieces"])

    return docs.select("doc_id", counts("text").alias("n")).select("doc_id", "n.*")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Word-piece lengths of ``documents``. ``tokenizer`` defaults to the file in the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_pieces(read_table(spark, data_dir, "documents"), read_pieces(path))
