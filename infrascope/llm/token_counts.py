"""Count word-piece tokens without building the pieces.

A word is split greedily into the longest vocabulary entries. The vocabulary is
a trie of bytes; where a word leaves the trie, a failure link leads to the node
of what is left after the tokens that are then certain, and their number is
kept with the link. Each byte of a word is thus read once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import read, utf8


class PieceCounter(dict):
    """Number of tokens of each word; remembers a bounded number of words.

    Entries that begin with a blank begin a word, the others continue it. Every
    single byte must be an entry, so that any word can be split.
    """

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        edges, whole = [], {0: False}
        for token in vocabulary:
            node = 0
            for byte in token:
                at = node << 8 | byte
                if at not in self.child:
                    self.child[at] = len(whole)
                    edges.append((node, byte, len(whole)))
                    whole[len(whole)] = False
                node = self.child[at]
            whole[node] = True
        depth = [0] * len(whole)
        for parent, _, node in edges:  # parents come before their children
            depth[node] = depth[parent] + 1
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        for parent, byte, node in sorted(edges, key=lambda e: depth[e[2]]):
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            back, n = self.fail[parent], self.popped[parent]
            while back >= 0 and back << 8 | byte not in self.child:
                n += self.popped[back]
                back = self.fail[back]
            if back >= 0:
                self.fail[node], self.popped[node] = self.child[back << 8 | byte], n

    def __missing__(self, word: bytes) -> int:
        child, fail, popped = self.child, self.fail, self.popped
        node = n = 0
        for byte in b" " + word:
            while (to := child.get(node << 8 | byte)) is None:
                n += popped[node]
                node = fail[node]
            node = to
        while node:
            n += popped[node]
            node = fail[node]
        if len(self) < 500_000:
            self[word] = n
        return n


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    with open(path, "rb") as f:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in f if line.strip()])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and word-piece tokens of each document.

    ``vocabulary`` is a file of base64 tokens, one a line. Words are runs of
    anything but ASCII white space. Null and empty texts have no words. Each
    row is answered on its own; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(vocabulary)
        for b in batches:
            words = [text.split() for text in utf8(b.column(1))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read(spark, root, "documents"), vocabulary_file())
