"""Pack tokenised documents into fixed windows with little padding.

Every document is cut into full windows and one tail. The tails of a run of
documents form a histogram of lengths. Combinations of up to three length
classes that fill a window exactly are enumerated, non-negative least squares
gives how often each is used, and the rounded counts say which tails share a
window. What is left over is laid end to end and cut at window borders.

Runs are packed inside the task that tokenised them, so no token is shuffled
and any lost task can be redone alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from infrascope.llm.common import read

END = 1  # id that closes every document
WINDOW = 2048
CLASS = 16  # tokens per length class
RUN_TOKENS = 4_000_000  # tokens that are packed together; bounds a task's memory
REMEMBERED = 1_200_000  # word stems that a worker keeps with their ids, at some 200 bytes each

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def _stem(word: str) -> tuple[str, str]:
    """A word's part to encode, and a closing full stop or comma that is encoded on its own."""
    stem, sign = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
    if not stem.lower().isalpha():  # in lower case a letter may end with a mark, which joins the sign
        return word, ""
    return (stem.lower() if stem.isascii() else stem), sign


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    The vocabulary must ignore case and never join letters with a blank, a line
    break or a sign, as is true of lower-cased word-level BPE. Ids are
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that close a word
        self.closing[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.replace("\n", " ").split(" ") for t in texts]
        words, stems = self.words, self.stems
        new = {w: _stem(w) for found in split for w in found if w not in words}
        fresh = list({part for parts in new.values() for part in parts if part not in stems and part})
        fresh = self._encode_words(fresh) | {"": b""}
        if len(stems) < self.remembered:
            stems.update(fresh)
        ids = {w: (stems[s] if s in stems else fresh[s]) + (stems[sign] if sign in stems else fresh[sign])
               for w, (s, sign) in new.items()}
        if len(words) < self.remembered // 3:
            words.update(ids)
            return [b"".join([words[w] for w in found]) for found in split]
        return [b"".join([words[w] if w in words else ids[w] for w in found]) for found in split]

    def _encode_words(self, words: list[str], block: int = 20_000) -> dict[str, bytes]:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        out = {}
        for kind, encode in ((letters, self._encode_letters), (others, self._encode_any)):
            for i in range(0, len(kind), block):
                out.update(zip(kind[i:i + block], encode(kind[i:i + block])))
        return out

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, told apart by the ids that close a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.closing[ids]) + 1
        # Every word has at least one closing id, so equal counts mean one each.
        return self._cut(ids, ends) if len(ends) == len(words) else self._encode_any(words)

    def _encode_any(self, words: list[str]) -> list[bytes]:
        """Ids of any words, told apart by where each id's text begins."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        return self._cut(np.array(found.ids, "<u4"), np.searchsorted(starts, np.cumsum([len(w) + 1 for w in words])))

    @staticmethod
    def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data, cut = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, remembered: int = REMEMBERED) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, remembered)


@lru_cache(maxsize=4)
def combinations(classes: int) -> np.ndarray:
    """One column per multiset of one to three class sizes that sum to ``classes``."""
    found = [(classes,)] + [(a, classes - a) for a in range(1, classes // 2 + 1)]
    found += [(a, b, classes - a - b) for a in range(1, classes // 3 + 1)
              for b in range(a, (classes - a) // 2 + 1)]
    out = np.zeros((classes + 1, len(found)))
    for k, sizes in enumerate(found):
        for s in sizes:
            out[s, k] += 1
    return out


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        k = int(slope.argmax())
        if slope[k] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        active[k] = True
        while True:
            idx = np.flatnonzero(active)
            s = np.linalg.lstsq(a[:, idx], b, rcond=None)[0]
            if (s > 0).all():
                x[:] = 0
                x[idx] = s
                break
            bad = s <= 0
            step = (x[idx][bad] / np.maximum(x[idx][bad] - s[bad], 1e-300)).min()
            x[idx] += step * (s - x[idx])
            active[idx[(x[idx] <= 1e-9) & bad]] = False
            x[~active] = 0
    return x


def plan_windows(lengths: np.ndarray, window: int = WINDOW) -> tuple[list[list[int]], list[int]]:
    """Which of the given tails (each shorter than a window) share a window.

    Returns groups of positions in ``lengths``, and the positions left over.
    """
    size = min(CLASS, window)
    of = -(-lengths // size)
    by_class = [[] for _ in range(window // size + 1)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        by_class[of[i]].append(i)
    table = combinations(window // size)
    counts = np.round(nnls(table, np.bincount(of, minlength=len(by_class)).astype(float))).astype(int)
    groups = []
    for k in np.argsort(-counts, kind="stable"):
        need = [(c, int(table[c, k])) for c in np.flatnonzero(table[:, k])]
        for _ in range(min([counts[k]] + [len(by_class[c]) // n for c, n in need])):
            groups.append([by_class[c].pop() for c, n in need for _ in range(n)])
    return groups, sorted(i for c in by_class for i in c)


class Packer:
    """Packs runs of documents of one partition and numbers its sequences."""

    def __init__(self, first_id: int, window: int):
        self.next_id, self.window = first_id, window
        self.rest: list[tuple] = []  # (doc_id, start, ids, doc_tokens), shorter than a window in all

    def _sequence(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for doc_id, start, ids, total in pieces:
            out.append((doc_id, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        return out

    def _fill(self, pieces: list[tuple], room: int) -> tuple[list[tuple], list[tuple]]:
        """The first ``room`` tokens of the pieces, and the rest."""
        head, pieces = [], list(reversed(pieces))
        while room and pieces:
            doc_id, start, ids, total = pieces.pop()
            n = min(room, len(ids) // 4)
            head.append((doc_id, start, ids[:4 * n], total))
            if 4 * n < len(ids):
                pieces.append((doc_id, start + n, ids[4 * n:], total))
            room -= n
        return head, pieces[::-1]

    def pack(self, documents: list[tuple[int, bytes]]) -> list[tuple]:
        out, tails = [], []
        for doc_id, ids in documents:
            n = len(ids) // 4
            full = n - n % self.window
            for start in range(0, full, self.window):
                out += self._sequence([(doc_id, start, ids[4 * start:4 * (start + self.window)], n)])
            if full < n:
                tails.append((doc_id, full, ids[4 * full:], n))
        groups, left = plan_windows(np.array([len(t[2]) // 4 for t in tails], np.int64), self.window)
        for group in groups:
            out += self._sequence([tails[i] for i in group])
        self.rest += [tails[i] for i in left]
        total = sum(len(p[2]) // 4 for p in self.rest)
        for _ in range(total // self.window):
            head, self.rest = self._fill(self.rest, self.window)
            out += self._sequence(head)
        return out

    def close(self) -> list[tuple]:
        """The last, partly filled window, cut into power-of-two sequences, which need no padding."""
        out, total = [], sum(len(p[2]) // 4 for p in self.rest)
        while total:
            size = 1 << (total.bit_length() - 1)
            head, self.rest = self._fill(self.rest, size)
            out += self._sequence(head)
            total -= size
        return out


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, remembered: int = REMEMBERED) -> DataFrame:
    """Pieces of all documents, with their place in the packed sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and still gives its end token, a null ``doc_id`` is
    kept as it is, and repeated rows are packed once each. An empty table gives
    no pieces. ``window`` must be a multiple of 16.
    ``remembered`` trades a worker's memory for speed. ``ids`` holds a piece's
    token ids as little-endian unsigned 32-bit integers.
    """
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in PIECES.split(", ")]

    def batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), 5000):
            columns = zip(*rows[i:i + 5000])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        words, end = word_tokenizer(tokenizer, remembered), np.array([END], "<u4").tobytes()
        waiting, held = [], 0
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), words.encode(texts)):
                    waiting.append((doc_id, ids + end))
                    held += len(ids) // 4 + 1
                if held >= RUN_TOKENS:
                    yield from batch(packer.pack(waiting))
                    waiting, held = [], 0
        yield from batch(packer.pack(waiting) + packer.close())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read(spark, root, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
