"""Delete passages that have occurred before, within and across documents.

A passage is a run of at least ``RUN_WORDS`` words, wherever it begins and ends.
Overlapping grams of words are hashed, and the least hash in every window of
``RUN_WORDS`` words is the window's fingerprint, so equal windows have equal
fingerprints. Neighbouring windows with one fingerprint form a block.

A block that occurred before is cut as a whole; that covers the inside of
repeated passages. Towards their ends, blocks differ though they share a
fingerprint. There the windows are compared one by one, which extends each
passage both ways to the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import mix, read, stored, utf8
from infrascope.llm.near_duplicates import SLOTS, texts_of

RUN_WORDS = 40  # shortest repeated run that is deleted
GRAM_WORDS = 20  # words in a gram, of which the fingerprints are chosen

SPACE = np.array([b in b" \t\n\r\f\v" for b in range(256)])

BYTES = 1 << 18  # bytes of text that are hashed at once

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one text after the other, and each text's first word and the end.

    A word's hash comes from running sums over the bytes, some at a time, so no
    word becomes an object of its own.
    """
    raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = np.r_[True, SPACE[raw]]
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edge[::2], edge[1::2]
    first = np.searchsorted(start, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    hashes, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        upto = max(at + 1, int(np.searchsorted(end, start[at] + BYTES, side="right")))
        low, high = start[at], end[upto - 1]
        size = 1 << max(18, int(high - low).bit_length())
        prefix = np.r_[np.uint64(0), np.cumsum(raw[low:high] * _powers(_BASE, size)[:high - low], dtype=np.uint64)]
        s, e = start[at:upto] - low, end[at:upto] - low
        hashes[at:upto] = mix((prefix[e] - prefix[s]) * _powers(_INVERSE, size)[s] + (e - s).astype(np.uint64))
        at = upto
    return hashes, first


class Words:
    """The words of several documents, one after the other.

    ``first`` has each document's first word, and the number of words at the end.
    """

    def __init__(self, texts: list[bytes]):
        hashes, self.first = word_hashes(texts)
        n = len(hashes)
        size = 1 << max(10, n.bit_length())
        self.inverse = _powers(_INVERSE, size)
        self.prefix = np.r_[np.uint64(0), np.cumsum(hashes * _powers(_BASE, size)[:n], dtype=np.uint64)]

    def run_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of runs of words, the same wherever the run stands."""
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows, fingerprint and hash of every block."""
        place = np.arange(max(0, self.first[-1] - GRAM_WORDS + 1))
        least = self.run_hashes(place, place + GRAM_WORDS)
        reach, wanted = 1, RUN_WORDS - GRAM_WORDS + 1  # grams compared so far, and in a window
        while reach < wanted and len(place):
            step = min(reach, wanted - reach)
            later = least[step:] < least[:-step]  # of equal grams the first is chosen
            place = np.where(later, place[step:], place[:-step])
            least = np.where(later, least[step:], least[:-step])
            reach += step
        start = np.arange(len(place))
        start = start[start + RUN_WORDS <= np.repeat(self.first[1:], np.diff(self.first))[:len(start)]]
        begin = np.flatnonzero(np.diff(place[start], prepend=-1))
        count, start = np.diff(np.r_[begin, len(start)]), start[begin]
        return start, count, least[start], self.run_hashes(start, start + count - 1 + RUN_WORDS)


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, 500):
            part = b.slice(at, 500)
            words = Words(utf8(part.column(1)))
            start, count, gram, block = words.blocks()
            row = np.searchsorted(words.first, start, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array((start - words.first[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                 pa.array(gram.astype(np.int64)), pa.array(block.astype(np.int64))],
                ["doc_id", "first", "count", "gram", "block"])


def _flat(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Row number and fields of every struct in the lists."""
    row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    found = lists.flatten()
    return [row, *[found.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in fields]]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the blocks listed with each document."""
    for b in batches:
        for at in range(0, b.num_rows, 500):
            part = b.slice(at, 500)
            words = Words(utf8(part.column(1)))
            row, first, count = _flat(part.column(2), "first", "count")
            row, first = np.repeat(row, count), np.repeat(first - np.r_[0, np.cumsum(count)[:-1]][:len(count)], count) + np.arange(count.sum())
            start = words.first[row] + first
            inside = start + RUN_WORDS <= words.first[row + 1]
            row, first, start = row[inside], first[inside], start[inside]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(first.astype(np.int32)),
                 pa.array(words.run_hashes(start, start + RUN_WORDS).astype(np.int64))], ["doc_id", "first", "run"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words with an earlier occurrence: ``doc_id`` and ``runs``, an array of (first, last).

    Word numbers count from 0, ``last`` is exclusive, runs may overlap. Words
    are what stands between whitespace. Earlier means a smaller ``doc_id``, or
    the same and a smaller word number. Null texts have no runs. Rows without
    ``doc_id`` are not compared, and rows that repeat a ``doc_id`` count as the
    same document.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    blocks = stored(source.mapInArrow(_block_rows, "doc_id long, first int, count int, gram long, block long"), "blocks")
    place = F.struct("doc_id", "first")
    # Every window's earliest occurrence is in the earliest occurrence of its block.
    earliest = stored(blocks.groupBy("gram", "block", "count").agg(F.min(place).alias("low"), F.max(place).alias("high")), "earliest")
    whole = (blocks.join(earliest.where("low < high").select("block", "low"), "block").where(place > F.col("low"))
             .select("doc_id", "first", (F.col("first") + F.col("count") - 1 + RUN_WORDS).alias("last")))
    differing = earliest.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    listed = stored(earliest.join(differing, "gram").select("low.doc_id", F.struct("low.first", "count").alias("x"))
                    .groupBy("doc_id").agg(F.collect_list("x").alias("blocks")), "listed")
    windows = stored(texts_of(docs, listed).join(listed, "doc_id").mapInArrow(
        _window_rows, "doc_id long, first int, run long"), "windows")
    known = windows.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("run", "low")
    single = windows.join(known, "run").where(place > F.col("low")).select("doc_id", "first", (F.col("first") + RUN_WORDS).alias("last"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def _without(text: bytes, first: np.ndarray, last: np.ndarray) -> bytes:
    """The text without the words of these runs, each with the space after it."""
    blank = SPACE[np.frombuffer(text, np.uint8)]
    start = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    start[0] = 0
    start = np.r_[start, len(text)]
    change = np.bincount(first, minlength=len(start)) - np.bincount(last, minlength=len(start))
    edge = start[np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *edge[1::2]], [*edge[::2], len(text)]))


def maybe_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Adds ``__listed``, true for all documents whose ``doc_id`` is in ``ids`` and for few others.

    The ids are hashed into a table of SLOTS bits, so that its size is bounded
    whatever the number of ids. It tells which texts needn't be shuffled.
    """
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(SLOTS))

    table = ids.select(slot("doc_id").alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("__page")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("__bits"))
    listed = F.col("doc_id").isNotNull() & (F.getbit("__bits", (slot("doc_id") % 64).cast("int")) == 1)
    return (docs.withColumn("__page", F.floor(slot("doc_id") / 64)).join(F.broadcast(table), "__page", "left")
            .select(*docs.columns, F.coalesce(listed, F.lit(False)).alias("__listed")))


def cut_repeated_runs(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """The documents without the passages that occurred before, in their own columns.

    Every row stays; a text that is one repeated run becomes empty, and its row
    goes if ``drop_emptied`` is set. ``n_chars``, if there, follows the new
    text. Rows without text or ``doc_id`` and texts without repeats are
    unchanged.
    """
    at, names = docs.columns.index("text"), docs.columns
    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, keep = b.column(at).to_pylist(), np.ones(b.num_rows, bool)
            row, first, last = _flat(b.column(len(names)), "first", "last")
            for i, low, high in zip(*np.unique(row, return_index=True), np.r_[np.flatnonzero(np.diff(row)) + 1, len(row)]):
                if texts[i]:
                    texts[i] = _without(texts[i].encode(), first[low:high], last[low:high]).decode()
                    keep[i] = not drop_emptied or bool(texts[i].strip())
            arrays = b.columns[:len(names)]
            arrays[at] = pa.array(texts, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(arrays, names).filter(pa.array(keep))

    runs = stored(repeated_runs(docs), "runs")
    marked = maybe_in(docs, runs)
    joined = marked.where("__listed").select(*names, F.col("doc_id").cast("long").alias("__doc")).join(
        runs.select(F.col("doc_id").alias("__doc"), F.col("runs").alias("__runs")), "__doc", "left").drop("__doc")
    out = marked.where("not __listed").drop("__listed").union(joined.mapInArrow(cut, schema))
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) \
        if "n_chars" in names else out


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their text after repeated runs are cut, and the characters cut."""
    docs = read(spark, root, "documents").select("doc_id", "text", F.length("text").alias("before"))
    return cut_repeated_runs(docs).select(
        "doc_id", "text", (F.coalesce("before", F.lit(0)) - F.coalesce(F.length("text"), F.lit(0))).cast("long").alias("n_cut"))
