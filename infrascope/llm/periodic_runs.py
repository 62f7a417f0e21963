"""Stretches of text that repeat themselves at once, such as a phrase said ten times.

A run is a stretch of words that equals itself shifted by its period, at least
four periods long. The words of many documents stand in one row of numbers. At
each scale the row is cut into blocks of 1, 2, 4 ... words, and a block is
compared with every place of the window after it: the sum of squared
differences is a convolution, worked out in whole numbers modulo a prime, and
it is zero where the block occurs again. The distance to such a place is a
possible period, and the run around it is found by comparing words both ways.

A block inside a run has no word that fails to return within the window. Other
blocks, nearly all in ordinary text, are passed over.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infrascope.llm.common import utf8

PERIODS = 4  # periods in a run, at least
LEAST = 6  # words in a run, at least

PRIME, ROOT = 15 * 2**27 + 1, 31  # has roots of unity for windows of up to 2**27 words
CELLS = 1 << 19  # numbers that are transformed at once

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of unity."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row; the inverse lacks the division by the length."""
    (m, size), p = rows.shape, np.uint64(PRIME)
    x = rows.reshape(m, size, 1)
    while x.shape[1] > 1:
        half = x.shape[1] // 2
        low, high = x[:, :half], x[:, half:]
        turned = (low + p - high) * _powers(2 * half, inverse)[:, None] % p
        x = np.stack([(low + high) % p, turned], axis=2).reshape(m, half, -1)
    return x.reshape(m, size)


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, of each block and its window from every place on.

    A window is twice as long as its block; places 0 to the block's length less one are returned.
    """
    p, size = np.uint64(PRIME), blocks.shape[1]
    wide = np.concatenate([blocks, np.zeros_like(blocks)], axis=1)
    product = transform(transform(wide, inverse=True) * transform(windows) % p, inverse=True)[:, :size]
    product = product * np.uint64(pow(2 * size, -1, PRIME)) % p
    squares = np.cumsum(windows * windows % p, axis=1)
    squares = squares[:, size - 1:-1] - np.concatenate([np.zeros_like(squares[:, :1]), squares[:, :size - 1]], axis=1)
    own = (blocks * blocks % p).sum(axis=1, keepdims=True)
    return (squares + own + p * np.uint64(2) - product * np.uint64(2)) % p


def _same(word: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal those ``distance`` later."""
    found, size = 0, 32
    while True:
        here = word[at:at + size] if step > 0 else word[max(0, at - size + 1):at + 1][::-1]
        low = at + distance
        there = word[low:low + size] if step > 0 else word[max(0, at - size + 1) + distance:low + 1][::-1]
        n = min(len(here), len(there))
        differ = np.flatnonzero(here[:n] != there[:n])
        if len(differ) or not n:
            return found + int(differ[0]) if len(differ) else found
        found, at, size = found + n, at + n * step, min(2 * size, 1 << 16)


def find_runs(word: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs in a row of numbers.

    The row begins and ends with numbers that occur once, and no run spans more
    than ``longest``. Runs have at least ``PERIODS`` periods.
    """
    n = len(word)
    order = np.argsort(word, kind="stable")
    again = np.flatnonzero(word[order[1:]] == word[order[:-1]])
    gap = np.full(n, 2 * n + 2)  # to the next place of the same word
    gap[order[again]] = order[again + 1] - order[again]
    value = (word - word.min() + 1).astype(np.uint64)
    covered = np.zeros(n, np.int64)  # where the run over this word ends
    out, size = [], 1
    while PERIODS * size <= longest:
        live, seeds = np.flatnonzero(gap < 2 * size) * size, []
        step = max(1, CELLS // (2 * size))
        for low in range(0, len(live), step):
            start = live[low:low + step]
            window = start[:, None] + np.arange(size, 3 * size)
            row, place = np.nonzero(mismatches(
                value[start[:, None] + np.arange(size)],
                np.where(window < n, value[np.minimum(window, n - 1)], np.uint64(0))) == 0)
            start, distance = start[row], size + place
            # Inside a known run, longer periods are multiples of its own.
            new = covered[start] < start + distance + size
            seeds.append(np.stack([distance[new], start[new]]))
        distance, start = np.concatenate(seeds, axis=1) if seeds else np.empty((2, 0), np.int64)
        order = np.lexsort((start, distance))
        period = reached = -1
        for d, at in zip(distance[order].tolist(), start[order].tolist()):
            if d == period and at < reached:
                continue
            period, reached = d, at + _same(word, at, d, 1)
            first = at - _same(word, at - 1, d, -1)
            length = reached - first + d
            if reached > at and length >= PERIODS * d:
                out.append((first, length, d))
                covered[first:first + length] = np.maximum(covered[first:first + length], first + length)
        gap = np.concatenate([gap, np.full(len(gap) % 2, 2 * n + 2)])
        gap, size = np.maximum(gap[::2], gap[1::2]), 2 * size
    return out


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each list of words, by start and period."""
    number = defaultdict(count(1).__next__)
    first = np.cumsum([1, *[len(t) + 1 for t in texts]])  # a number of its own stands before each text and at the end
    word = np.zeros(first[-1], np.int64)
    word[first - 1] = -np.arange(1, len(first) + 1)
    word[word == 0] = np.fromiter((number[w] for t in texts for w in t), np.int64, int(first[-1]) - len(first))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(word, max(map(len, texts), default=0)):
        if length >= LEAST:
            text = int(np.searchsorted(first, start, side="right")) - 1
            out[text].append((start - int(first[text]), length, period))
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in out]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that lie in no run, or in the first period of every run that holds them."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each document, and its words without the repeats.

    Words are what stands between ASCII whitespace, numbered from 0. A run is a
    stretch with smallest period ``period``, at least four periods and six words
    long, that can't be extended. ``collapsed`` joins the remaining words by one
    space; a word goes if any run holds it after that run's first period.

    Returns ``doc_id``, ``n_words``, ``runs`` by start and period, and
    ``collapsed``. Null and empty texts have no words, no runs and an empty
    result. Repeated rows get equal answers, and other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = [t.split() for t in utf8(part.column(1))]
                found = runs_of(texts)
                kept = [b" ".join(without_repeats(t, r)) for t, r in zip(texts, found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], kind),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUNS)
