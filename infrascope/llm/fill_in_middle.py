"""Fill-in-the-middle training texts, by moving bytes.

A text is cut twice, and its parts are put in another order with a mark before
each, so that a model learns to write the middle from what surrounds it. The
parts of many texts move at once: at every cut the distance changes by which
bytes move, so a running sum of those changes gives each byte its shift. One
scatter then builds all outputs, and a gather with the same shifts restores the
texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import read

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes in a mark
ARRANGED = 90  # of 100 texts, how many are rearranged
SUFFIX_FIRST = 20  # of 100 rearranged texts, how many begin with the suffix
STEP = 1 << 20  # bytes that move at once

FORMATTED = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, text string"


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the document and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def shifts(form: str, prefix: int, middle: int, suffix: int) -> tuple[int, int, int]:
    """How far prefix, middle and suffix, given in bytes, move within their output."""
    if form == "plain":
        return 0, 0, 0
    if form == "psm":
        return MARK, suffix + 3 * MARK, 2 * MARK - middle
    return suffix + 2 * MARK, suffix + 3 * MARK, MARK - prefix - middle


def moves(layout: list[tuple[str, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where in the joined texts the shift changes, and by how much.

    ``layout`` has form, prefix, middle and suffix bytes of each text.
    """
    at, change, start, before, marks = [], [], 0, 0, 0
    for form, prefix, middle, suffix in layout:
        for place, shift in zip((start, start + prefix, start + prefix + middle), shifts(form, prefix, middle, suffix)):
            at.append(place)
            change.append(shift + marks - before)
            before = shift + marks
        start += prefix + middle + suffix
        marks += 0 if form == "plain" else 3 * MARK
    return np.array(at, np.int64), np.array(change, np.int64)


def targets(n: int, at: np.ndarray, change: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """For successive stretches of the ``n`` joined bytes, the place of each byte in the output."""
    shift = 0
    for start in range(0, n, STEP):
        end = min(start + STEP, n)
        low, high = np.searchsorted(at, (start, end))
        steps = np.zeros(end - start, np.int64)
        np.add.at(steps, at[low:high] - start, change[low:high])
        steps[0] += shift
        moved = np.cumsum(steps)
        shift = moved[-1]
        yield slice(start, end), moved + np.arange(start, end)


def arrange(texts: list[bytes], layout: list[tuple[str, int, int, int]]) -> list[bytes]:
    """The texts with their parts in the order of their form, each after its mark."""
    source = np.frombuffer(b"".join(texts), np.uint8)
    length = [len(t) + (0 if form == "plain" else 3 * MARK) for t, (form, *_) in zip(texts, layout)]
    ends = np.cumsum([0, *length])
    out = np.empty(ends[-1], np.uint8)
    for part, place in targets(len(source), *moves(layout)):
        out[place] = source[part]
    for start, (form, prefix, middle, suffix) in zip(ends.tolist(), layout):
        if form != "plain":
            first, second = ((PREFIX, prefix), (SUFFIX, suffix)) if form == "psm" else ((SUFFIX, suffix), (PREFIX, prefix))
            for mark, place in ((first[0], 0), (second[0], MARK + first[1]), (MIDDLE, 2 * MARK + prefix + suffix)):
                out[start + place:start + place + MARK] = np.frombuffer(mark, np.uint8)
    joined = out.tobytes()
    return [joined[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def parts(output: bytes, form: str) -> tuple[str, int, int, int]:
    """Form, prefix, middle and suffix bytes, read from the marks of an output."""
    if form == "plain":
        return form, len(output), 0, 0
    second, last = output.index(SUFFIX if form == "psm" else PREFIX, MARK), output.index(MIDDLE)
    first, other, middle = second - MARK, last - second - MARK, len(output) - last - MARK
    return (form, first, middle, other) if form == "psm" else (form, other, middle, first)


def rearrange(outputs: list[bytes], forms: list[str]) -> list[bytes]:
    """The texts from which outputs of these forms were made."""
    layout = [parts(o, form) for o, form in zip(outputs, forms)]
    source = np.frombuffer(b"".join(outputs), np.uint8)
    ends = np.cumsum([0, *[sum(x[1:]) for x in layout]])
    text = np.empty(ends[-1], np.uint8)
    for part, place in targets(len(text), *moves(layout)):
        text[part] = source[place]
    joined = text.tobytes()
    return [joined[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def fill_in_middle(docs: DataFrame, arranged: int = ARRANGED, suffix_first: int = SUFFIX_FIRST, seed: int = 1) -> DataFrame:
    """Each document's text, cut at two random places and rearranged.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain`` for an unchanged text. Of 100 documents ``arranged``
    are rearranged, and of those ``suffix_first`` as ``spm``. Texts that are
    empty or contain a mark stay plain. The cuts fall between characters and
    depend on ``doc_id`` and ``seed`` alone, so a rerun gives the same result.

    Returns ``doc_id``, ``n_chars``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and the new ``text``. A null text counts
    as empty, rows that repeat a ``doc_id`` are cut by the same draws, and
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part, rows, texts, layout = b.slice(at, 500), [], [], []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    text, (one, two, three, four) = text or "", draws(doc_id, seed)
                    n, raw = len(text), text.encode()
                    if not n or three % 100 >= arranged or any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((n, "plain", None, None))
                        layout.append(("plain", len(raw), 0, 0))
                    else:
                        low, high = sorted((one % (n + 1), two % (n + 1)))
                        form = "spm" if four % 100 < suffix_first else "psm"
                        prefix, middle = len(text[:low].encode()), len(text[low:high].encode())
                        rows.append((n, form, low, high - low))
                        layout.append((form, prefix, middle, len(raw) - prefix - middle))
                    texts.append(raw)
                n_chars, form, prefix, middle = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_chars, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(arrange(texts, layout), pa.binary()).cast(pa.string())],
                    ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FORMATTED)


def with_restored(formatted: DataFrame) -> DataFrame:
    """Adds ``restored``, the text from which ``text`` was made; needs ``form`` and ``text`` alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                outputs = part.column("text").cast(pa.binary()).to_pylist()
                found = pa.array(rearrange(outputs, part.column("form").to_pylist()), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "restored"])

    return formatted.mapInArrow(run, f"{FORMATTED}, restored string")


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """Form and cuts of every document, with digests of its new and its restored text."""
    made = with_restored(fill_in_middle(read(spark, root, "documents")))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
