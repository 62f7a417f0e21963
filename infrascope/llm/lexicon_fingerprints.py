"""Document fingerprints from terms that are neither common nor rare.

The lexicon holds terms whose document frequency lies in a band. A document's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon. A small change alters only the subsets that hold a
changed term, so the share of equal hashes tells how alike two documents are.
The subsets keep from one in two down to one in 65,536 terms: long documents are
compared by the small ones, short documents by the large ones.

Document frequencies are counted over all documents, in a table of fixed size
that terms share by their hash. It is the only thing sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from infrascope.llm.common import LOWER_ALNUM, mix, utf8

SLOTS = 1 << 20  # of the table of document frequencies
BAND = (0.0005, 0.1)  # share of documents that have a lexicon term
LEVELS, EACH = 16, 8  # sizes of lexicon subsets, and subsets of each size
SUBSETS = LEVELS * EACH

_SALT = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
_KEEP = (np.uint64(2) << (np.arange(SUBSETS, dtype=np.uint64) // np.uint64(EACH)))[:, None] - np.uint64(1)


class TermHashes(dict):
    """Hashes of terms; remembers a bounded number of them."""

    def __missing__(self, term: bytes) -> int:
        h = xxhash.xxh64_intdigest(term)
        if len(self) < 200_000:
            self[term] = h
        return h


def terms(text: bytes, hashes: TermHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct terms."""
    found = set(text.translate(LOWER_ALNUM).split())
    return np.sort(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> bytes:
    """One bit per slot: whether its share of the documents lies in the band.

    The frequencies cover every document with text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total, n = TermHashes(), np.zeros(SLOTS, np.int64), 0
        for b in batches:
            for text in utf8(b.column(0)):
                n += bool(text)
                total[np.unique(terms(text, hashes) % np.uint64(SLOTS)).astype(np.int64)] += 1
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[slot, -1]), pa.array(np.r_[total[slot], n])], ["slot", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    # At most one row per slot comes back, whatever the number of documents.
    table = found.toArrow().to_pydict()
    slot, n = np.array(table["slot"], np.int64), np.array(table["n"], np.int64)
    documents, real = int(n[slot < 0].sum()), slot >= 0
    low, high = max(2, band[0] * documents), max(2, band[1] * documents)
    bits = np.zeros(SLOTS, bool)
    bits[slot[real & (n >= low) & (n <= high)]] = True
    return np.packbits(bits).tobytes()


def fingerprint(found: np.ndarray, known: np.ndarray) -> str:
    """Four hex digits per subset; zeros where no term of the document is in it.

    A document without lexicon terms is fingerprinted by all its terms.
    """
    slot = (found % np.uint64(SLOTS)).astype(np.int64)
    inside = found[(known[slot >> 3] >> (7 - (slot & 7)) & 1).astype(bool)]
    inside = inside if len(inside) else found
    dealt = mix(inside[None, :] ^ _SALT)
    chosen = (dealt >> np.uint64(40)) & _KEEP == 0
    total = mix((dealt * chosen).sum(axis=1, dtype=np.uint64))  # of distinct terms, so their order is no matter
    short = np.where(chosen.any(axis=1), total % np.uint64(0xFFFF) + np.uint64(1), np.uint64(0))
    return short.astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, known: bytes, columns: dict[str, str]) -> DataFrame:
    """The rows with a fingerprint for each text column.

    ``columns`` maps text columns to the names of their fingerprints. Equal
    texts have equal fingerprints. Null and empty texts, and texts without
    terms, have one of zeros. Rows stay in their order and partition.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = TermHashes(), np.frombuffer(sent.value, np.uint8)
        for b in batches:
            more = [pa.array([fingerprint(terms(t, hashes), bits) for t in utf8(b.column(names.index(c)))], pa.string())
                    for c in columns]
            yield pa.RecordBatch.from_arrays([*b.columns, *more], [*names, *columns.values()])

    return docs.mapInArrow(run, T.StructType([*docs.schema, *(T.StructField(n, T.StringType()) for n in columns.values())]))


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """For pairs of fingerprints, the share of equal hashes where either document has terms, 0 if none.

    Subsets so large that every one of their size has terms of both documents
    differ after any edit; they count only if there are no smaller ones.
    """
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), ">u2").reshape(len(x), LEVELS, EACH) for x in (a, b))
    used, equal = ((a > 0) | (b > 0)).sum(axis=2), ((a == b) & (a > 0)).sum(axis=2)
    sparse = ((a == 0) | (b == 0)).any(axis=2)
    sparse |= ~(sparse & (used > 0)).any(axis=1, keepdims=True)
    return (equal * sparse).sum(axis=1) / np.maximum((used * sparse).sum(axis=1), 1)
