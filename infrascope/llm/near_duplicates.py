"""Groups of near-duplicate documents, by HyperMinHash registers.

A document is its set of distinct shingles, of two words by default. Shingle hashes are
dealt to buckets; a bucket's register keeps the leading zeros of its least
hash and the bits after them. Documents that agree in a band of registers are
candidates. Their registers, compressed to four bits, estimate how alike they
are, corrected for registers that agree by chance. Candidates that may be alike
form families, and within a family links are confirmed on the full sets.

Only hashes and texts are shuffled, never pairs. Documents with equal sets
count as one throughout. Candidates of one band, and families, that are larger
than a block are compared block by block, each pair of blocks in a group of its
own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infrascope.llm.common import mix, read, stored, utf8
from infrascope.llm.components import components

SHINGLE = 2  # words in a shingle
PERCENT = 80  # likeness from which documents are linked
BANDS, ROWS = 42, 6  # a pair at 80 % agrees in no band with probability 3e-6
BUCKETS = BANDS * ROWS
MANTISSA = 10  # bits kept after the leading zeros
CHANCE = 1 / 15  # that compressed registers of unrelated documents agree
BLOCK = 2000  # sets that a task compares with as many others
SLOTS, PAGE = 1 << 25, 1 << 15  # bits of the table of documents to compare, and of one row of it


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh64_intdigest(word)
        if len(self) < 200_000:
            self[word] = h
        return h


def shingles(words: list[bytes], hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, or of all words if there are fewer."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(h))
    if size < 2:
        return np.unique(mix(~h))
    n = len(h) - size + 1
    found = h[:n]
    for k in range(1, size):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + mix(h[k:k + n]))
    return np.unique(found)


def registers(found: np.ndarray) -> np.ndarray:
    """One 16-bit register per bucket: leading zeros and mantissa of the least hash, 0 if empty."""
    out = np.zeros(BUCKETS, np.uint16)
    bucket = ((found >> np.uint64(32)) * np.uint64(BUCKETS)) >> np.uint64(32)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])  # hashes are sorted, so buckets are too
    fraction, exponent = np.frexp((found[first] * np.uint64(BUCKETS)).astype(np.float64) + 1)
    zeros = np.clip(64 - exponent, 0, 62)
    out[bucket[first].astype(int)] = 1 + (zeros << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(int)
    return out


def bands(register: np.ndarray) -> np.ndarray:
    """A hash of every band that isn't empty."""
    rows = register.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i].astype(np.uint64))
    return key[rows.any(axis=1)].astype(np.int64)


def compress(register: np.ndarray) -> bytes:
    """Two registers a byte: 0 if empty, else 1 to 15."""
    small = np.where(register > 0, register % 15 + 1, 0).astype(np.uint8)
    return (small[::2] | small[1::2] << 4).tobytes()


def expand(compressed: list[bytes]) -> np.ndarray:
    """One row of small registers for each document."""
    both = np.frombuffer(b"".join(compressed), np.uint8).reshape(len(compressed), -1)
    return np.concatenate([both & 15, both >> 4], axis=1)


def estimate(register: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Estimated likeness of a document to others, -1 where it can't reach ``percent``.

    The limit lies five standard errors below, so that no link is lost.
    """
    used = np.maximum(((others | register) > 0).sum(axis=1), 1)
    same = ((others == register) & (register > 0)).sum(axis=1) / used
    p = percent / 100
    agree = p + (1 - p) * CHANCE
    limit = agree - 5 * np.sqrt(agree * (1 - agree) / used)
    return np.where(same >= limit, np.maximum((same - CHANCE) / (1 - CHANCE), 0), -1)


def links_within(rows: list[tuple[int, int, int, bytes]], percent: int,
                 sets: dict[int, np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between documents of two blocks, or within one, enough to connect all that belong together.

    ``rows`` are (block, doc_id, set size, compressed registers). Without
    ``sets`` the estimate decides, with them the full sets do.
    """
    rows = sorted(rows)
    ids, size, table = [r[1] for r in rows], np.array([r[2] for r in rows]), expand([r[3] for r in rows])
    second = sum(r[0] == rows[0][0] for r in rows) % len(rows)  # where another block begins, else 0
    group, out = np.arange(len(rows)), []
    for i in range(max(1, second), len(rows)):
        end = second or i
        fits = 100 * np.minimum(size[:end], size[i]) >= percent * np.maximum(size[:end], size[i])
        near = np.flatnonzero(fits & (group[:end] != group[i]))
        if not len(near):
            continue
        score = estimate(table[i], table[near], percent)
        near = near[np.argsort(-score, kind="stable")][:int((score >= 0).sum())]
        while len(near):
            j, near = int(near[0]), near[1:]
            if sets:
                common = np.intersect1d(sets[ids[i]], sets[ids[j]], assume_unique=True).size
                if 100 * common < percent * (size[i] + size[j] - common):
                    continue
            out.append((ids[i], ids[j]))
            group[group == group[j]] = group[i]
            near = near[group[near] != group[i]]
    return out


def signatures(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document the size and digest of its shingle set, its band hashes and compressed registers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part, size, key, band, small = b.slice(at, 2000), [], [], [], []
                for text in utf8(part.column(1)):
                    words = text.lower().split()
                    found = shingles(words, hashes, shingle) if words else np.empty(0, np.uint64)
                    size.append(len(found))
                    key.append(xxhash.xxh3_128_digest(found.tobytes()) if words else None)
                    register = registers(found) if words else None
                    band.append(bands(register) if words else None)
                    small.append(compress(register) if words else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                     pa.array(band, pa.list_(pa.int64())), pa.array(small, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "bands", "registers"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>, registers binary")


def in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Copies of the rows (``group``, ``doc_id``) for every pair of blocks that their block is in.

    Groups up to a block in size give one row each. The block pair is ``i``, ``j``.
    """
    count = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    return (members.join(count, group, "left").fillna(1, ["blocks"])
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.col(group).alias("group"), F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j"), "block", "doc_id"))


def _compare(batches: Iterator[pa.RecordBatch], percent: int, shingle: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows, which come sorted by group.

    Columns: group, i, j, block, doc_id, and either the set size and compressed
    registers, or the text.
    """
    hashes, key, rows, sets, found = WordHashes(), None, [], {}, []

    def links() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for b in batches:
        for at in range(0, b.num_rows, 1000):
            columns = b.slice(at, 1000).columns
            values = [c.to_pylist() for c in columns[:5]]
            if len(columns) == 6:
                last = []
                for doc_id, text in zip(values[4], utf8(columns[5])):
                    sets_of = shingles(text.lower().split(), hashes, shingle)
                    last.append((len(sets_of), compress(registers(sets_of)), sets_of))
            else:
                last = [(n, r, None) for n, r in zip(columns[5].to_pylist(), columns[6].to_pylist())]
            for group, i, j, block, doc_id, (n, small, full) in zip(*values, last):
                if (group, i, j) != key:
                    found += links_within(rows, percent, sets) if len(rows) > 1 else []
                    key, rows, sets = (group, i, j), [], {}
                    if len(found) > 10_000:
                        yield links()
                        found = []
                rows.append((block, doc_id, n, small))
                if full is not None:
                    sets[doc_id] = full
    found += links_within(rows, percent, sets) if len(rows) > 1 else []
    yield links()


def compared(rows: DataFrame, percent: int, shingle: int = SHINGLE) -> DataFrame:
    """Components of the links found within the groups of ``rows``."""
    order = ["group", "i", "j"]
    rows = rows.select(*order, "block", "doc_id", *[c for c in ("n_shingles", "registers", "text") if c in rows.columns])
    return components(rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _compare(batches, percent, shingle), "a long, b long"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """Documents that share bands and may be alike, directly or through others."""
    beside = Window.partitionBy("band").orderBy("doc_id")
    members = (sets.select("doc_id", F.explode("bands").alias("band"))
               .withColumn("shared", F.coalesce(F.lag("doc_id").over(beside), F.lead("doc_id").over(beside)).isNotNull())
               .where("shared").drop("shared"))
    return compared(in_blocks(members, "band").join(sets.select("doc_id", "n_shingles", "registers"), "doc_id"), percent)


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id`` and text of the documents that may be members, and few others.

    The members' ids are hashed into a table of SLOTS bits, which every task
    gets. It spares most other texts the shuffle that follows.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    rows = (members.select(F.floor(slot / PAGE).alias("page"), (slot % PAGE).alias("bit")).groupBy("page")
            .agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros((SLOTS // PAGE, PAGE // 8), np.uint8)
    for r in rows:
        table[r.page] = np.frombuffer(r.bits, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column(2).to_numpy()
            yield b.select([0, 1]).filter(pa.array((sent.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return texts.withColumn("slot", slot).mapInArrow(run, "doc_id long, text string")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Each document's group of near duplicates.

    Two documents are linked if their sets of shingles of ``shingle`` words share ``percent`` of their
    union. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least
    ``doc_id`` reachable by links) and ``kept``, true for one document of each
    group. Texts that are null or have no words are linked with nothing, nor
    are rows without ``doc_id``; they are kept. Rows that repeat a ``doc_id``
    with equal text get equal answers. Other columns are ignored.
    """
    found = stored(signatures(docs, shingle), "signatures")
    usable = found.where("set_key is not null and doc_id is not null")
    # One document stands for all with an equal set.
    lead = stored(usable.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("registers").alias("registers")), "distinct-sets")
    family = families(lead, percent).select("component", F.col("node").alias("doc_id"))
    joined = compared(in_blocks(family, "component").join(texts_of(docs, family), "doc_id"), percent, shingle).withColumnRenamed("node", "doc_id")
    group = lead.select("set_key", "doc_id").join(joined, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (found.select("doc_id", "n_shingles", "set_key").join(group, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """The documents without all but one of each group of near duplicates, in their own columns."""
    dropped = near_duplicates(docs, percent, shingle).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("__dropped"), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read(spark, root, "documents"))
