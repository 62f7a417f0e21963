"""Groups of similar documents, by joining prefixes of their shingle sets.

The shingles of a set are put in one fixed order, by hash. Two sets that share
enough of their union have a shingle in common among the first few of each, its
prefix. If every prefix is longer by some number of shingles, the two share as
many more of them. So a set whose prefix holds shingles that many other sets
have as well gets a longer prefix, until fewer of its shingles are frequent than
a partner must share with it. A partner then shares a rare one, and the
frequent ones, which would bring in most of the candidates, are not looked up.

Sets that share a rare shingle are compared by a small table of parity bits,
which bounds from above what they have in common, and then in full. Only
shingles, bits and texts are shuffled, never pairs, and documents with equal
sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import mix, read, stored, utf8
from infrascope.llm.components import components
from infrascope.llm.near_duplicates import WordHashes, in_blocks, shingles, texts_of

SHINGLE = 5  # words in a shingle
PERCENT = 80  # shared part of the union from which documents are linked
FREQUENT = 40  # sets that have a shingle, above which it is not looked up if that can be avoided
LENGTHEN = 16  # a prefix grows by at most this part of its set
LEAST_BITS, BIT_STEP = 1024, 16  # parity bits of a set, and the factor between their sizes
REMEMBERED = 200_000  # sets of which a task remembers that their prefix was given

SETS = "doc_id long, n_shingles long, set_id long, parity binary, prefix array<long>"


def overlap(size: int, percent: int) -> int:
    """Shingles that a set shares at least with any set that is similar enough."""
    return -(-size * percent // 100)


def most_matches(size: int) -> int:
    """Shingles that partners must share in the longest prefix of a set."""
    return 1 + size // LENGTHEN


def parity(found: np.ndarray) -> bytes:
    """For every slot, whether an odd number of shingles falls into it.

    Two tables differ in at most as many slots as their sets differ in shingles.
    """
    bits = LEAST_BITS
    while 2 * bits < len(found):
        bits *= BIT_STEP
    return np.packbits(np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def sets_of(docs: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Size, id, parity bits and longest prefix of each document's set; nearly every repeated set lacks the prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, given = WordHashes(), set()
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part, rows = b.slice(at, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), utf8(part.column(1))):
                    words = text.lower().split()
                    if not words:
                        rows.append((0, None, None, None))
                        continue
                    found = shingles(words, hashes, shingle)
                    n, key = len(found), xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)
                    prefix = None
                    if doc_id is not None and key not in given:
                        prefix = found[:n - overlap(n, percent) + most_matches(n)].view(np.int64)
                        if len(given) < REMEMBERED:
                            given.add(key)
                    rows.append((n, key, parity(found), prefix))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), kinds)],
                                                 ["doc_id", "n_shingles", "set_id", "parity", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SETS)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle and set, those of shingles that several sets have.

    ``peers`` is the same for shingles that the same sets have, so that these
    sets are compared once. Frequent shingles have ``peers`` of their own.
    """
    rest, frequent = np.empty((3, 0), np.int64), None

    def told(rows: np.ndarray, last: bool) -> tuple[pa.RecordBatch, np.ndarray]:
        nonlocal frequent
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)][:rows.shape[1]]
        rows = rows[:, new]
        start = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][:rows.shape[1]])
        size = np.diff(np.r_[start, rows.shape[1]])
        often = (size > FREQUENT) | (rows[0, start] == frequent if frequent is not None else False)
        kept = rows[:, :0]
        if not last and len(start):
            if often[-1]:  # it stays frequent, whatever follows
                frequent = rows[0, start[-1]]
            else:
                kept, rows = rows[:, start[-1]:], rows[:, :start[-1]]
                start, size, often = start[:-1], size[:-1], often[:-1]
        sums = np.add.reduceat(mix(rows[1].view(np.uint64)), start).view(np.int64) if len(start) else start
        peers = np.repeat(np.where(often, rows[0, start], sums), size)
        many = np.repeat((size > 1) | often, size)
        columns = [peers, rows[1], rows[2], np.repeat(often, size)]
        return pa.RecordBatch.from_arrays([pa.array(c[many]) for c in columns], ["peers", "set_id", "matches", "frequent"]), kept

    for b in batches:
        out, rest = told(np.concatenate([rest, np.stack([c.to_numpy() for c in b.columns])], axis=1), last=False)
        yield out
    yield told(rest, last=True)[0]


def candidates(sets: DataFrame, lead: DataFrame, percent: int) -> DataFrame:
    """``peers`` and ``doc_id``: sets that must be compared have some ``peers`` in common."""
    size = F.col("n_shingles")
    sure = size - F.ceil(size * percent / 100)  # places that are in every prefix, after the first
    rows = (sets.where("prefix is not null").select("set_id", sure.alias("sure"), F.posexplode("prefix").alias("place", "shingle"))
            .select("shingle", "set_id", F.greatest(F.lit(1), F.col("place") - F.col("sure") + 1).cast("long").alias("matches")))
    shared = stored(rows.repartition("shingle").sortWithinPartitions("shingle", "set_id").mapInArrow(
        _shared, "peers long, set_id long, matches long, frequent boolean"), "shared-shingles")
    # A set needs one match more than it has frequent shingles in the prefix that goes with it.
    needed = shared.where("frequent").groupBy("set_id").agg(F.aggregate(
        F.array_sort(F.collect_list("matches")), F.lit(1).cast("long"),
        lambda n, at: F.when(at <= n, n + 1).otherwise(n)).alias("needed"))
    # Sets of little but frequent shingles look these up, among themselves.
    common = F.col("needed") > 1 + F.floor(size / LENGTHEN)
    wanted = F.when(F.col("frequent"), common & (F.col("matches") == 1)).otherwise(
        F.col("matches") <= F.coalesce("needed", F.lit(1)))
    return (shared.join(lead.select("set_id", "doc_id", "n_shingles").join(needed, "set_id", "left"), "set_id")
            .where(wanted).select("peers", "doc_id").distinct())


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Tables of parity bits, one a row, brought to ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, size), axis=1)


def _links(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links within one block of documents, or between two, enough to connect all that belong together.

    ``rows`` are (block, doc_id, set size, parity bits, shingles). Without
    shingles, documents that may be similar are linked.
    """
    rows = sorted(rows, key=lambda r: r[:2])
    block, ids, size = (np.array([r[i] for r in rows], np.int64) for i in range(3))
    width = np.array([len(r[3]) for r in rows])
    tables = {}
    for w in np.unique(width).tolist():  # sets of like size may have tables of neighbouring sizes
        at = np.flatnonzero((width == w) | (width == w * BIT_STEP))
        wide = {v: np.frombuffer(b"".join(rows[i][3] for i in at[width[at] == v]), np.uint8).reshape(-1, v) for v in np.unique(width[at]).tolist()}
        table = np.zeros((len(rows), w), np.uint8)
        for v, bits in wide.items():
            table[at[width[at] == v]] = _folded(bits, w)
        tables[w] = table.view(np.uint64)
    two, group, out = block[0] != block[-1], np.arange(len(rows)), []
    for i in range(1, len(rows)):
        near = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i]))
                              & ((block[:i] != block[i]) | (not two)))
        most = np.full(len(near), -1)
        for w in np.unique(np.minimum(width[near], width[i])).tolist():
            part = np.minimum(width[near], width[i]) == w
            js = near[part]
            differ = np.bitwise_count(tables[w][js] ^ tables[w][i]).sum(axis=1, dtype=np.int64)
            most[part] = (size[js] + size[i] - differ) // 2
        fits = 100 * most >= percent * (size[near] + size[i] - most)
        near = near[fits][np.argsort(-most[fits], kind="stable")]
        while len(near):
            j, near = int(near[0]), near[1:]
            if rows[i][4] is not None:
                common = np.intersect1d(rows[i][4], rows[j][4], assume_unique=True).size
                if 100 * common < percent * (size[i] + size[j] - common):
                    continue
            out.append((int(ids[i]), int(ids[j])))
            group[group == group[j]] = group[i]
            near = near[group[near] != group[i]]
    return out


def _connected(rows: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Components of the links within the groups of ``rows``, by parity bits or, if there are texts, by full sets."""
    full = "text" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, key, group, found = WordHashes(), None, [], []

        def links() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                if full:
                    sets = [shingles(t.lower().split(), hashes, shingle) for t in utf8(part.column(5))]
                    values = [(len(s), parity(s), s) for s in sets]
                else:
                    values = [(n, bits, None) for n, bits in zip(part.column(5).to_pylist(), part.column(6).to_pylist())]
                for *of, block, doc_id, value in zip(*(c.to_pylist() for c in part.columns[:5]), values):
                    if of != key:
                        found += _links(group, percent) if len(group) > 1 else []
                        key, group = of, []
                        if len(found) > 10_000:
                            yield links()
                            found = []
                    group.append((block, doc_id, *value))
        found += _links(group, percent) if len(group) > 1 else []
        yield links()

    order = ["group", "i", "j"]
    rows = rows.select(*order, "block", "doc_id", *(["text"] if full else ["n_shingles", "parity"]))
    return components(rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Each document's group of documents that are alike.

    Two documents are linked if their sets of runs of ``shingle`` words share
    ``percent`` of their union; a text with fewer words is one run. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id``
    reachable by links. Texts that are null or have no words are linked with
    nothing, nor are rows without ``doc_id``. Rows that repeat a ``doc_id`` with
    equal text get equal answers. Other columns are ignored.
    """
    sets = stored(sets_of(docs, percent, shingle), "shingle-sets")
    usable = sets.where("set_id is not null and doc_id is not null")
    # One document stands for all with an equal set.
    lead = stored(usable.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")), "distinct-sets")
    members = stored(candidates(usable, lead, percent), "candidates")
    family = _connected(in_blocks(members, "peers").join(lead.drop("set_id"), "doc_id"), percent, shingle).select("component", F.col("node").alias("doc_id"))
    joined = _connected(in_blocks(family, "component").join(texts_of(docs, family), "doc_id"), percent, shingle)
    group = lead.select("set_id", "doc_id").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_id").join(group, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read(spark, root, "documents"))
