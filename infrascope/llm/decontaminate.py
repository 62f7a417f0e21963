"""Find and cut passages of test items out of training documents.

The words of all items form one generalised suffix automaton. A document's
words are streamed through it; at each word the automaton knows the longest
run of words ending there that also occurs in an item. Runs as long as the
window are hits.

Items too many for one automaton are dealt to groups with one each. Then a
single scan finds the passages worth looking up, and each goes to the groups
that share a run of words with it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import LOWER_ALNUM, digest_of, mix, read, stored, utf8
from infrascope.llm.near_duplicates import PAGE, WordHashes
from infrascope.llm.repeated_runs import maybe_in

WINDOW = 10  # consecutive words
MAX_ITEM_WORDS = 200_000  # in one automaton, which a task holds whole
TABLE_BITS = 1 << 27  # of the table that tells which runs of words may be in an item
PARTS = 8  # tasks that share the passages to look up in one group of items
MAX_COVERAGE = 0.8  # a document with a larger share of hit words is dropped

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class ItemAutomaton:
    """Suffix automaton of several word sequences.

    A window is ``window`` consecutive words of an item. An item with fewer
    words is one window as a whole; an item without words is none.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # The state that holds the last `window` words of each longer state.
        self.tail = [0] * len(self.link)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for v in order:
            if self.length[v] >= window:
                up = self.link[v]
                self.tail[v] = self.tail[up] if self.length[up] >= window else v
        self.items: dict[int, set[int]] = {}
        whole: dict[int, list[tuple[int, int]]] = {}
        for item, words in items:
            state = 0
            for i, w in enumerate(words, 1):
                state = self.next[state][w]
                if i >= window:
                    self.items.setdefault(self.tail[state], set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
        # Short items that end where a state ends, its own and its suffixes'.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for v in order if whole else []:
            if found := whole.get(v, []) + self.short.get(self.link[v], []):
                self.short[v] = found
        self.least = min([window] + [n for found in whole.values() for n, _ in found])

    def _extend(self, last: int, w: bytes) -> int:
        nxt, link, length = self.next, self.link, self.length
        if (q := nxt[last].get(w)) is not None and length[q] == length[last] + 1:
            return q
        new = None
        if q is None:
            new = self._state({}, 0, length[last] + 1)
            while last >= 0 and w not in nxt[last]:
                nxt[last][w] = new
                last = link[last]
            if last < 0:
                return new
            q = nxt[last][w]
            if length[q] == length[last] + 1:
                link[new] = q
                return new
        copy = self._state(dict(nxt[q]), link[q], length[last] + 1)
        link[q] = copy
        while last >= 0 and nxt[last].get(w) == q:
            nxt[last][w] = copy
            last = link[last]
        if new is None:
            return copy
        link[new] = copy
        return new

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Ranges of hit words [start, end), merged and in order, and the items that occur."""
        nxt, link, length, window, least = self.next, self.link, self.length, self.window, self.least
        root, state, n = nxt[0], 0, 0
        spans: list[list[int]] = []
        items: set[int] = set()
        for i, w in enumerate(words, 1):
            to = nxt[state].get(w)
            if to is None:
                if w not in root:
                    state = n = 0
                    continue
                while to is None:
                    state = link[state]
                    to = nxt[state].get(w)
                n = length[state]
            state, n = to, n + 1
            if n < least:
                continue
            size = 0
            if n >= window:
                size = window
                items |= self.items.get(self.tail[state], items)
            for k, item in self.short.get(state, ()):
                if k <= n:
                    size = max(size, k)
                    items.add(item)
            if size:
                while spans and spans[-1][0] >= i - size:
                    spans.pop()
                if spans and spans[-1][1] >= i - size:
                    spans[-1][1] = i
                else:
                    spans.append([i - size, i])
        return spans, items


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, bytes], ...], window: int) -> ItemAutomaton:
    return ItemAutomaton([(i, t.split()) for i, t in items], window)


def _pieces(items: DataFrame, window: int, most: int) -> DataFrame:
    """The items' words in pieces of at most ``most`` words, or a window if that is more.

    Neighbouring pieces overlap so that every window of an item is in one of them.
    """
    most = max(most, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for item, text in zip(b.column(0).to_pylist(), utf8(b.column(1))):
                words = text.translate(LOWER_ALNUM).split()
                for at in range(0, max(1, len(words) - window + 1), most - window + 1):
                    piece = words[at:at + most]
                    out.append((item, b" ".join(piece), len(piece)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], k) for i, k in enumerate((pa.int64(), pa.binary(), pa.int64()))],
                ["item_id", "words", "n_words"])

    return (items.where("item_id is not null and text is not null")
            .select(F.col("item_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "item_id long, words binary, n_words long").where("n_words > 0").distinct())


Hits = tuple[list[list[int]], set[int]]


def _words(texts: Iterable[bytes], n: list[int]) -> Iterator[list[bytes]]:
    """Each text's words, one text at a time; their number is added to ``n``."""
    for text in texts:
        words = text.split()
        n.append(len(words))
        yield words


def _runs_of(words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the lengths, the hashes of all runs of as many words, by their first word."""
    found = np.zeros(len(words), np.uint64)
    for n in range(1, min(max(lengths), len(words)) + 1):
        found = found[:len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:]
        if n in lengths:
            yield n, mix(found + np.uint64(n))


def _hashed(words: list[bytes], hashes: WordHashes) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _item_runs(pieces: DataFrame, window: int) -> DataFrame:
    """Hashes of the items' windows, and the groups of items that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            for group, text in zip(b.column(0).to_pylist(), utf8(b.column(1))):
                words = text.split()
                for _, found in _runs_of(_hashed(words, hashes), [min(window, len(words))]):
                    found = np.unique(found).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), group, np.int64)), pa.array(found)], ["group", "run"])

    return pieces.select("group", "words").mapInArrow(run, "group long, run long").distinct()


def _run_table(runs: DataFrame) -> np.ndarray:
    """A table of TABLE_BITS bits in which every run sets two. Its size is the same for any number of runs."""
    half = F.array(F.col("run"), F.shiftrightunsigned("run", 32))
    slots = runs.select(F.explode(half).alias("half")).select(F.col("half").bitwiseAND(TABLE_BITS - 1).alias("slot"))
    rows = (slots.select(F.floor(F.col("slot") / PAGE).alias("page"), (F.col("slot") % PAGE).alias("bit"))
            .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = np.zeros((TABLE_BITS // PAGE, PAGE // 8), np.uint8)
    for r in rows:
        table[r.page] = np.frombuffer(r.bits, np.uint8)
    return table.reshape(-1)


def _candidates(texts: DataFrame, runs: DataFrame, lengths: list[int]) -> DataFrame:
    """The passages of each text that may be in an item, with the hashes of their runs.

    Every occurrence of a window is inside one of the passages.
    """
    sent = texts.sparkSession.sparkContext.broadcast(_run_table(runs))

    def listed(run: np.ndarray) -> np.ndarray:
        low, high = ((x & np.uint64(TABLE_BITS - 1)).astype(np.int64) for x in (run, run >> np.uint64(32)))
        return (sent.value[low >> 3] >> (low & 7) & sent.value[high >> 3] >> (high & 7) & 1).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for b in batches:
            out = []
            for key, text in zip(b.column(0).to_pylist(), utf8(b.column(1))):
                words = text.translate(LOWER_ALNUM).split()
                change, runs = np.zeros(len(words) + 1, np.int64), []
                for n, found in _runs_of(_hashed(words, hashes), lengths):
                    at = np.flatnonzero(listed(found))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n, -1)
                    runs.append(found[at])
                edge = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
                if edge:
                    out.append((key, edge[::2], [b" ".join(words[s:e]) for s, e in zip(edge[::2], edge[1::2])],
                                np.unique(np.concatenate(runs)).astype(np.int64)))
            kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                                             ["__key", "starts", "passages", "runs"])

    return texts.mapInArrow(run, "__key string, starts array<long>, passages array<binary>, runs array<long>")


def _looked_up(texts: DataFrame, pieces: DataFrame, groups: int, window: int) -> DataFrame:
    """The hits of texts (``__key``, ``text``) in any number of items, as ``__key`` and ``__hits``.

    The texts are read once. A table of fixed size leaves the passages that may
    be in an item. Each goes to the groups of items that share a run with it,
    where the group's automaton decides. No more than one group is in a task,
    and PARTS tasks share the passages of each.
    """
    group = F.pmod(F.xxhash64("item_id", "words"), F.lit(groups))
    pieces = stored(pieces.withColumn("group", group), "items")
    runs = stored(_item_runs(pieces, window), "item-runs")
    lengths = [r[0] for r in pieces.select(F.least("n_words", F.lit(window))).distinct().collect()]  # up to `window`
    found = stored(_candidates(texts, runs, lengths).dropDuplicates(["__key"]), "candidates")
    asked = found.select("__key", F.explode("runs").alias("run")).join(runs, "run").select("__key", "group").distinct()
    rows = found.join(asked, "__key").select(
        "group", F.pmod(F.xxhash64("__key"), F.lit(PARTS)).alias("part"), F.lit(None).cast("long").alias("item_id"),
        "__key", "starts", "passages")
    items = pieces.select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"), "item_id",
        F.lit(None).cast("string").alias("__key"), F.lit(None).cast("array<long>").alias("starts"), F.array("words").alias("passages"))

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, listed, automaton = None, [], None
        for b in batches:
            out = []
            for group, part, item, key, starts, passages in zip(*(c.to_pylist() for c in b.columns)):
                if (group, part) != place:
                    place, listed, automaton = (group, part), [], None
                if key is None:  # the items come first
                    listed.append((item, passages[0].split()))
                    continue
                automaton = automaton or ItemAutomaton(listed, window)
                spans, ids = [], set()
                for start, passage in zip(starts, passages):
                    hit, of = automaton.scan(passage.split())
                    spans += [[start + s, start + e] for s, e in hit]
                    ids |= of
                if spans:
                    out.append((key, spans, sorted(ids)))
            kinds = [pa.string(), pa.list_(pa.list_(pa.int64())), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["__key", "spans", "ids"])

    hits = (items.unionByName(rows).repartition("group", "part").sortWithinPartitions("group", "part", F.col("__key").asc_nulls_first())
            .mapInArrow(lookup, "__key string, spans array<array<long>>, ids array<long>"))
    return stored(hits.groupBy("__key").agg(F.struct(
        F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("ids")).alias("ids")).alias("__hits")), "hits")


def _searched(docs: DataFrame, items: DataFrame,
              window: int) -> tuple[DataFrame, Callable[[pa.RecordBatch, Iterator[list[bytes]]], Iterator[Hits]]]:
    """The documents, and a function from a batch of them and its words to each row's ranges and items.

    Items of up to MAX_ITEM_WORDS words go to every task and are looked up on
    the way. More are looked up beforehand, and what they find comes in a last
    column; only documents with hits are shuffled for it. Equal texts have
    equal hits, so a text's digest is its key.
    """
    pieces = _pieces(items, window, MAX_ITEM_WORDS // 10)
    groups = -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // MAX_ITEM_WORDS)
    if groups <= 1:
        rows = pieces.select("item_id", "words").collect()
        sent = items.sparkSession.sparkContext.broadcast(tuple(sorted((i, bytes(w)) for i, w in rows)))
        return docs, lambda b, texts: map(_automaton(sent.value, window).scan, texts)

    key = F.sha2("text", 256)
    hits = _looked_up(docs.where("text is not null").select(key.alias("__key"), "text"), pieces, groups, window)
    short = F.xxhash64("__key").alias("doc_id")
    marked = maybe_in(docs.select(F.struct("*").alias("row"), key.alias("__key")).select("row", "__key", short), hits.select(short))
    others = marked.where("not __listed").select("row.*", F.lit(None).cast(hits.schema["__hits"].dataType).alias("__hits"))

    def joined(b: pa.RecordBatch, texts: Iterator[list[bytes]]) -> Iterator[Hits]:
        for x, _ in zip(b.column(b.num_columns - 1).to_pylist(), texts):
            yield (_merged(x["spans"]), set(x["ids"])) if x else ([], set())

    return others.union(marked.where("__listed").join(hits, "__key", "left").select("row.*", "__hits")), joined


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its number of words, of hit words, and the items found in it.

    Words are runs of ASCII letters and digits, in lower case, and of all other
    characters beyond ASCII. Null and empty texts have no words. Rows are
    answered one by one, so repeated rows and null ids are kept as they are;
    items without id or text, and repeated items, change nothing. Other columns
    are ignored. Items of any number are looked up in all documents.
    """
    docs, hits = _searched(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n: list[int] = []
            lower = (text.translate(LOWER_ALNUM) for text in utf8(b.column(1)))
            out = [(sum(e - s for s, e in spans), sorted(ids)) for spans, ids in hits(b, _words(lower, n))]
            hit, ids = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(hit, pa.int64()), pa.array(ids, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "n_hit", "item_ids"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_hit long, item_ids array<long>")


def cut_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without the passages found in them, in their own columns.

    Hit words and what stands between them are cut out of ``text``. Documents
    whose share of hit words exceeds ``max_coverage`` are left out. ``n_chars``,
    if there, follows the new text. All other rows and columns stay.
    """
    at, names = docs.columns.index("text"), docs.columns
    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = docs.schema
    searched, hits = _searched(docs, items, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, keep, changed, n = b.column(at).to_pylist(), [], False, []
            lower = [text.translate(LOWER_ALNUM) for text in utf8(b.column(at))]
            for k, (spans, _) in enumerate(hits(b, _words(lower, n))):
                keep.append(sum(e - s for s, e in spans) <= max_coverage * n[k])
                if spans and keep[-1]:
                    text, places = texts[k].encode(), [m.span() for m in WORD.finditer(lower[k])]
                    for s, e in reversed(spans):
                        text = text[:places[s][0]] + text[places[e - 1][1]:]
                    texts[k], changed = text.decode(), True
            b = b.select(range(len(names)))
            if changed:
                b = b.set_column(at, b.schema.field(at), pa.array(texts, b.schema.field(at).type))
            yield b.filter(pa.array(keep, pa.bool_()))

    out = searched.mapInArrow(run, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) \
        if "n_chars" in names else out


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark: words, hit words and items found."""
    found = find_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    ids = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        digest_of(ids).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
