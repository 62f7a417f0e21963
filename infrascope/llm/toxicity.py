"""Toxicity categories predicted by a chain of linear models.

The categories are kinds of toxic documents, learned from those labelled toxic,
and at last being toxic at all. They are predicted one after the other. Each
model sees which words and word beginnings a document has, so that forms of a
known word count too, and the probabilities of the categories before its own.
While training, those probabilities come from models that have not seen the
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infrascope.llm.common import LOWER_ALNUM, read, utf8

SAMPLE = 6000  # labelled documents that the models are fitted on
FOLDS = 3
CHI2 = 16
REJECT = 0.5  # probability of being toxic from which a document is rejected
KINDS = 2  # of toxic documents, told apart before the last category


def features(text: bytes) -> set[bytes]:
    """The distinct words of a text, and their beginnings marked by a star."""
    words = set(text.translate(LOWER_ALNUM).split())
    return words | {w[:4] + b"*" for w in words if len(w) > 4}


@dataclass
class Chain:
    """Fitted models: a column of word weights, an intercept and weights of earlier links for each category."""

    names: list[str]
    words: dict[bytes, int]
    weights: np.ndarray  # words x categories
    bias: np.ndarray
    earlier: np.ndarray  # categories x categories, lower triangle

    def scores(self, text: bytes) -> np.ndarray:
        known = self.words
        at = [known[w] for w in features(text) if w in known]
        z, p = self.weights[at].sum(axis=0) + self.bias, np.zeros(len(self.names))
        for k in range(len(p)):
            p[k] = 1 / (1 + np.exp(-np.clip(z[k] + self.earlier[k] @ p, -30, 30)))
        return p


def association(row: np.ndarray, col: np.ndarray, n_words: int, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chi-squared of each word with y, and whether the word is more frequent where y is true."""
    n, n1, c = len(y), y.sum(), np.bincount(col, minlength=n_words)
    c1 = np.bincount(col, y[row], n_words)
    return n * (c1 * n - c * n1) ** 2 / np.maximum(1.0 * c * (n - c) * n1 * (n - n1), 1), c1 * n > c * n1


def toxic_kinds(row: np.ndarray, col: np.ndarray, n_words: int, toxic: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Deal the toxic documents to KINDS kinds by the toxic words that they share.

    A mixture of word probabilities, fitted by expectation and maximisation. The
    kinds start from the most telling words, each of which is least often
    together with those before it. Returns a column of 0 and 1 for each kind;
    documents that aren't toxic have none.
    """
    chi2, more = association(row, col, n_words, toxic.astype(float))
    telling = np.flatnonzero((chi2 >= CHI2) & more)
    out, at = np.zeros((len(toxic), KINDS), bool), np.flatnonzero(toxic)
    if len(telling) < KINDS:
        return out
    telling = telling[np.argsort(-chi2[telling], kind="stable")][:200]
    place = np.full(n_words, -1)
    place[telling] = np.arange(len(telling))
    has = np.zeros((len(toxic), len(telling)))
    use = place[col] >= 0
    has[row[use], place[col[use]]] = 1
    has = has[at]
    together = has.T @ has / np.maximum(has.sum(axis=0), 1)
    first = [0]
    while len(first) < KINDS:
        shared = together[first].max(axis=0)
        shared[first] = np.inf
        first.append(int(shared.argmin()))
    share = has[:, first] + 0.1
    for _ in range(rounds):
        share /= share.sum(axis=1, keepdims=True)
        p = (share.T @ has + 0.5) / (share.sum(axis=0)[:, None] + 1)
        z = has @ np.log(p).T + (1 - has) @ np.log(1 - p).T + np.log(share.mean(axis=0) + 1e-9)
        share = np.exp(z - z.max(axis=1, keepdims=True))
    out[at, share.argmax(axis=1)] = has.any(axis=1)
    return out


def fit_linear(row: np.ndarray, col: np.ndarray, n_words: int, dense: np.ndarray, y: np.ndarray,
               steps: int = 60, decay: float = 2e-3) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on word presence (row, col pairs) and dense columns, by Adam.

    Only words that go with y beyond doubt get a weight (chi-squared of at least CHI2).
    """
    use = association(row, col, n_words, y)[0][col] >= CHI2
    row, col = row[use], col[use]
    size = n_words + dense.shape[1] + 1
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    for t in range(1, steps + 1):
        z = np.bincount(row, w[col], len(y)) + dense @ w[n_words:-1] + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        slope = np.r_[np.bincount(col, error[row], n_words), dense.T @ error, error.sum()]
        slope[:-1] += decay * w[:-1] / 10
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.2 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-5)
    return w[:n_words], w[n_words:-1], float(w[-1])


def fit_chain(words: list[bytes], toxic: np.ndarray, names: list[str]) -> Chain:
    """Fit the categories in the order of ``names``: the kinds of toxic documents, then ``toxic`` itself.

    ``words`` has each document's features, joined by blanks.
    """
    seen: dict[bytes, int] = {}
    hits = [np.array([seen.setdefault(w, len(seen)) for w in found.split()], np.int32) for found in words]
    row, col = np.repeat(np.arange(len(words)), [len(h) for h in hits]), np.concatenate(hits).astype(np.int64)
    often = np.bincount(col, minlength=len(seen)) >= 3
    known = {w: i for i, w in enumerate(w for w, use in zip(seen, often) if use)}
    row, col = row[often[col]], (np.cumsum(often) - 1)[col[often[col]]]
    labels = np.column_stack([toxic_kinds(row, col, len(known), toxic), toxic])
    fold, k = np.arange(len(words)) % FOLDS, len(names)
    weights, bias, earlier, held_out = np.zeros((len(known), k)), np.zeros(k), np.zeros((k, k)), np.zeros((len(words), k))
    for c in range(k):
        dense, y = held_out[:, :c], labels[:, c].astype(float)
        for f in range(FOLDS if c + 1 < k else 0):
            train = fold != f
            place, use = np.cumsum(train) - 1, train[row]
            w, d, b = fit_linear(place[row[use]], col[use], len(known), dense[train], y[train])
            z = np.bincount(row, w[col], len(words)) + dense @ d + b
            held_out[~train, c] = 1 / (1 + np.exp(-np.clip(z[~train], -30, 30)))
        weights[:, c], earlier[c, :c], bias[c] = fit_linear(row, col, len(known), dense, y)
    return Chain(names, known, weights, bias, earlier)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Fit the chain on up to ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored, as
    are documents without text. Without any labelled document the chain calls
    everything even odds below rejection.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(_word_sets, "doc_id long, toxic int, words binary")
            .collect())
    names = [*(f"kind_{k + 1}" for k in range(KINDS)), "toxic"]
    if not rows:
        return Chain(names, {}, np.zeros((0, len(names))), np.full(len(names), -1.0), np.zeros((len(names),) * 2))
    rows = sorted(rows, key=lambda r: (r.doc_id, r.words))
    words = [bytes(r.words) for r in rows]
    return fit_chain(words, np.array([r.toxic for r in rows], bool), names)


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = [b" ".join(features(t)) for t in utf8(b.column(2))]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.binary())], ["doc_id", "toxic", "words"])


def predict(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probability of each category per document, and whether the document is rejected.

    Null and empty texts get the probabilities of a text without known words.
    Each row is answered on its own; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p = np.array([sent.value.scores(t) for t in utf8(b.column(1))]).reshape(-1, len(chain_names))
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c) for c in p.T)], ["doc_id", *chain_names])

    chain_names = chain.names
    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{n} double" for n in chain_names))
    return out.withColumn("rejected", F.col(chain_names[-1]) >= REJECT)


def drop_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    sent, at = docs.sparkSession.sparkContext.broadcast(chain), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array([sent.value.scores(t)[-1] < REJECT for t in utf8(b.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a chain fitted on the labelled ones."""
    docs = read(spark, root, "documents")
    return predict(docs, train(docs, read(spark, root, "labels")))
