"""Similar documents, periodic runs and fill-in-middle texts against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from infrascope.llm import fill_in_middle, periodic_runs, prefix_join

COLUMNS = "doc_id long, text string, set_id int, n_shingles string, runs string, form int"
ODD = [None, "", " ", "\n", "one", "one", "É", "a b", "x" * 50_000, "word " * 3000, "A b.\tC\x0bD e f"]


def docs_of(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "c", None, 1) for i, t in enumerate(texts)], COLUMNS)


def words(n, seed, vocabulary=300):
    r = random.Random(str(seed))
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def changed(text, n, seed):
    r = random.Random(str(seed))
    out = list(text)
    for _ in range(n):
        out[r.randrange(len(out))] = f"new{r.randrange(10**9)}"
    return out


# similar documents

def sets_by_hand(texts, size=5):
    out = []
    for t in texts:
        w = (t or "").encode().lower().split()
        k = min(size, len(w))
        out.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    return out


def groups_by_hand(texts, percent=80):
    sets = sets_by_hand(texts)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    passage, texts = words(60, "passage"), list(ODD)
    for i in range(60):
        own = words(40 + 7 * i, i, 5000)
        texts.append(" ".join(own))
        texts += [" ".join(changed(own, 1 + i * k // 30, (i, k))) for k in range(1, 4)]  # near the limit on both sides
    for i in range(120):  # more documents than a frequent shingle has, which share little else
        texts.append(" ".join(words(20 + i, ("b", i), 5000) + passage + words(20 + i, ("c", i), 5000)))
    for i in range(70):  # near copies of a text, and documents that are mostly the passage
        texts.append(" ".join(changed(words(200, "copied"), i % 6, ("d", i))))
        texts.append(" ".join(passage + words(i % 9, ("e", i))))
    texts += texts[-100:-60] + ["ONE two three four", "one TWO three four"]
    found = prefix_join.similar_documents(docs_of(spark, texts)).toPandas().sort_values("doc_id")
    assert found.n_shingles.tolist() == [len(s) for s in sets_by_hand(texts)]
    assert found.component_id.tolist() == groups_by_hand(texts)


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    from infrascope.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    base = words(100, "base", 5000)
    texts = [" ".join(changed(base, i % 4, i)) for i in range(90)] + [" ".join(words(50, ("o", i), 5000)) for i in range(10)]
    found = prefix_join.similar_documents(docs_of(spark, texts)).toPandas().sort_values("doc_id")
    assert found.component_id.tolist() == groups_by_hand(texts)


def test_parity_bits_bound_what_sets_share():
    r = np.random.default_rng(1)
    for n in (10, 1000, 2100, 40_000):
        both, one, two = (np.unique(r.integers(0, 2**63, k, dtype=np.uint64)) for k in (n, n // 9, n // 8))
        a, b = np.union1d(both, one), np.union1d(both, two)
        linked = prefix_join._links([(0, 1, len(a), prefix_join.parity(a), None), (0, 2, len(b), prefix_join.parity(b), None)], 80)
        assert linked == [(2, 1)]


# periodic runs

def runs_by_hand(text):
    """All maximal runs, trying every period and keeping the smallest."""
    n, found = len(text), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            if text[i] != text[i + q]:
                i += 1
                continue
            start = i
            while i + q < n and text[i] == text[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), max_size=6), st.integers(1, 9), st.integers(4, 9))
@settings(max_examples=200, deadline=None)
def test_runs_equal_a_search_of_every_period(texts, period, times):
    texts = [*texts, *[t + t[:period] * times + t[3:] for t in texts]]
    assert periodic_runs.runs_of(texts) == [runs_by_hand(t) for t in texts]


@pytest.mark.parametrize("period", [1, 2, 3, 63, 64, 65, 700])
def test_long_runs_among_other_words(period):
    phrase = [str(i).encode() for i in range(period)]
    text = [b"before", *phrase * 5, *phrase[:period // 2], b"after"]
    length = 5 * period + period // 2
    assert periodic_runs.runs_of([[b"x"] * 9, text, [], text]) == [[(0, 9, 1)], *[[(1, length, period)] if length >= 6 else [], []] * 2][:4]


def test_transform_counts_mismatches():
    r = np.random.default_rng(2)
    for size in (1, 2, 8, 64):
        blocks, windows = r.integers(0, 5, (7, size)).astype(np.uint64), r.integers(0, 5, (7, 2 * size)).astype(np.uint64)
        want = [[((b.astype(int) - w[d:d + size].astype(int)) ** 2).sum() for d in range(size)] for b, w in zip(blocks, windows)]
        assert periodic_runs.mismatches(blocks, windows).tolist() == want


def test_periodic_runs_of_odd_documents(spark):
    texts = [*ODD, "say it " * 5 + "now", "no no no no no no"]
    found = periodic_runs.periodic_runs(docs_of(spark, texts)).toPandas().sort_values("doc_id")
    for text, n, runs, collapsed in zip(texts, found.n_words, found.runs, found.collapsed):
        w = (text or "").encode().split()
        want = runs_by_hand(w) if len(w) < 100 else [(0, 3000, 1)]
        assert n == len(w) and [tuple(r) for r in runs] == want
        gone = {i for s, length, q in want for i in range(s + q, s + length)}
        assert collapsed.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)


# fill-in-middle texts

def test_middles_are_moved_and_restored(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "STEP", 7)
    texts = [*ODD, "has a <P> mark", "<", "<P", *["é<ü€" * (i % 9) + "z" * (i % 4) for i in range(150)]]
    made = fill_in_middle.with_restored(fill_in_middle.fill_in_middle(docs_of(spark, texts))).toPandas().sort_values("doc_id")
    forms = set()
    for r in made.itertuples():
        text = texts[r.doc_id] or ""
        assert r.restored == text and r.n_chars == len(text)
        one, two, three, four = fill_in_middle.draws(r.doc_id, 1)
        plain = not text or "<P>" in text or three % 100 >= 90
        assert r.form == ("plain" if plain else "spm" if four % 100 < 20 else "psm")
        forms.add(r.form)
        if plain:
            assert r.text == text and np.isnan(r.prefix_chars) and np.isnan(r.middle_chars)
            continue
        low, high = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        assert (r.prefix_chars, r.middle_chars) == (low, high - low)
        assert r.text == (f"<S>{suffix}<P>{prefix}<M>{middle}" if r.form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("job", [prefix_join.similar_documents, periodic_runs.periodic_runs, fill_in_middle.fill_in_middle])
def test_empty_tables_and_missing_ids(spark, job):
    assert job(docs_of(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f g"), (None, None), (5, "a b c d e f g"), (5, "a b c d e f g")], "doc_id long, text string")
    found = job(rows).toPandas()
    assert len(found) == 4 and found.doc_id.isna().sum() == 2
    if "component_id" in found:
        assert found.component_id.dropna().tolist() == [5, 5]
