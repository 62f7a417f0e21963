"""Text operators against brute-force versions, exact round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import json
import os
import random
import re
import zipfile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from infrascope.llm import (
    chat_format, components, decontaminate, lexicon_fingerprints, near_duplicates, packing, personal_data, repeated_runs,
    token_counts, toxicity, web_archives)

COLUMNS = "doc_id long, text string, block int, component string, n_chars long"
ODD = [None, "", " ", "\n", "one", "one", "É", "a b", "x" * 50_000, "word " * 3000, "a-b. C D\nE"]


def docs_of(spark, texts, columns=COLUMNS):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "c", None) for i, t in enumerate(texts)], columns)


def words(n, seed, vocabulary=300):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


# packing

def test_packing_keeps_every_token_once_and_pads_little(spark):
    texts = [" ".join(words(n % 3001, n)) for n in range(0, 9000, 37)] + ODD
    pieces = packing.pack_documents(docs_of(spark, texts), packing.tokenizer_file()).toPandas()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    for doc_id, found in pieces.sort_values("start").groupby("doc_id"):
        want = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END]
        assert np.frombuffer(b"".join(found.ids), "<u4").tolist() == want
        assert found.start.tolist() == [0, *np.cumsum(found.length)[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    size = pieces.groupby("sequence_id").length.sum()
    padding = sum(0 if n & (n - 1) == 0 else packing.WINDOW - n for n in size)
    assert size.max() <= packing.WINDOW and padding < 0.05 * size.sum()
    for _, found in pieces.sort_values("offset").groupby("sequence_id"):
        assert found.offset.tolist() == [0, *np.cumsum(found.length)[:-1]]


@given(st.text(alphabet="aB.,'9é \n<|>İ ", max_size=60))
@settings(max_examples=300, deadline=None)
def test_word_cache_gives_the_tokenizers_ids(text):
    tokenizer = packing.word_tokenizer(packing.tokenizer_file())
    assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == \
        tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_nnls_reaches_an_exact_solution():
    a = packing.combinations(16)
    x = np.zeros(a.shape[1])
    x[[1, 5, 9]] = 4, 7, 2
    assert np.allclose(a @ packing.nnls(a, a @ x), a @ x, atol=1e-4)


# personal data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def valid(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]


def test_personal_data_matches_the_plain_patterns(spark):
    r = random.Random(1)
    texts = ["".join(r.choice(a) for _ in range(70)) for a in ("a1.@+- ()2%_4é", "0123456789. -+") for _ in range(2000)] + ODD
    texts += ["é card 4111 1111 1111 1111, mail a.b@c.de or +1 (555) 010-0199, host 10.0.0.256 10.0.0.25"]
    found = personal_data.find_personal_data(docs_of(spark, texts)).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        want = sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(PATTERNS.items())
                      for m in re.finditer(p, text or "") if valid(kind, m[0]))
        assert [tuple(x) for x in found.base[i]] == want, text


def test_voters_that_agree_are_found_reliable():
    votes = {(1, 1, 1): 90, (-1, -1, -1): 90, (1, -1, 1): 5, (-1, 1, -1): 5}
    rate, odds = personal_data.reliabilities(votes)
    assert odds[1, 1, 1] > 0.95 and odds[-1, -1, -1] < 0.05 and rate[0][0] > rate[1][0]


def test_further_spans_need_support(spark):
    texts = [f"please call Maria, phone 555-{i % 900 + 100}-0123 now" for i in range(200)]
    found = personal_data.find_personal_data(docs_of(spark, texts)).select(F.size("further").alias("n")).toPandas()
    assert (found.n == 1).all()


def test_places_in_texts_with_very_many_matches(spark):
    text = "é a1@b.cd, " * 40_000  # made up for the test
    found = personal_data.find_personal_data(docs_of(spark, [text])).select("base.start", "base.end").first()
    assert found.start == list(range(2, len(text), 11)) and found.end == list(range(9, len(text), 11))


def test_voters_find_planted_data_and_leave_look_alikes(spark):
    """All names, numbers and keys here are invented."""
    r = random.Random(11)

    def key(n, letters="0123456789abcdef"):
        return "".join(r.choice(letters) for _ in range(n - 6)) + "1a2b3c"

    planted = {"secret": lambda: r.choice(['token = "{}"', "api_key: {}", "password={}"]).format(key(40)),
               "local_phone": lambda: f"please call Anna at {r.randrange(200, 999)}-555-{r.randrange(1000, 9999)}",
               "person_number": lambda: f"patient John, born here, {r.randrange(100, 600)}-{r.randrange(10, 99)}-{r.randrange(1000, 9999)}",
               "name": lambda: f"signed, Dr. {r.choice(personal_data.FIRST_NAMES)} Bergh"}
    alike = [lambda: "commit " + key(40), lambda: "see https://x.example/some/long/path/of/page-12-of-a-manual",
             lambda: f"order {r.randrange(0, 200):03}-555-{r.randrange(1000, 9999)}", lambda: f"part 000-{r.randrange(10, 99)}-{r.randrange(1000, 9999)}"]
    rows = [(k, f()) for _ in range(60) for k, f in planted.items()] + [(None, f()) for _ in range(60) for f in alike]
    docs = docs_of(spark, [" ".join(words(5, i)) + " " + t + " " + " ".join(words(5, -i)) for i, (_, t) in enumerate(rows)])
    found = {x.doc_id: {s.kind for s in x.further} for x in personal_data.find_personal_data(docs).collect()}
    right = sum(k in found[i] for i, (k, _) in enumerate(rows) if k)
    wrong = sum(bool(found[i]) for i, (k, _) in enumerate(rows) if not k)
    assert right >= 0.95 * 240 and wrong <= 0.05 * (right + wrong), (right, wrong)


# fingerprints

def test_fingerprints_follow_the_share_of_common_terms(spark):
    base = [" ".join(words(300, i, 3000)) for i in range(60)]
    known = lexicon_fingerprints.lexicon(docs_of(spark, base), (0.0, 0.5))
    texts = [x for t in base for x in (t, t + " added", t[:len(t) // 2] + " ".join(words(150, t, 3000)))] + ODD
    found = lexicon_fingerprints.with_fingerprints(docs_of(spark, texts), known, {"text": "print"}).toPandas().sort_values("doc_id")["print"].tolist()
    same, close, half = (lexicon_fingerprints.likeness(found[0:180:3], x) for x in (found[0:180:3], found[1:180:3], found[2:180:3]))
    other = lexicon_fingerprints.likeness(found[0:177:3], found[3:180:3])
    assert (same == 1).all() and close.mean() > 0.8 > half.mean() > 3 * other.mean()
    assert found[180] == found[181] == "0" * len(found[181]) and found[184] == found[185]


def test_fingerprints_of_long_texts_tell_edited_from_unrelated():
    known, hashes = np.full(lexicon_fingerprints.SLOTS // 8, 255, np.uint8), lexicon_fingerprints.TermHashes()

    def prints(start, changed):
        texts = [" ".join(f"t{i}x{n if n >= changed else -n}" for n in range(start, start + 6000)) for i in range(40)]
        return [lexicon_fingerprints.fingerprint(lexicon_fingerprints.terms(t.replace("-", "changed").encode(), hashes), known) for t in texts]

    own, edited, other = prints(1, 0), prints(1, 2000), prints(10_000, 0)
    near = lexicon_fingerprints.likeness(own, edited)
    assert near.mean() > 0.3 and (near > 0).mean() > 0.9 and lexicon_fingerprints.likeness(own, other).mean() < 0.05


# benchmark passages

def plain_passages(text, items, window=10):
    def split(t):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    found, hit, ids = split(text), set(), set()
    for item, t in items:
        w = split(t)
        for k in {min(window, len(w))} - {0}:
            windows = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)}
            for i in range(len(found) - k + 1):
                if tuple(found[i:i + k]) in windows:
                    hit.update(range(i, i + k))
                    ids.add(item)
    return len(found), len(hit), sorted(ids)


def test_passages_match_brute_force_with_short_and_repeating_items(spark):
    r = random.Random(3)
    items = [(i, " ".join(r.choice("ab") for _ in range(r.choice([1, 4, 9, 10, 14, 30])))) for i in range(3, 25)]
    items += [(1, None), (2, "-"), (None, "x y"), (30, "É é")]
    texts = [" ".join(r.choice(["a", "b", "b.", "C"][:r.choice([2, 4])]) for _ in range(40)) for _ in range(150)] + ODD
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(docs_of(spark, texts), table).toPandas().set_index("doc_id")
    real = [(i, t) for i, t in items if i is not None and t]
    for i, text in enumerate(texts):
        row = found.loc[i]
        assert (row.n_words, row.n_hit, list(row.item_ids)) == plain_passages(text, real), text


def test_large_item_sets_are_looked_up_whole(spark, monkeypatch):
    r = random.Random(8)
    items = [(i, " ".join(words(r.choice([3, 12, 90]), i, 50))) for i in range(12)]
    texts = [" ".join(words(20, i, 50) + t.split()[:40] + words(5, i, 50)) for i, t in items] + [items[2][1], items[2][1]] + ODD
    table = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontaminate.cut_passages(docs_of(spark, texts), table).collect())
    monkeypatch.setattr(decontaminate, "MAX_ITEM_WORDS", 100)
    found = decontaminate.find_passages(docs_of(spark, texts), table).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        assert (found.n_words[i], found.n_hit[i], list(found.item_ids[i])) == plain_passages(text, items), text
    assert sorted(decontaminate.cut_passages(docs_of(spark, texts), table).collect()) == whole


def test_cut_passages_removes_hits_and_keeps_clean_rows(spark):
    item = " ".join(words(12, 5))
    texts = ["Before it. " + item + " after it, and " + " ".join(words(30, 6)), item, "clean text"] + ODD
    kept = decontaminate.cut_passages(docs_of(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    found = {r.doc_id: r.text for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "block", "component", "n_chars"]
    assert found[0] == "Before it.  after it, and " + " ".join(words(30, 6)) and 1 not in found
    assert [found[i] for i in range(2, len(texts))] == texts[2:]


# token counts

def test_token_counts_match_greedy_splitting(spark):
    counter = token_counts.piece_counter(token_counts.vocabulary_file())
    import base64
    with open(token_counts.vocabulary_file(), "rb") as f:
        vocabulary = {base64.b64decode(line.split()[0]) for line in f}

    def greedy(word):
        word, n = b" " + word, 0
        while word:
            word, n = word[next(k for k in range(len(word), 0, -1) if word[:k] in vocabulary):], n + 1
        return n

    r = random.Random(2)
    texts = ["".join(r.choice("aeinrst unthe.é9") for _ in range(300)) for _ in range(40)] + ODD[:8]
    found = token_counts.count_tokens(docs_of(spark, texts), token_counts.vocabulary_file()).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        split = (text or "").encode().split()
        assert (found.n_words[i], found.n_tokens[i]) == (len(split), sum(map(greedy, split)))
    assert counter[b"the"] == 1


# chat

@given(st.text(alphabet="<|>/s[INST]\\x\n", max_size=40), st.text(alphabet="<|>user\\", max_size=10))
@settings(max_examples=500, deadline=None)
def test_chat_turns_read_back_exactly(text, role):
    template = chat_format.Template()
    parts = template.segments(role, text)
    assert template.read_turn("".join(t for t, _ in parts)) == (role, text)
    assert not any(c in parts[1][0] for c in template.controls)


def test_chat_flags_order_and_loss(spark):
    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 1, "assistant", None), (2, 0, "assistant", "a"), (2, 1, None, "?"), (None, None, "user", "")]
    found = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).toPandas()
    assert len(found) == len(rows)
    first = found[found.conv_id == 1]
    assert first.valid.all() and [s["text"] for x in first.segments for s in x if s["loss"]] == ["a"]
    assert not found[found.conv_id == 2].valid.any() and found[found.conv_id == 2].position.tolist() == [0, 1, 2]
    with pytest.raises(ValueError):
        chat_format.Template(controls=("a\\",))


# near duplicates

def plain_components(texts, percent=80):
    def shingled(t):
        w = "".join(c.lower() if c.isascii() else c for c in t or "").encode().split()
        return set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    sets, group = [shingled(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    return [len(s) for s in sets], group


def test_near_duplicates_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    r, texts = random.Random(4), list(ODD)
    for seed in range(3):
        base = words(60, seed)
        for _ in range(50):
            copy = list(base)
            for _ in range(r.randrange(7)):
                copy[r.randrange(60)] = f"new{r.randrange(999)}"
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicates(docs_of(spark, texts)).toPandas().sort_values("doc_id")
    size, group = plain_components(texts)
    assert found.n_shingles.tolist() == size and found.component_id.tolist() == group
    assert found.kept.tolist() == [i == g for i, g in enumerate(group)]
    kept = near_duplicates.drop_near_duplicates(docs_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_corpus_keeps_documents_that_share_pairs_but_few_longer_runs(spark):
    base = words(60, 1, 10**6)
    changed = [f"new{i}" if i in (15, 30, 45) else w for i, w in enumerate(base)]
    docs = docs_of(spark, [" ".join(base), " ".join(changed), " ".join(base)])
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 1]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.sql("select 500L, 400L union all select 7L, 7L"))
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(200)} | {400: 400, 500: 400}


# repeated runs

def plain_cut(texts):
    seen, out, size = set(), [], repeated_runs.RUN_WORDS
    for text in texts:
        found, cut = text.encode().split(), set()
        for i in range(len(found) - size + 1):
            run = tuple(found[i:i + size])
            cut |= set(range(i, i + size)) if run in seen else set()
            seen.add(run)
        pieces = re.findall(rb"\S+\s*", text.encode())
        lead = b"" if 0 in cut else text.encode()[:len(text.encode()) - len(b"".join(pieces))]
        out.append((lead + b"".join(x for i, x in enumerate(pieces) if i not in cut)).decode())
    return out


def test_repeated_runs_match_brute_force(spark):
    r = random.Random(5)
    sentences = [" ".join(words(r.randrange(1, 15), i)).capitalize() + r.choice([".", "", "!"]) for i in range(25)]
    texts = [r.choice(["\n", " "]).join(r.choice(sentences) for _ in range(r.randrange(1, 40))) for _ in range(120)]
    texts += [x for x in ODD if x is not None]
    found = repeated_runs.cut_repeated_runs(docs_of(spark, [*texts, None])).toPandas().sort_values("doc_id")
    assert found.text.tolist()[:-1] == plain_cut(texts) and found.text.tolist()[-1] is None


def test_repeated_passages_are_cut_to_their_last_word(spark):
    def sentences(sizes, seed):
        return " ".join(" ".join(words(n, seed + i, 10**6)).capitalize() + "." for i, n in enumerate(sizes))

    tail, inside = sentences([20, 10, 10, 8], 100), " ".join(sentences([30, 15, 30], 200).split()[12:-12])
    texts = [f"{tail} {inside} first", f"Before. {tail} After.", f"Own words {inside} go on here."]
    found = {r.doc_id: r.text for r in repeated_runs.cut_repeated_runs(docs_of(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "Before. After.", 2: "Own words go on here."}


def test_documents_that_are_all_repeats_can_be_dropped(spark):
    text = " ".join(words(90, 1))
    docs = docs_of(spark, [text, text, None, "", " ", "short", "short", text + " and more"])
    kept = repeated_runs.cut_repeated_runs(docs, drop_emptied=True)
    assert {r.doc_id: r.text for r in kept.collect()} == {0: text, 2: None, 3: "", 4: " ", 5: "short", 6: "short", 7: "and more"}
    assert repeated_runs.cut_repeated_runs(docs).count() == 8


# toxicity

def test_toxicity_chain_on_held_out_documents(spark):
    r, rows = random.Random(6), []
    for i in range(900):
        toxic = i % 5 == 0
        text = words(80, i, 2000)
        for w in r.sample(["idiot", "clown", "pathetic", "scum", "grumpfish", "grumpfing"], 3) if toxic else ():
            text.insert(r.randrange(80), w)
        rows.append((i, " ".join(text), int(toxic)))
    docs = docs_of(spark, [t for _, t, _ in rows] + ODD)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:600]] + [(None, 1), (5, None)], "doc_id long, toxic int")
    chain = toxicity.train(docs, labels)
    found = toxicity.predict(docs, chain).toPandas().set_index("doc_id")
    right = [found.rejected[i] == bool(t) for i, _, t in rows[600:]]
    assert np.mean(right) > 0.97 and not found.rejected[900:].any()
    assert toxicity.drop_toxic(docs, chain).count() == (~found.rejected).sum()
    assert not toxicity.predict(docs, toxicity.train(docs, labels.limit(0))).where("rejected").count()


def test_toxic_kinds_follow_the_words_that_occur_together():
    r = random.Random(2)
    families = [["scum", "trash", "clown"], ["grump", "snork", "blarg"]]  # made-up insults of two languages
    toxic = np.arange(600) % 4 == 0
    texts = [words(20, i) + (r.sample(families[i % 8 // 4], 2) if bad else []) for i, bad in enumerate(toxic)]
    place = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    pairs = np.array([(i, place[w]) for i, t in enumerate(texts) for w in set(t)])
    kinds = toxicity.toxic_kinds(pairs[:, 0], pairs[:, 1], len(place), toxic)
    assert not kinds[~toxic].any() and (kinds[toxic].sum(axis=1) == 1).all()
    assert (kinds[0::8] == kinds[0]).all() and (kinds[4::8] == kinds[4]).all() and (kinds[0] != kinds[4]).all()
    assert not toxicity.toxic_kinds(pairs[:, 0], pairs[:, 1], len(place), np.zeros(600, bool)).any()


# web archives

def test_archives_are_valid_and_read_back(spark, tmp_path):
    page = "<p>" + "é" * 60 + "</p>"
    rows = [(3, "http://a", page), (1, "http://b\r\nX: y", page), (2, None, page), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    archives = web_archives.write_archives(pages, str(tmp_path / "a")).cache()
    found = web_archives.read_archives(archives).toPandas().set_index("page_id").sort_index()
    assert found.record_type.tolist() == ["response", "revisit", "revisit", "response", "response", "response"]
    assert found.refers_to.dropna().tolist() == [1, 1] and found.payload_bytes.tolist() == [127, 127, 127, 0, 5, 5]
    assert found.payload_digest[1] == found.payload_digest[3]
    for name in os.listdir(tmp_path / "a"):
        with zipfile.ZipFile(tmp_path / "a" / name) as z:  # another reader agrees on members and checksums
            assert z.testzip() is None and set(z.namelist()) == {web_archives.DATA, web_archives.INDEX}
            assert all(json.loads(x)["length"] > 0 for x in z.read(web_archives.INDEX).splitlines())


def test_reader_takes_plain_zip_files(tmp_path):
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as z:
        z.comment = b"a comment"
        z.writestr("a", b"abc")
        z.writestr("b", b"packed", compress_type=zipfile.ZIP_DEFLATED)
    reader = web_archives.ArchiveReader(str(tmp_path / "x.zip"))
    start, size = reader.members["a"]
    assert reader._read(start, size) == b"abc" and "b" not in reader.members


def test_empty_tables(spark):
    docs, items = docs_of(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(docs, packing.tokenizer_file()).count() == 0
    assert personal_data.find_personal_data(docs).count() == 0
    assert decontaminate.find_passages(docs, items).count() == decontaminate.cut_passages(docs, items).count() == 0
    assert token_counts.count_tokens(docs, token_counts.vocabulary_file()).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == near_duplicates.drop_near_duplicates(docs).count() == 0
    assert repeated_runs.cut_repeated_runs(docs).count() == 0
    known = lexicon_fingerprints.lexicon(docs)
    assert lexicon_fingerprints.with_fingerprints(docs, known, {"text": "print"}).count() == 0
    assert toxicity.predict(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


# the pipeline

def test_pipeline_packs_each_group_of_copies_once(spark, tmp_path):
    """All texts are made up. No sequence may hold a document that a stage has emptied."""
    base = [" ".join(words(120, i, 10**6)) for i in range(12)]
    changed = [" ".join([*t.split()[:60], "other", *t.split()[61:]]) for t in base[:4]]
    passage = " ".join(words(30, "asked", 10**6))
    texts = [*base, *base[:6], *changed, "short clean text", base[11] + " " + passage]
    docs_of(spark, texts).select("doc_id", "text", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    size = pieces.groupby("doc_id").length.sum()
    assert set(range(12)) <= set(size.index) and not set(range(12, 18)) & set(size.index) and 22 in size.index
    assert (size > 1).all()
