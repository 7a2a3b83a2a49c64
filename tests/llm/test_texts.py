"""Operators on texts against plain versions in Python, over small made-up tables with odd rows."""

from __future__ import annotations

import io
import os
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapsync.llm import (fingerprints, language_model, mixing, ngram_join, packing, quality_model, quality_rules,
                          recurrent, token_counts, toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string, row string"


def words_of(text):
    return WORD.findall(text or "")


def lower(text):
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, nulls, empty and long texts, a repeated row and a repeated id."""
    random = np.random.default_rng(5)
    vocabulary = ["".join(random.choice(list("abcdefghé"), random.integers(2, 7))) for _ in range(400)]
    out = []
    for i in range(60):
        text = " ".join(random.choice(vocabulary, random.integers(1, 120)))
        out.append((i, text.capitalize(), "xx", f"s{i % 3}", "x", "y"))
    for i in range(60, 90):  # near copies
        words = out[i % 7][1].split()
        words[len(words) // 2] = "other"
        out.append((i, " ".join(words), "xx", "s0", "x", "y"))
    out += [(100, None, None, None, None, None), (101, "", "xx", "s1", "x", "y"), (102, " \n\t ", "xx", None, "x", "y"),
            (103, "one", "xx", "s2", "x", "y"), (104, "one", "xx", "s2", "x", "y"),
            (105, "\U0001F600 <b>&\n<b>&\n  x" * 9, "yy", "s1", "x", "y"),
            (106, " ".join(random.choice(vocabulary, 9000)), "xx", "s1", "x", "y"), out[3], out[3]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def components(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(lower(text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {(i, len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("cell_rows", [1000, 2, 1])
def test_near_duplicates_equal_brute_force(docs, rows, cell_rows):
    found = ngram_join.link_documents(docs, ngram_join.Rule(4, 85), cell_rows=cell_rows)
    assert {tuple(r) for r in found.collect()} == components(rows, 4, 85)


def test_one_document_of_each_group_stays(docs, rows):
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in components(rows, 5, 80)})


def test_copy_without_id_hides_no_links(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " end")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in ngram_join.link_documents(docs).collect()}
    assert found == {None: None, 1: 1, 2: 1}


def test_different_texts_under_one_id_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abc"]
    rows = [(7, texts[0]), (7, texts[1]), (8, texts[1] + " end"), (None, texts[2]), (None, texts[2])]
    kept = ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(7, texts[0]), (7, texts[1]), (None, texts[2])} and kept.count() == 3


def test_linked_sets_of_distant_sizes_share_a_key():
    shingles = np.random.default_rng(1).integers(0, 1 << 63, 18).astype(np.uint64)
    for percent, size, order in product((60, 30, 80), (18,), (0, 1 << 62, 0x5555 << 40)):
        size = -(-percent * size // 100)
        # Whatever the order of all keys, the first ones of both sets have one in common.
        chosen = [np.concatenate([np.sort(keys ^ np.uint64(order))[:enough]
                                  for keys, enough in ngram_join.group_keys(s, percent)])
                  for s in (shingles, shingles[:size])]
        assert np.intersect1d(*chosen).size


def test_quality_counts(docs, rows):
    def plain(text):
        text = text or ""
        w, lines = words_of(text), [x for x in text.split("\n") if words_of(x)]
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w))

    found = quality_rules.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed")
    assert sorted(map(tuple, found.collect())) == sorted((r[0], *plain(r[1])) for r in rows)
    assert quality_rules.without_poor(docs).columns == docs.columns


def test_rare_languages_are_no_reference_for_themselves(spark):
    # Made-up texts: plain ones in two invented languages, and noise full of symbols or without common words.
    random = np.random.default_rng(3)

    def text(letters, n=150, end=""):
        own = np.random.default_rng(len(letters))
        common = ["".join(own.choice(list(letters), 4)) for _ in range(30)]
        return " ".join(random.choice(common) + end for _ in range(n)) + "."

    def salad(n=150):
        return " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(n))

    plain = [(i, text("abcdefgh"), "aa") for i in range(40)]
    odd = [(100, text("abcdefgh", end="$$%%"), "q1"), (101, text("abcdefgh", end="$$%%"), "aa"),
           (102, text("abcdefgh", end="$$%%"), None), (103, salad(), "aa"), (104, salad(), None)]
    good = [(200, text("жзийклмнопр"), "q2"), (201, text("abcdefgh"), None)]
    docs = spark.createDataFrame(plain + odd + good, "doc_id long, text string, lang string")
    want = {r[0] for r in plain + good}
    assert {r.doc_id for r in quality_rules.judge(docs).filter("kept").collect()} == want
    assert {r.doc_id for r in quality_rules.without_poor(docs).collect()} == want


def test_fingerprints(docs, rows):
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, rows_per_task=10).collect()}
    assert found[103].fingerprint == found[104].fingerprint
    assert found[100].n_chars == 0 and found[106].n_chars == len(dict((r[0], r[1]) for r in rows)[106])
    a, b = fingerprints.PrefixHashes(["the same start, then A"]), fingerprints.PrefixHashes(["the same start, then B"])
    n = fingerprints.common_extension(a, np.array([0]), b, np.array([0]), np.array([22]))
    assert n.tolist() == [21]


def test_packing_loses_nothing(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(path), []
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(i, k // 2048, k, len(ids[k:k + 2048]), zlib.crc32(ids[k:k + 2048].tobytes()))
                 for k in range(0, len(ids), 2048)]
    got = packing.pack_documents(docs, path).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 2048


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "").ids)) for r in rows)
    got = token_counts.count_tokens(docs, path)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == want


def test_mix_keeps_near_its_targets(docs):
    mixed = mixing.mix_sources(docs, block_words=8).withColumn("taken", mixing.words_taken())
    for r in mixed.groupBy("source_no").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"),
                                            F.max("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 24 and r.taken <= 3 * r["size"]
    texts = mixing.mixed_texts(docs, block_words=8)
    assert texts.columns == docs.columns
    assert sum(len(words_of(r.text)) for r in texts.collect()) == mixed.agg(F.sum("taken")).first()[0]


def test_runs_join_neighbouring_blocks():
    def block(first, last, *turns):
        return {"first": first, "last": last, "uses": [{"turn": t, "shard": 0} for t in turns]}

    assert mixing.runs_by_pass([block(0, 4, 0), block(4, 9, 0, 1), block(12, 15, 0)]) == [(0, 9), (4, 9), (12, 15)]


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "x" * 1200), (2, "http://b.example/", "x" * 1200), (3, None, None), (4, "u", "x"),
             (5, "u", "x"), (6, "u", "é" * 500), (7, "u", "é" * 500)]
    found = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "response", None), (5, "response", None),
        (6, "revisit", 7), (7, "response", None)}
    out = io.BytesIO()
    record = warc.record_bytes(9, "u", b"body", bytes.fromhex("02083f4579e08a612425c0c1a17ee47add783b94"), None)
    assert warc.write_archive(out, iter([(9, record)])) == 1
    assert [r["payload"] for r in warc.read_archive(out, len(out.getvalue()))] == [b"body"]


def test_model_beats_counts_and_carries_its_state():
    random = np.random.default_rng(0)
    ids = np.tile(np.array([3, 7, 1, 9, 2, 0]), 3000)  # a text that repeats is easy to foretell
    bounds = np.arange(0, len(ids) + 1, 60)
    weights = recurrent.initial_weights(np.bincount(ids, minlength=recurrent.START))
    before = recurrent.log_probabilities(weights, ids, bounds).mean()
    trainer = recurrent.Trainer(weights)
    for _ in range(10):
        trainer.learn(ids, bounds)
    after = recurrent.log_probabilities(weights, ids, bounds)
    assert after.mean() > before / 2
    order = random.integers(0, recurrent.N_COMMON, 200)
    alone = recurrent.log_probabilities(weights, order[50:], np.array([0, 150]))
    together = recurrent.log_probabilities(weights, order, np.array([0, 50, 200]))
    assert np.allclose(alone, together[50:], atol=1e-4)


def test_language_model_counts(docs, rows):
    def held(i):
        return zlib.crc32(str(i).encode()) % 7 == 2

    tokens = [(i, [*words_of(lower(t)), "\n"]) for i, t, *_ in rows]
    counts = Counter(w for i, ws in tokens if not held(i) for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i, held(i), len(ws), sum(counts[w] > 0 for w in ws), n,
                   sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws)) for i, ws in tokens)
    got = sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
                 for r in language_model.score_documents(docs).collect())
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert np.allclose([g[5] for g in got], [w[5] for w in want], atol=1e-3)


@pytest.mark.parametrize("score", [quality_model.score_quality, toxicity.score_toxicity])
def test_classifiers_learn_held_out_rows(spark, score):
    # Made-up texts: one invented word marks the label.
    rows = [(i, ("zorgle " if i % 2 else "plain ") * 3 + f"text number {i} of many") for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, mark int")
    found = score(docs, labels, label_col="mark").collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.held_out and r.doc_id < 1000]
    assert sum(r.predicted == r.doc_id % 2 for r in tested) >= 0.95 * len(tested)


def test_what_is_called_toxic_is_dropped(spark):
    # Made-up texts: two in five with the invented word are labelled toxic, so it scores about 0.4.
    rows = [(i, "zorgle zorgle zorgle" if i % 2 else "plain plain plain") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2 and i // 2 % 5 < 2)) for i, _ in rows], "doc_id long, toxic int")
    assert {r.doc_id % 2 for r in toxicity.score_toxicity(docs, labels).filter("predicted = 1").collect()} == {1}
    assert {r.doc_id % 2 for r in toxicity.without_toxic(docs, labels).collect()} == {0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    folder = os.environ["TOKENIZER_DIR"]
    for out in (ngram_join.link_documents(docs), ngram_join.one_of_each(docs), quality_rules.judge(docs),
                fingerprints.fingerprint_edits(docs), mixing.mix_sources(docs), mixing.mixed_texts(docs),
                packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")),
                token_counts.count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json")),
                toxicity.score_toxicity(docs, labels), toxicity.without_toxic(docs, labels),
                quality_model.score_quality(docs, labels), language_model.score_documents(docs),
                warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))):
        assert out.count() == 0


def test_scores_of_nothing():
    assert len(toxicity.scorer(toxicity.learn(pa.array([], pa.string()), np.zeros(0, int)))(pa.array(["a", None]))) == 2
