"""Collocations against a plain version with dictionaries, over a made-up corpus."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsync.llm import collocations as C


def plain(rows, min_count, per_language, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    out = []
    for (lang, *words), a in found.items():
        if any(other[0] == lang and len(other) == 4 and len(words) == 2 and words in ([*other[1:3]], [*other[2:]])
               and 100 * n >= covered * a for other, n in found.items()):
            continue
        score, _, left, right = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                                     counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rank, result = Counter(), set()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= per_language:
            result.add((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return result


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    words = ["New", "york", "city", "of", "the", "a", "é", "naïve", "x\x0cy", "don't", "#", "tab\tbed"]
    rows = [(str(random.choice(["en", "de"])), " ".join(random.choice(words, random.integers(1, 40), p=np.arange(12, 0, -1) / 78))
             .replace("the a", "the, a")) for _ in range(150)]
    rows += [("en", "hot dog stand " * 30), ("en", "hot dog; stand"), (None, "nobody knows " * 12), ("und", "nobody knows"),
             ("fr", None), ("fr", ""), (None, " \n. "), ("en", "\U0001F600 \U0001F600 " * 11)]
    return rows + rows[:3]


@pytest.mark.parametrize("min_count,per_language,covered", [(10, 2000, 50), (3, 7, 90)])
def test_equal_to_plain_version(spark, rows, min_count, per_language, covered):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, n int").repartition(4)
    got = C.mine_collocations(docs, min_count, per_language, covered)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain(rows, min_count, per_language, covered)


def test_scores_are_exact_beyond_64_bits(spark):
    a, b = 3_000_000_000, 3_000_000_001
    row = spark.createDataFrame([(a, b, b)], "a long, l long, r long").select(C._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (b * b) == 999999


def test_words_with_one_key_are_told_apart(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "one two " * 12)], "lang string, text string")
    count = C._count_stream
    monkeypatch.setattr(C, "_count_stream", lambda docs, size, parts, seed: (
        count(docs, size, parts, seed) if seed else count(docs, size, parts, seed).withColumn("k0", F.lit(1).cast("long"))))
    words, seed = C._word_counts(docs)
    assert seed == 1 and words.select("k0").distinct().count() == 2


def test_empty_table(spark):
    assert C.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
