"""Quality rules with many languages: the same distances as over dense histograms, in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from snapsync.llm import quality_rules as Q
from snapsync.llm.textarrays import span_hashes, text_slices, words

LANGUAGES, COMMON = 60, 100


def made_up_references(vocabulary):
    shares = np.random.default_rng(1).random((LANGUAGES, len(vocabulary) + 1)) ** 8
    shares[:, :-1] *= np.random.default_rng(2).random((LANGUAGES, len(vocabulary))) < 0.1
    classes = np.full((LANGUAGES, Q.N_CLASSES), 1 / Q.N_CLASSES)
    return Q.References([f"l{i:02}" for i in range(LANGUAGES)], classes, vocabulary, shares / shares.sum(axis=1, keepdims=True))


def dense(found, hashes, references):
    """One column per common word of any language, and one for all others."""
    width = len(references.vocabulary) + 1
    column = np.minimum(np.searchsorted(references.vocabulary, hashes), width - 2)
    column[references.vocabulary[column] != hashes] = width - 1
    out = np.zeros((len(found.counts), width))
    np.add.at(out, (found.texts(), column), 1)
    return out


def test_distances_and_memory():
    random = np.random.default_rng(4)
    names = [f"w{i}" for i in range(9000)]
    column = pa.array([" ".join(random.choice(names, random.integers(0, 40))) for _ in range(10_000)])
    texts, = text_slices(column, 1 << 24)
    found = words(texts)
    hashes = span_hashes(texts.data, found.starts, found.ends)
    references = made_up_references(np.unique(hashes)[:LANGUAGES * COMMON])
    own = random.integers(-2, LANGUAGES, len(column))
    some, = text_slices(column[:300])
    part = words(some)
    part_hashes = span_hashes(some.data, part.starts, part.ends)
    expected = Q.distances(dense(part, part_hashes, references), references.words, own[:300])
    tracemalloc.start()
    got = Q.measure(texts, own, references, Q.Limits())["word_distance"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(got[:300], expected)
    assert peak < 120_000_000, peak
