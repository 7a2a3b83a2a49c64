"""Hashing and finding the words of long texts: right for every byte, in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from snapsync.llm.language_model import Vocabulary
from snapsync.llm.textarrays import span_hashes, text_slices, words


def test_hashes_depend_on_the_bytes_alone_and_take_little_memory():
    random = np.random.default_rng(3)
    names = [f"w{i}" + "é" * (i % 9) for i in range(3000)] + ["x" * 5000]
    drawn = random.integers(0, len(names), 100_000)
    texts, = text_slices(pa.array([" ".join(names[i] for i in drawn)]))
    found = words(texts)
    tracemalloc.start()
    hashes = span_hashes(texts.data, found.starts, found.ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    alone = {}
    for i in np.unique(drawn):
        word = np.frombuffer(names[i].encode(), np.uint8)
        alone[i] = span_hashes(word, np.array([0]), np.array([len(word)]))[0]
    assert len(set(alone.values())) == len(alone)
    assert hashes.tolist() == [alone[i] for i in drawn]
    assert peak < 20 * len(texts.data), peak / len(texts.data)


def test_frequent_words_are_found_by_their_hash():
    random = np.random.default_rng(3)
    # Made-up hashes: spread evenly, close together, and at both ends of the range.
    known = np.unique(np.concatenate([random.integers(-1 << 63, (1 << 63) - 1, 5000), np.arange(-40, 40),
                                      [-1 << 63, (1 << 63) - 2]]))
    zeros = np.zeros(len(known), np.int64)
    vocabulary = Vocabulary(known, zeros, zeros, 0, 0, 0, zeros, zeros)
    asked = np.concatenate([known, known + 1, random.integers(-1 << 63, (1 << 63) - 1, 5000)])
    places = {h: i for i, h in enumerate(known.tolist())}
    assert vocabulary.find(asked).tolist() == [places.get(h, len(known)) for h in asked.tolist()]
    nothing = np.zeros(0, np.int64)
    assert Vocabulary(nothing, nothing, nothing, 0, 0, 0, nothing, nothing).find(asked[:3]).tolist() == [0, 0, 0]
