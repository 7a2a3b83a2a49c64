"""Token alignment against a plain version that looks at every pair of tokens, over small made-up tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from snapsync.llm.alignment import align_tokens, byte_alphabet, last_of_group

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with odd spaces, special strings, rare characters, a space mark of the piece model, and copies.
TEXTS = ["The quick brown fox, jumped!", "unbelievable misspelllings overr there", " leading and  double ", "a\n b\t\tc   d",
         "<|endoftext|> <s> </s>", "\U0001F600 naïve 한글 ｆﬁ", "a ▁ b", "\x00\x1f \x85", " ", "", None,
         "word " * 300, "The quick brown fox, jumped!", "x" * 2000]


def plain(texts):
    """Per text its two id lists, groups as (A ids, B ids) and links, found by comparing all byte ranges."""
    first = Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    to_byte = byte_alphabet()
    out = []
    for text in texts:
        a = b = []
        if text:
            found = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(to_byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
            b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
                 for i in second.encode(text) for p in [second.id_to_piece(i)]]
            if not b"".join(s for _, s in a) == b"".join(s for _, s in b) == (" " + text).encode():
                a = b = []

        def ranges(tokens):
            at, spans = 0, []
            for i, s in tokens:
                spans.append((i, at, at + len(s)))
                at += len(s)
            return spans
        a, b = ranges(a), ranges(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, _, e in a if low < e <= high], [i for i, _, e in b if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        out.append((len(a), len(b), groups, links))
    return out


@pytest.mark.parametrize("known_pairs", [1 << 20, 40, 0])
def test_alignment_equals_plain_version(spark, known_pairs):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n int")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs.repartition(3), BYTE_LEVEL, PIECES, known_pairs=known_pairs).collect()}
    expected = plain(TEXTS)
    counts = Counter(link for *_, links in expected for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(highest.get(j, 0), n)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert got[i] == (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                          sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if n_a else ""), TEXTS[i]
    assert got[6][:2] == (0, 0)  # its space mark is no space


def test_long_chains_end_in_their_last_token():
    # Tokens of 2 bytes on both sides, one byte apart: one group of 2,001 tokens.
    a, b = np.append(np.arange(1, 2000, 2), 2000), np.arange(2, 2001, 2)
    assert set(last_of_group(a, b).tolist()) == {len(b) - 1}


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert align_tokens(spark.createDataFrame([], schema), BYTE_LEVEL, PIECES).collect() == []
    once, twice = (align_tokens(spark.createDataFrame([(None, "some text")] * n, schema), BYTE_LEVEL, PIECES).collect() for n in (1, 2))
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].doc_id is None
    assert twice[0].count_sum == 2 * once[0].count_sum
