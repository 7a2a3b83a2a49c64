"""Token files: exact round trips over small made-up tables, and blocks that notice damage."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapsync.llm import token_files as T

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n,vocabulary", [(1, 1), (31, 1), (100, 3), (20_000, 40_000), (300_000, 500)])
def test_codes_decode_to_the_same_ids(n, vocabulary):
    random = np.random.default_rng(n)
    ids = (vocabulary * random.random(n) ** 3).astype(np.uint32) * 7
    table = T.Frequencies.of(ids)
    assert table.shares.sum() == 1 << table.bits and table.shares.min() >= 1
    states, words, starts, steps = T.encode(ids, table)
    slots = T.slot_tokens(table)
    assert np.array_equal(T.decode(states, words, starts, steps, table, slots)[:n], ids)
    # From its checkpoint on, a section decodes without the others.
    last = T.decode(states[-1:], words, starts[-1:], steps, table, slots)
    done = (len(states) - 1) * steps * T.LANES
    assert np.array_equal(last[:n - done], ids[done:])
    if n == 300_000:
        p = np.unique(ids, return_counts=True)[1] / n
        assert 32 * len(words) < 1.02 * n * -(p * np.log2(p)).sum()  # close to the entropy


def test_damaged_block_is_refused():
    ids = np.arange(50, dtype="<u4")
    table = T.Frequencies.of(ids)
    block = T.block_bytes([7, None], [ids[:20].tobytes(), ids[20:].tobytes()], table)
    doc_ids, lengths, tokens = T.read_block(block, table, T.slot_tokens(table))
    assert doc_ids.to_pylist() == [7, None] and lengths.tolist() == [20, 30] and np.array_equal(tokens, ids)
    with pytest.raises(ValueError, match="checksum"):
        T.read_block(block[:-1] + bytes([block[-1] ^ 1]), table, T.slot_tokens(table))


def test_documents_come_back_in_order(spark, monkeypatch):
    # Made-up texts, with odd rows: no id, no text, a repeated row and id, a special string, a long text.
    rows = [(i * 37 % 200, f"Text number {i}: {'word ' * (i % 9)}{i * i}") for i in range(200)]
    rows += [(None, "no id"), (-5, None), (300, ""), (7, "again"), (7, "again"), (301, "<|endoftext|> aé \U0001F600"),
             (302, "long " * 30_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, start string, ids int").repartition(5)
    monkeypatch.setattr(T, "BLOCK_TOKENS", 300)
    got = T.archive_tokens(docs, TOKENIZER).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = {(i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in rows}
    assert len(got) == len(rows) and {(r.doc_id, bytes(r.ids)) for r in got} == expected
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1].tolist()]
    assert T.archive_tokens(docs.filter(F.lit(False)), TOKENIZER).collect() == []


def test_digests_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = T.archived_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(first) == (1, 0, 1, zlib.crc32(b"\2\0\0\0"))
    assert (second.doc_id, second.start, second.n_tokens) == (2, 1, 3)
