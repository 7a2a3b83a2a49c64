"""The stages from documents to packed sequences, one after another."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from snapsync.llm import mixing, packing


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_dir, monkeypatch, scale):
    folder = os.path.join(data_dir, scale)
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    seen = []

    def recorded(stage):
        def run(spark, docs, folder):
            assert docs.columns == columns
            seen.append(docs.collect())
            return stage(spark, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, recorded(f)) for n, f in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder).collect()
    given, good, clean, single, mixed = seen
    # The first three stages only take rows away.
    for before, after in zip((given, good, clean), (good, clean, single), strict=True):
        assert 0 < len(after) < len(before) or after == before
        assert {tuple(r) for r in after} <= {tuple(r) for r in before}
    texts = [r.text for r in single if r.text and re.search(r"[^\x20\x09-\x0D]", r.text)]
    assert len(texts) == len(set(texts))  # no copies are left
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in single}
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed}
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048


def test_no_documents_give_no_sequences(spark, data_dir, tmp_path):
    given = os.path.join(data_dir, "sf0.001")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{given}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_tasks_pack_several_groups():
    batches = [pa.record_batch([pa.array(range(n, n + size))], names=["i"]) for n, size in ((0, 5), (5, 0), (5, 12), (17, 1))]
    groups = [g["i"].to_pylist() for g in packing._groups(iter(batches), 5)]
    assert groups == [list(range(0, 5)), list(range(5, 10)), list(range(10, 15)), list(range(15, 18))]
    assert list(packing._groups(iter([]), 5)) == []


def test_slots_use_every_block_once_a_pass(spark):
    shards = np.array([[7, 3], [0, 6], [4, 0]])
    rows = mixing._slots(spark, shards, np.array([5, 9]), seed=3, step=2).collect()
    assert len(rows) == len(set(rows)) == shards.sum()
    uses = defaultdict(list)
    for r in rows:
        uses[r.source_no, r.turn].append(r.block)
    assert {k: len(v) for k, v in uses.items()} == {(0, 0): 5, (0, 1): 5, (0, 2): 1, (1, 0): 9}
    assert all(len(v) == len(set(v)) for v in uses.values())
