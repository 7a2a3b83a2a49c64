"""Dropping rows of a table by a verdict on their values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_where(docs: DataFrame, verdict: Callable[..., np.ndarray], *columns: str) -> DataFrame:
    """The rows of ``docs`` whose values in ``columns`` get a true verdict, with all their columns as they are."""
    at = [docs.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdict(*map(batch.column, at)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores after it, that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
