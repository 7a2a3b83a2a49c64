"""Preparing one snapshot of a table: clean, validate, deduplicate, fingerprint."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import row_hash
from ..functions.text import NULL_MARKER
from ..operators.clean import align_columns, apply_collapse_missing, violation_list
from ..operators.merge import last_row_wins
from ..spec import HASH_COLUMN, TableSpec

VIOLATIONS = "_violations"


@dataclass
class Prepared:
    """``flagged``: every cleaned row with its violations; ``rows``: one valid, hashed row per key."""

    flagged: DataFrame
    rows: DataFrame

    @property
    def rejects(self) -> DataFrame:
        return self.flagged.filter(F.size(VIOLATIONS) > 0)


def clean_snapshot(df: DataFrame, spec: TableSpec, order: Sequence[str] = ("line_no",),
                   keep: Sequence[str] = (), missing: str = "null") -> DataFrame:
    """Declared columns with one missing value (null or ''), plus order and kept columns."""
    extra = [c for c in (*order, *keep) if c not in spec.columns]
    aligned = align_columns(df, spec.columns, keep=extra)
    return apply_collapse_missing(aligned, spec.columns, missing)


def flag_violations(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Adds the array of (column_name, violation) the row breaks."""
    return cleaned.withColumn(VIOLATIONS, violation_list(spec, NULL_MARKER))


def dedupe_and_hash(valid: DataFrame, spec: TableSpec, order: Sequence[str] = ("line_no",),
                    keep_order: bool = False) -> DataFrame:
    """Last row wins per key (largest ``order``), then the row hash over the declared columns."""
    latest = last_row_wins(valid, spec.key, order, spec.columns)
    hashed = latest.withColumn(HASH_COLUMN, row_hash(spec.columns))
    cols = [*spec.columns, HASH_COLUMN, *(order if keep_order else ())]
    return hashed.select(*cols)


def prepare_snapshot(df: DataFrame, spec: TableSpec, order: Sequence[str] = ("line_no",),
                     missing: str = "null", keep_order: bool = False) -> Prepared:
    """Clean, validate, keep the last row per key and fingerprint one snapshot."""
    flagged = flag_violations(clean_snapshot(df, spec, order, missing=missing), spec)
    valid = flagged.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    return Prepared(flagged=flagged, rows=dedupe_and_hash(valid, spec, order, keep_order))


def prepare_snapshots(df: DataFrame, spec: TableSpec, date_col: str = "snapshot_date",
                      order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Every snapshot prepared at once: one valid, hashed row per (snapshot, key).

    Equal to preparing each snapshot on its own, in one aggregation over all of them.
    """
    flagged = flag_violations(clean_snapshot(df, spec, order, keep=[date_col]), spec)
    valid = flagged.filter(F.size(VIOLATIONS) == 0).drop(VIOLATIONS)
    latest = last_row_wins(valid, (date_col, *spec.key), order, (date_col, *spec.columns))
    return latest.withColumn(HASH_COLUMN, row_hash(spec.columns)).select(
        date_col, *spec.columns, HASH_COLUMN)
