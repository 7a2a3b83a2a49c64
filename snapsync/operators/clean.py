"""Cell cleaning and constraint checks for string snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import NULL_MARKER, collapse_missing, is_missing
from ..spec import TableSpec

NULL_KEY = "null_key"
TOO_LONG = "too_long"


def align_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Declared columns in declared order (absent ones as null strings), then ``keep``."""
    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    return df.select(*cols, *keep)


def apply_collapse_missing(df: DataFrame, columns: Sequence[str], missing: str = "null",
                           sentinel: str = NULL_MARKER) -> DataFrame:
    """Store one missing value: null, empty and the marker become null (or '')."""
    return df.withColumns({c: collapse_missing(c, missing, sentinel) for c in columns})


def _constraint_checks(spec: TableSpec, sentinel: str | None) -> list[tuple[str, str, Column]]:
    """(column, violation, condition) for every constraint of the spec."""
    out = []
    for k in spec.key:
        cond = is_missing(k, sentinel) if sentinel is not None else F.col(k).isNull()
        out.append((k, NULL_KEY, cond))
    for c in spec.columns:
        if c in spec.widths:
            out.append((c, TOO_LONG, F.coalesce(F.length(c) > F.lit(spec.widths[c]), F.lit(False))))
        if c in spec.byte_widths:
            out.append((c, TOO_LONG,
                        F.coalesce(F.octet_length(c) > F.lit(spec.byte_widths[c]), F.lit(False))))
    return out


def violation_list(spec: TableSpec, sentinel: str | None = NULL_MARKER) -> Column:
    """Array of (column_name, violation) structs for the row's broken constraints; empty if none."""
    items = F.array(*[
        F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation")))
        for c, v, cond in _constraint_checks(spec, sentinel)
    ])
    return F.filter(items, lambda x: x.isNotNull())


def constraint_violations(df: DataFrame, spec: TableSpec, id_columns: Sequence[str],
                          sentinel: str | None = NULL_MARKER) -> DataFrame:
    """One row per violating cell: ``id_columns``, column_name, violation.

    Keys count as missing when null, empty or exactly the marker; widths are
    characters, or UTF-8 bytes for byte-limited columns.
    """
    return (df.select(*id_columns, F.explode(violation_list(spec, sentinel)).alias("v"))
              .select(*id_columns, "v.column_name", "v.violation"))
