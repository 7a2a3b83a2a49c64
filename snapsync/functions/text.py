"""Scalar string functions for snapshot cells and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file's null marker: a backslash followed by N.
NULL_MARKER = "\\N"

# Collation used where the stored tables compare text: case and accents ignored.
CI_AI = "UNICODE_CI_AI"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: str | Column, sentinel: str = NULL_MARKER) -> Column:
    """A cell that is exactly the marker becomes null; everything else stays."""
    v = _col(c)
    return F.when(v == F.lit(sentinel), F.lit(None).cast("string")).otherwise(v)


def collapse_missing(c: str | Column, missing: str = "null", sentinel: str = NULL_MARKER) -> Column:
    """Null, empty and the null marker become one value: null, or '' with ``missing='empty'``."""
    v = _col(c)
    is_missing = v.isNull() | (v == F.lit("")) | (v == F.lit(sentinel))
    if missing == "null":
        return F.when(is_missing, F.lit(None).cast("string")).otherwise(v)
    if missing == "empty":
        return F.when(is_missing, F.lit("")).otherwise(v)
    raise ValueError(f"missing must be 'null' or 'empty', not {missing!r}")


def is_missing(c: str | Column, sentinel: str = NULL_MARKER) -> Column:
    v = _col(c)
    return v.isNull() | (v == F.lit("")) | (v == F.lit(sentinel))


def clean_list(c: str | Column, sentinel: str = NULL_MARKER) -> Column:
    """Remove every null marker from a list and trim spaces at both ends."""
    return F.trim(F.replace(_col(c), F.lit(sentinel), F.lit("")))


def nth_token(c: str | Column, n: int, sep: str = ",") -> Column:
    """Piece ``n`` (1-based) of a list, trimmed; the last piece when the list is shorter.

    Empty pieces count as places.  A null list gives null.
    """
    inner = F.substring_index(_col(c), sep, n)
    return F.trim(F.substring_index(inner, sep, -1))


def list_pieces(c: str | Column, max_tokens: int | None = None, sep: str = ",",
                sentinel: str = NULL_MARKER) -> Column:
    """The cleaned list split at ``sep``, capped at ``max_tokens`` places (no cap for ``None``)."""
    pieces = F.split(clean_list(c, sentinel), sep, -1)
    if max_tokens is not None:
        pieces = F.slice(pieces, 1, max_tokens)
    return pieces


def collated(c: str | Column, collation: str | None = CI_AI) -> Column:
    """The value under a collation, for grouping and joins; unchanged when ``collation`` is None."""
    v = _col(c)
    return v if collation is None else F.collate(v, collation)
