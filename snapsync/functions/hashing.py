"""Row canonicalisation and the XXH64 row fingerprint, as JVM-side expressions.

The fingerprint is standard XXH64 with seed 0 over the UTF-8 bytes of the
canonical row text.  Spark's ``xxhash64`` uses seed 42 and chains its
arguments (each argument's hash seeds the next), so hashing the 64-bit value
``SEED_RESET`` first yields 0, and the canonical string that follows is then
hashed with seed 0.  No Python UDF is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit separator placed between values in the canonical text.
SEPARATOR = "\x1f"

# A long whose Spark xxhash64 (seed 42) is 0, turning the next argument's hash into seed-0 XXH64.
SEED_RESET = -365884300664092260


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_row(columns: Sequence[str | Column], sentinel: str | None = None) -> Column:
    """All values joined by U+001F; a null (or the null marker, when given) contributes ''."""
    parts = []
    for c in columns:
        v = _col(c)
        if sentinel is not None:
            v = F.when(v == F.lit(sentinel), F.lit("")).otherwise(v)
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws(SEPARATOR, *parts)


def xxh64(text: Column) -> Column:
    """Seed-0 XXH64 of a string's UTF-8 bytes as a signed 64-bit integer."""
    return F.xxhash64(F.lit(SEED_RESET), text)


def hash_hex(h: Column) -> Column:
    """A 64-bit hash (long) or 8-byte digest (binary) as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(h), 16, "0"))


def hex_to_digest(hex_text: Column) -> Column:
    """16 hex digits to the 8-byte big-endian digest."""
    return F.unhex(hex_text)


def row_hash(columns: Sequence[str | Column], sentinel: str | None = None) -> Column:
    """The 8-byte big-endian XXH64 digest of the canonical row."""
    return hex_to_digest(hash_hex(xxh64(canonical_row(columns, sentinel))))


def row_hash_hex(columns: Sequence[str | Column], sentinel: str | None = None) -> Column:
    """The row fingerprint as 16 lower-case hex digits."""
    return hash_hex(xxh64(canonical_row(columns, sentinel)))
