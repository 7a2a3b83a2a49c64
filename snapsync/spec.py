"""Declarative description of keyed snapshot tables and their list columns.

A ``TableSpec`` is the single place that names a table's columns, key and
width limits.  Every operator reads its column lists from a spec, so the
library works for any keyed table; the IMDb tables are only a preset
(``snapsync.presets``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

HASH_COLUMN = "row_hash"


@dataclass(frozen=True)
class TableSpec:
    """A keyed table whose cells are all strings.

    ``columns`` is the declared order, which is also the hash order; the key
    columns lead.  ``widths`` limits a column to that many characters and
    ``byte_widths`` to that many UTF-8 bytes (for long text columns).
    ``dataset`` is the base name of the snapshot file (``title.basics``).
    """

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    byte_widths: dict[str, int] = field(default_factory=dict)
    dataset: str | None = None

    def __post_init__(self):
        missing = [k for k in self.key if k not in self.columns]
        if missing:
            raise ValueError(f"{self.name}: key columns {missing} are not declared")

    @property
    def values(self) -> tuple[str, ...]:
        """Declared columns that are not part of the key."""
        return tuple(c for c in self.columns if c not in self.key)

    def source_schema(self) -> T.StructType:
        """All declared columns as nullable strings, as they come from a file."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])

    def stored_schema(self) -> T.StructType:
        """Declared columns plus the 8-byte row hash, as kept in the store."""
        return T.StructType(
            [T.StructField(c, T.StringType(), c not in self.key) for c in self.columns]
            + [T.StructField(HASH_COLUMN, T.BinaryType(), False)]
        )


@dataclass(frozen=True)
class ListSpec:
    """A multi-valued (comma-separated) column normalized into a bridge table.

    With ``dimension`` set, distinct tokens get stable integer ids in a
    dimension table (``id_column``, ``name_column``) and the bridge holds
    (owner key, id) pairs; tokens are matched ignoring case and accents when
    ``collation`` is set.  Without a dimension the bridge holds the tokens
    themselves, compared as binary strings, under ``token_column``.
    ``max_tokens`` keeps only the first places of each list (``None`` keeps all).
    """

    table: str
    owner: str
    column: str
    bridge: str
    token_column: str
    dimension: str | None = None
    id_column: str | None = None
    name_column: str | None = None
    max_tokens: int | None = None
    collation: str | None = "UNICODE_CI_AI"

    def dimension_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(self.id_column, T.IntegerType(), False),
            T.StructField(self.name_column, T.StringType(), False),
        ])

    def bridge_schema(self) -> T.StructType:
        other = self.id_column if self.dimension else self.token_column
        other_type = T.IntegerType() if self.dimension else T.StringType()
        return T.StructType([
            T.StructField(self.owner, T.StringType(), False),
            T.StructField(other, other_type, False),
        ])
