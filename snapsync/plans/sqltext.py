"""SQL text fragments (runnable in DuckDB) for the check statements of the jobs.

A check statement says what a job returns in plain SQL over the catalogue
tables, independently of the DataFrame code, and the tests compare the two.
Check statements compare canonical text where a job compares row hashes.
"""

from __future__ import annotations

from ..spec import TableSpec

MARKER = "'\\N'"
SEP = "chr(31)"


def q(c: str) -> str:
    return f'"{c}"'


def is_missing(c: str) -> str:
    return f"({q(c)} IS NULL OR {q(c)} = '' OR {q(c)} = {MARKER})"


def collapse(c: str) -> str:
    return f"CASE WHEN {is_missing(c)} THEN NULL ELSE {q(c)} END"


def canonical(columns) -> str:
    """Canonical text over already-collapsed columns."""
    return f"concat_ws({SEP}, {', '.join(f'coalesce({q(c)}, {chr(39)}{chr(39)})' for c in columns)})"


def valid(spec: TableSpec) -> str:
    """The row passes the key and width checks (over collapsed columns)."""
    parts = [f"{q(k)} IS NOT NULL" for k in spec.key]
    parts += [f"({q(c)} IS NULL OR length({q(c)}) <= {n})" for c, n in spec.widths.items()]
    parts += [f"({q(c)} IS NULL OR strlen({q(c)}) <= {n})" for c, n in spec.byte_widths.items()]
    return " AND ".join(parts)


def prepared(spec: TableSpec, where: str = "TRUE", order: str = "line_no DESC", source: str | None = None,
             order_columns: str = "line_no") -> str:
    """One valid row per (snapshot_date, key): the last line; with its canonical text."""
    cols = ", ".join(f"{collapse(c)} AS {q(c)}" for c in spec.columns)
    keys = ", ".join(q(k) for k in spec.key)
    src = spec.name if source is None else f"({source}) src"
    return (f"SELECT snapshot_date, {', '.join(q(c) for c in spec.columns)}, {canonical(spec.columns)} AS canonical "
            f"FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, {keys} ORDER BY {order}) AS rn "
            f"FROM (SELECT snapshot_date, {order_columns}, {cols} FROM {src} WHERE {where}) c "
            f"WHERE {valid(spec)}) r WHERE rn = 1")


def stored(spec: TableSpec, where: str = "TRUE") -> str:
    """The stored table after merging every snapshot: each key's row from its latest snapshot."""
    keys = ", ".join(q(k) for k in spec.key)
    return (f"SELECT * EXCLUDE (rn2) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY snapshot_date DESC) AS rn2 FROM ({prepared(spec, where)}) p) s WHERE rn2 = 1")


def tokens(source: str, owner: str, column: str, max_tokens: int | None, extra: str = "") -> str:
    """Positioned, trimmed, non-empty pieces of a list column of ``source`` (plus ``extra`` columns)."""
    cap = f"[1:{max_tokens}]" if max_tokens else ""
    lst = f"string_split(trim(replace({q(column)}, {MARKER}, ''), ' '), ','){cap}"
    ex = f"{extra}, " if extra else ""
    return (f"SELECT {ex}{q(owner)}, CAST(position AS INTEGER) AS position, token FROM ("
            f"SELECT {ex}{q(owner)}, unnest(generate_series(1, len(l))) AS position, trim(unnest(l), ' ') AS token "
            f"FROM (SELECT {ex}{q(owner)}, {lst} AS l FROM ({source}) s WHERE {q(column)} IS NOT NULL) x) y "
            f"WHERE token <> ''")


def stored_per_step(spec: TableSpec) -> str:
    """The stored table after each snapshot (``step``): each key's row from its latest snapshot so far."""
    keys = ", ".join(q(k) for k in spec.key)
    return (f"SELECT * EXCLUDE (rn3) FROM (SELECT d.step, p.*, row_number() OVER (PARTITION BY d.step, {keys} "
            f"ORDER BY p.snapshot_date DESC) AS rn3 FROM (SELECT DISTINCT snapshot_date AS step FROM {spec.name}) d "
            f"JOIN ({prepared(spec)}) p ON p.snapshot_date <= d.step) s WHERE rn3 = 1")


def fold(x: str) -> str:
    """Case- and accent-insensitive comparison key; equals the ICU primary-strength collation
    on Latin letters with accents, and keeps other scripts apart."""
    return f"lower(strip_accents({x}))"


def grown_dimension(spec: TableSpec, owner: str, column: str, max_tokens: int | None, id_col: str,
                    name_col: str) -> str:
    """The dimension grown step by step: a class gets its id at the first step it appears, after
    earlier classes, in binary order of its smallest spelling at that step."""
    tok = tokens(stored_per_step(spec), owner, column, max_tokens, extra="step")
    return (f"WITH tok AS ({tok}), first AS (SELECT {fold('token')} AS k, min(step) AS fs FROM tok GROUP BY 1), "
            f"names AS (SELECT f.k, f.fs, min(t.token) AS name FROM first f JOIN tok t "
            f"ON {fold('t.token')} = f.k AND t.step = f.fs GROUP BY f.k, f.fs) "
            f"SELECT CAST(row_number() OVER (ORDER BY fs, name) AS INTEGER) AS {id_col}, name AS {name_col} FROM names")


def grown_bridge(spec: TableSpec, owner: str, column: str, max_tokens: int | None, id_col: str,
                 name_col: str) -> str:
    """Pairs of (owner, id) over every step's stored rows."""
    tok = tokens(stored_per_step(spec), owner, column, max_tokens, extra="step")
    dim = grown_dimension(spec, owner, column, max_tokens, id_col, name_col)
    return (f"SELECT DISTINCT t.{q(owner)}, d.{id_col} FROM ({tok}) t JOIN ({dim}) d "
            f"ON {fold('t.token')} = {fold('d.' + name_col)}")


def grown_pairs(spec: TableSpec, owner: str, column: str, other: str) -> str:
    """Distinct (owner, token) pairs, binary, over every step's stored rows."""
    tok = tokens(stored_per_step(spec), owner, column, None, extra="step")
    return f"SELECT DISTINCT {q(owner)}, token AS {q(other)} FROM ({tok}) t"
