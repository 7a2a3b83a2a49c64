"""Column-level functions: row fingerprints and string helpers."""

from .hashing import (SEED_RESET, SEPARATOR, canonical_row, hash_hex, hex_to_digest, row_hash,
                      row_hash_hex, xxh64)
from .text import (CI_AI, NULL_MARKER, clean_list, collapse_missing, collated, is_missing, list_pieces,
                   nth_token, null_sentinel)

__all__ = [
    "SEED_RESET", "SEPARATOR", "canonical_row", "hash_hex", "hex_to_digest", "row_hash", "row_hash_hex",
    "xxh64", "CI_AI", "NULL_MARKER", "clean_list", "collapse_missing", "collated", "is_missing",
    "list_pieces", "nth_token", "null_sentinel",
]
