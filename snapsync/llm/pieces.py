"""Token pieces of distinct strings, for byte-level BPE tokenizers whose pieces never cross certain breaks."""

from __future__ import annotations

import re
from collections.abc import Iterable

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

KEPT_LENGTH = 48  # longer strings are rare and not kept
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# Letters, then marks: the usual word.  Every pattern of these tokenizers cuts between the two.
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,!?*$%&#]*)")


class PieceTable(dict):
    """Token ids (little-endian uint32 bytes) of distinct strings, each tokenized once.

    ``prefix`` stands before every string when it is tokenized.  Usual words go straight to the
    tokenizer's BPE model, all other strings through the whole tokenizer.  ``limit`` bounds the strings
    kept in memory; past it the table starts anew, which costs time but changes no result.
    """

    nothing = b""

    def __init__(self, path: str, prefix: str = "", limit: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        letters = [chr(c) for c in range(32, 256) if c == 32 or re.match(f"[{_LETTERS}]", chr(c))]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): as_bytes.pre_tokenize_str(normalizer.normalize_str(c) if normalizer else c)[0][0]
                         for c in letters}
        self.prefix = prefix
        self.tails = {"": self.nothing}
        self.limit = limit

    def make_room(self) -> None:
        """Forget everything once ``limit`` strings are kept; called between texts."""
        if len(self) > self.limit:
            self.clear()

    def __missing__(self, s: str):
        plain = _PLAIN.fullmatch(s)
        if plain:
            word, tail = plain.groups()
            if tail not in self.tails:
                self.tails[tail] = self.of_text(tail)
            value = self.of_tokens(self.model.tokenize((self.prefix + word).translate(self.spelling))) + self.tails[tail]
        else:
            value = self.of_text(self.prefix + s)
        if len(s) <= KEPT_LENGTH:
            self[s] = value
        return value

    def of_text(self, text: str):
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_tokens(self, tokens: list):
        return _packed([t.id for t in tokens])


def _packed(ids: Iterable[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


class PieceCounts(PieceTable):
    """Like ``PieceTable``, but keeps only the number of pieces, never their ids."""

    nothing = 0

    def of_text(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_tokens(self, tokens: list) -> int:
        return len(tokens)
