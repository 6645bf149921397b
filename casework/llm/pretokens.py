"""Splitting texts into the pre-tokens that byte-level BPE encodes one by one."""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Sequence
from typing import TypeVar

import regex

V = TypeVar("V")

#: The public split pattern of the byte-level vocabularies.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space inside or at the end of a longer run of white space belongs to the run's pre-token.
_SPACE_IN_RUN = re.compile(r"\s (?:\s|\Z)")


def pieces(text: str) -> Sequence[str]:
    """Cut ``text`` into pieces that can be pre-tokenised apart with the same result.

    A pre-token starts at every space but those that ``_SPACE_IN_RUN`` finds, so
    most texts fall apart at their spaces, and the pieces repeat often enough to
    be worth remembering.
    """
    if not text:
        return ()
    if _SPACE_IN_RUN.search(text):
        return PATTERN.findall(text)
    first, *rest = text.split(" ")
    return [x for x in (first, *[" " + x for x in rest]) if x]


def pre_tokens(piece: str) -> Sequence[str]:
    """The pre-tokens of one piece; most pieces are a single word."""
    if piece.lstrip(" ").isalpha() and piece.find(" ", 1) < 0:
        return (piece,)
    return PATTERN.findall(piece)


@functools.cache
def byte_chars() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters but the soft hyphen stand for themselves; the
    other bytes take the characters from 256 on, in order.
    """
    spare = iter(range(256, 512))
    return {b: chr(b) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else chr(next(spare)) for b in range(256)}


def as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(byte_chars())


class Remembered(dict[str, V]):
    """Results by piece, computed when first asked for.

    Once ``limit`` entries are held they become the older half; an older entry
    that is asked for again is carried over, the others go at the next turn.
    """

    def __init__(self, compute: Callable[[str], V], limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.older: dict[str, V] = {}

    def __missing__(self, piece: str) -> V:
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value
