"""Cutting texts where a byte-level tokenizer would cut them anyway.

Byte-level vocabularies split a text by one pattern before they merge bytes:
contractions, then runs of letters, digits or other signs with at most one
leading space, then white space, of which the last space joins the next word.
A single space that begins such a run therefore always begins a token, so the
tokens of a text are those of its pieces between these spaces, in order. Words
repeat far more often than texts, which lets callers encode each piece once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: A space inside or at the end of a longer run of white space: it need not begin a token.
_INSIDE_WHITE_SPACE = re.compile(r"\s (?:\s|\Z)")
_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")


def cut_at_spaces(text: str, cautious: bool = False) -> list[str]:
    """Pieces of ``text`` without the space before each piece but the first.

    ``cautious`` cuts only between two word characters, for texts in which other
    strings (special tokens) end a stretch of text as well.
    """
    if cautious or _INSIDE_WHITE_SPACE.search(text):
        return _BETWEEN_WORDS.split(text)
    return text.split(" ")


class PieceTable(dict):
    """Looks up pieces, numbering each one when it is first asked for."""

    def __init__(self, number: Callable[[str], int]):
        super().__init__()
        self.number = number

    def __missing__(self, piece: str) -> int:
        self[piece] = index = self.number(piece)
        return index


class PieceIndex:
    """One numbering of first pieces (no leading space) and later ones (one space).

    ``take_fresh`` hands over the full texts of the pieces numbered since the last call.
    """

    def __init__(self) -> None:
        self.size = self.chars = 0
        self.fresh: list[str] = []
        self.first = PieceTable(self._add)
        self.later = PieceTable(lambda piece: self._add(" " + piece))

    def _add(self, text: str) -> int:
        self.fresh.append(text)
        self.size += 1
        self.chars += len(text)
        return self.size - 1

    def numbers(self, text: str, cautious: bool = False) -> list[int]:
        """The numbers of the pieces of ``text``, in order."""
        head, *rest = cut_at_spaces(text, cautious)
        return [self.first[head], *map(self.later.__getitem__, rest)]

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh


def by_bytes(texts: list[str], most: int):
    """Consecutive slices of ``texts`` of about ``most`` characters each."""
    start = held = 0
    for end, text in enumerate(texts):
        held += len(text)
        if held >= most:
            yield texts[start : end + 1]
            start, held = end + 1, 0
    if start < len(texts):
        yield texts[start:]
