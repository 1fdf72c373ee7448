"""Benchmark items found in documents despite small edits.

An item may differ from a passage by a budget of edits. Cut into one piece more than
that budget, at least one piece must occur unchanged, so a scan for all pieces at once
misses nothing. Each hit is then verified from the inside out: a stretch of k pieces
around it must match within k - 1 edits before a stretch twice as long is looked at,
which dismisses chance hits after a few characters.

Texts are compared in lower case with every run of other signs than letters and digits
as one space.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberpulse.llm.edit_distance import best_end, pattern_masks

#: Edits allowed per character of an item.
EDIT_RATE = 0.1
#: Items of fewer words must occur exactly, as whole words.
WORDS_TO_EDIT = 5
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 1 << 25

_OTHER_SIGNS = re.compile(r"[\W_]+")
#: Characters of scripts without spaces between words; each counts as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

LEAKS = "array<struct<item_id: bigint, edits: int, first_word: int, n_words: int>>"


def normalised(text: str | None) -> str:
    return _OTHER_SIGNS.sub(" ", (text or "").lower()).strip()


def _begins_word(text: str, place: int) -> bool:
    """Whether a word can begin at ``place`` of a normalised text, or the one before it end there."""
    around = text[max(place - 1, 0) : place + 1]
    return len(around) < 2 or " " in around or bool(_UNSPACED.search(around))


class Item:
    """One benchmark text with its pieces and the stretches that verify a hit."""

    def __init__(self, item_id: int, text: str, edit_rate: float) -> None:
        self.item_id, self.text = item_id, text
        self.exact = text.count(" ") + 1 + len(_UNSPACED.findall(text)) < WORDS_TO_EDIT
        self.budget = 0 if self.exact else int(len(text) * edit_rate)
        count = self.budget + 1
        self.bounds = [len(text) * i // count for i in range(count + 1)]
        self.prepared: dict[tuple[int, int], dict] = {}

    def pieces(self) -> Iterator[tuple[str, int]]:
        for i, start in enumerate(self.bounds[:-1]):
            yield self.text[start : self.bounds[i + 1]], i

    def _edits(self, low: int, high: int, text: str, at: int) -> tuple[int, int, int]:
        """Fewest edits of pieces ``low`` to ``high`` near ``at``, their end, and where the search began."""
        first, last = self.bounds[low], self.bounds[high]
        if (low, high) not in self.prepared:
            self.prepared[low, high] = pattern_masks(self.text[first:last])
        spare = high - low - 1
        begin = max(0, at + first - spare)
        edits, end = best_end(self.prepared[low, high], last - first, text[begin : at + last + spare])
        return edits, begin + end, begin

    def verify(self, text: str, piece: int, hit: int) -> tuple[int, int, int] | None:
        """(edits, start, end) of the item around a piece that occurs at ``hit``, if within budget."""
        at = hit - self.bounds[piece]  # where the item would begin without edits
        if at >= 0 and text.startswith(self.text, at):
            end = at + len(self.text)
            return None if self.exact and not (_begins_word(text, at) and _begins_word(text, end)) else (0, at, end)
        low, high, stretches = 0, len(self.bounds) - 1, []
        while high - low > 1:
            stretches.append((low, high))
            middle = (low + high) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
        for low, high in reversed(stretches):
            edits, end, begin = self._edits(low, high, text, at)
            if edits > high - low - 1:
                return None
        if not stretches:
            return None
        back = text[begin:end][::-1]
        size = len(self.text)
        _, length = best_end(pattern_masks(self.text[::-1]), size, back, anchored=True)
        return edits, end - length, end


class ItemSearch:
    def __init__(self, items: list[tuple[int, str]], edit_rate: float) -> None:
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[Item, int]]] = {}
        for item_id, text in items:
            item = Item(item_id, text, edit_rate)
            for piece, place in item.pieces():
                found.setdefault(piece, []).append((item, place))
        for piece, owners in found.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[dict]:
        """The best match of each item that occurs in ``text``."""
        text = normalised(text)
        best: dict[int, tuple[int, int, int]] = {}
        for last, (length, owners) in self.pieces.iter(text):
            for item, place in owners:
                known = best.get(item.item_id)
                if known and (known[0] == 0 or known[1] <= last < known[2]):
                    continue
                match = item.verify(text, place, last + 1 - length)
                if match and (not known or match < known):
                    best[item.item_id] = match
        return [
            {
                "item_id": item_id,
                "edits": edits,
                "first_word": text.count(" ", 0, start),
                "n_words": text.count(" ", start, end) + 1,
            }
            for item_id, (edits, start, end) in sorted(best.items(), key=lambda found: (found[0] is None, found[0]))
        ]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of bounded size, read one partition at a time."""
    block, held = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        text = normalised(text)
        if not text:
            continue
        block.append((item_id, text))
        held += len(text)
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def leak_finder(benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> Callable[[Column], Column]:
    """A column function that lists the benchmark items found in a text column.

    ``benchmark`` (item_id, text) is a query set: it goes to the workers in blocks of bounded
    size, each searched for in one pass. The result is an array of (item_id, edits,
    first_word, n_words), places counted in words of the text; it is empty for NULL and
    empty texts. Of an item that occurs more than once, the place with fewest edits is
    given. Items of fewer than ``WORDS_TO_EDIT`` words are found as whole words only, without
    edits. Items without id share one row, with the id NULL; items without words are in no text.
    """
    context = benchmark.sparkSession.sparkContext
    searches = [_search(context.broadcast(block), edit_rate) for block in _blocks(benchmark)]

    def leaks(text: Column) -> Column:
        if not searches:
            return F.array().cast(LEAKS)
        return F.concat(*(search(text) for search in searches))

    return leaks


def _search(block, edit_rate: float) -> Callable[[Column], Column]:
    @F.arrow_udf(LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = ItemSearch(block.value, edit_rate)
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("edits", "first_word", "n_words"))])
        )
        for batch in batches:
            yield pa.array([find(text.as_py()) for text in batch], kind)

    return search


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with their own columns."""
    found = documents.select(F.struct("*").alias("document"), leak_finder(benchmark)(F.col(text)).alias("leaks"))
    return found.where(F.size("leaks") == 0).select("document.*")
