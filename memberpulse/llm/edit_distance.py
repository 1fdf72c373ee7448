"""Edit distances: of a pattern to any stretch of a text, and of many pairs within a band."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def pattern_masks(pattern: Sequence[Hashable]) -> dict[Hashable, int]:
    """The places of each symbol as bits of one integer, for ``best_end``."""
    masks: dict[Hashable, int] = {}
    for place, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << place
    return masks


def best_end(masks: dict, size: int, text: Sequence[Hashable], anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn the pattern into a stretch of ``text``, and where that ends first.

    The stretch may begin anywhere, or at the start of ``text`` if ``anchored``.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, carry = full, 0, size, int(anchored)
    best, end = size, 0
    for place, symbol in enumerate(text, 1):
        equal = masks.get(symbol, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up) & full
        fall = up & horizontal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise = (rise << 1 | carry) & full
        fall = fall << 1 & full
        up = fall | ~(vertical | rise) & full
        down = rise & vertical
        if score < best:
            best, end = score, place
    return best, end


def edit_distance(first: np.ndarray, second: np.ndarray) -> int:
    """Edit distance of two whole sequences, a row of the comparison at a time in the bits of one integer."""
    shorter = min(len(first), len(second))
    apart = np.flatnonzero(first[:shorter] != second[:shorter])
    begin = int(apart[0]) if len(apart) else shorter
    first, second = first[begin:].tolist(), second[begin:].tolist()
    if not first or not second:
        return len(first) + len(second)
    masks, score = pattern_masks(first), len(first)
    full, top = (1 << score) - 1, 1 << (score - 1)
    up, down = full, 0
    for symbol in second:
        equal = masks.get(symbol, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up) & full
        fall = up & horizontal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise = (rise << 1 | 1) & full
        up = (fall << 1 & full) | ~(vertical | rise) & full
        down = rise & vertical
    return score


def banded_distances(pairs: list[tuple[np.ndarray, np.ndarray]], most: list[int]) -> np.ndarray:
    """Edit distance of each pair of integer sequences, or -1 where it exceeds its ``most``.

    Pairs are aligned side by side, row by row, within a band around the main diagonal.
    The band starts narrow and doubles for the pairs that it was too narrow for.
    """
    found = np.full(len(pairs), -1, np.int64)
    todo, width = list(range(len(pairs))), 16
    while todo:
        todo.sort(key=lambda p: len(pairs[p][0]))
        later = []
        step = max(1, (1 << 15) // width)
        for start in range(0, len(todo), step):
            part = todo[start : start + step]
            for p, distance in zip(part, _align([pairs[p] for p in part], width), strict=True):
                if distance <= min(width, most[p]):
                    found[p] = distance
                elif width < most[p]:
                    later.append(p)
        todo, width = later, width * 2
    return found


def _align(pairs: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """Distances of alignments that stay within ``width`` diagonals; larger ones are upper bounds."""
    rows = np.array([len(a) for a, _ in pairs])
    ahead = np.array([len(b) for _, b in pairs]) - rows + width
    band, far = 2 * width + 1, np.int32(1 << 29)
    # Padding never equals a symbol: negative in ``a``, and another negative in ``b``.
    a = np.full((len(pairs), int(rows.max())), -1, np.int64)
    b = np.full((len(pairs), int(rows.max()) + band), -2, np.int64)
    for p, (own, other) in enumerate(pairs):
        a[p, : len(own)] = own
        held = other[: b.shape[1] - width]
        b[p, width : width + len(held)] = held
    steps = np.arange(band, dtype=np.int32)
    costs = np.where(steps >= width, steps - width, far)[None, :].repeat(len(pairs), axis=0).astype(np.int32)
    found = np.full(len(pairs), far, np.int64)
    reached = (ahead >= 0) & (ahead < band)
    for row in range(a.shape[1] + 1):
        done = np.flatnonzero((rows == row) & reached)
        found[done] = costs[done, ahead[done]]
        if row == a.shape[1]:
            return found
        best = costs + (b[:, row : row + band] != a[:, row, None])
        np.minimum(best[:, :-1], costs[:, 1:] + 1, out=best[:, :-1])
        if row < width:  # cells left of the first column do not exist; the column itself costs a deletion each
            best[:, : width - row - 1] = far
            best[:, width - row - 1] = row + 1
        costs = np.minimum.accumulate(best - steps, axis=1) + steps
    return found
