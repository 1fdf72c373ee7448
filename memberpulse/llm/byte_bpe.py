"""Byte-level byte-pair encoding and decoding in numpy matrices.

Pieces of text that a worker has not met yet are gathered by length into padded
matrices of token ids, one row per piece. In every round each row merges its
leftmost pair of lowest rank; ranks come from a hashed table of all pairs that
merge. Rows without such a pair are finished and leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm.token_pieces import SPLIT_PATTERN, PieceIndex, by_bytes

#: Rank of a pair that does not merge.
NEVER = np.iinfo(np.int32).max
#: Longer pieces (in bytes) are merged one by one with a heap: a matrix row would take
#: as many rounds as the piece has merges.
LONGEST_ROW = 512
#: Characters of text handled at once, and distinct pieces a worker remembers, and their characters.
BATCH_CHARS = 1 << 20
REMEMBERED = 300_000
REMEMBERED_CHARS = 1 << 23


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in content.splitlines() if line)
    }


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id it merges into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NEVER, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots, self.probes = self._slots(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] == -1
            _, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slots[placed]] = keys[placed]
            self.merged[slots[placed]] = values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values = keys[left], values[left]
            slots = (slots[left] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NEVER`` where it does not merge or a side is padding."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        found = np.full(keys.shape, NEVER, np.int32)
        for _ in range(self.probes):
            hit = self.keys[slots] == keys
            found[hit] = self.merged[slots[hit]]
            slots = (slots + 1) & ((1 << self.bits) - 1)
        found[(left < 0) | (right < 0)] = NEVER
        return found


class TokenBytes:
    """The bytes that each token stands for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.lengths = np.diff(self.ends, prepend=0)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that a run of token ids stands for."""
        lengths = self.lengths[ids]
        return gather(self.bytes, self.ends[ids] - lengths, lengths)


class ByteBPE:
    """Encodes by a table of token ranks; special tokens are plain text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self._restart()

    def _restart(self) -> None:
        self.index = PieceIndex()
        self.flat, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    # Merging

    def merge_rows(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of words of similar length, merged side by side in one matrix."""
        width = max(map(len, words))
        ids = np.full((len(words), width), -1, np.int32)
        lengths = np.array([len(w) for w in words])
        ids[np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        rows, done = np.arange(len(words)), [None] * len(words)
        ranks = self.pairs(ids[:, :-1], ids[:, 1:]) if width > 1 else np.zeros((len(words), 0), np.int32)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NEVER)
            for r in np.flatnonzero(best == NEVER):
                done[rows[r]] = ids[r, : lengths[r]].copy()
            live = best != NEVER
            rows, lengths, ids, ranks, at, best = (
                x[live] for x in (rows, lengths, ids, ranks, at, best)
            )
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, at] = best
            # Close the gap that the right half of the pair leaves.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            lengths = lengths - 1
            keep = np.arange(ids.shape[1] - 1)
            ranks = np.take_along_axis(ranks, keep + (keep > at[:, None]), axis=1)
            for shift in (-1, 0):  # the pairs on either side of the merged token
                near = np.flatnonzero((at + shift >= 0) & (at + shift < ranks.shape[1]))
                left = at[near] + shift
                ranks[near, left] = self.pairs(ids[near, left], ids[near, left + 1])
            most = int(lengths.max())
            ids, ranks = ids[:, :most], ranks[:, : max(most - 1, 0)]
        return done

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long piece: the same merges, lowest rank and leftmost first."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.pairs(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != NEVER]
        heapq.heapify(heap)
        pair_rank: dict[tuple[int, int], int] = {}

        def push(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                pair = ids[i], ids[after[i]]
                if pair not in pair_rank:
                    pair_rank[pair] = int(self.pairs(np.array(pair[:1]), np.array(pair[1:]))[0])
                if pair_rank[pair] != NEVER:
                    heapq.heappush(heap, (pair_rank[pair], i, *pair))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            push(before[i])
            push(i)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_words(self, words: set[bytes]) -> dict[bytes, np.ndarray]:
        """Token ids of distinct words, each treated as one match of the split pattern."""
        found = {}
        by_width: dict[int, list[bytes]] = {}
        for word in words:
            if word in self.ranks:
                found[word] = np.array([self.ranks[word]], np.int32)
            elif len(word) > LONGEST_ROW:
                found[word] = self.merge_long(word)
            else:
                by_width.setdefault((len(word) + 3) // 4, []).append(word)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                found.update(zip(part, self.merge_rows(part), strict=True))
        return found

    # Texts

    def _encode_fresh(self) -> None:
        pieces = [[w.encode() for w in self.split.findall(p)] for p in self.index.take_fresh()]
        known = self.encode_words({w for piece in pieces for w in piece})
        ids = [known[w] for piece in pieces for w in piece]
        per_word = np.array([len(i) for i in ids], np.int64)
        bounds = np.cumsum([0, *map(len, pieces)])
        ends = np.concatenate([[0], np.cumsum(per_word)])
        self.lengths = np.concatenate([self.lengths, np.diff(ends[bounds])])
        self.flat = np.concatenate([self.flat, *ids])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        if self.index.size > REMEMBERED or self.index.chars > REMEMBERED_CHARS:
            self._restart()
        numbers = [self.index.numbers(text) for text in texts]
        self._encode_fresh()
        pieces = np.fromiter((n for own in numbers for n in own), np.int64)
        ends = np.cumsum(self.lengths[pieces])
        bounds = np.cumsum([len(own) for own in numbers])
        return gather(self.flat, self.starts[pieces], self.lengths[pieces]), ends[bounds - 1]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates the slices ``flat[start : start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class Codec:
    """Column functions that encode texts and decode token ids by one rank file.

    The file is read on the driver and sent to the workers once. ``encode`` gives
    ARRAY<INT>, empty for a NULL or empty text; ``decode`` gives the BINARY that the
    ids stand for, empty for NULL or no ids. Special tokens are never made.
    """

    def __init__(self, spark: SparkSession, ranks_file: str) -> None:
        with open(ranks_file, "rb") as f:
            shipped = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bpe = ByteBPE(read_ranks(shipped.value))
            for batch in batches:
                texts = [text or "" for text in batch.to_pylist()]
                parts = []
                for part in by_bytes(texts, BATCH_CHARS):
                    ids, ends = bpe.encode(part)
                    offsets = np.concatenate([[0], ends]).astype(np.int32)
                    parts.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
                yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = TokenBytes(read_ranks(shipped.value))
            for batch in batches:
                out = []
                for row in batch:
                    ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int32)
                    out.append(tokens.decode(ids).tobytes())
                yield pa.array(out, pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
