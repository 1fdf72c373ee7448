"""Token counts of whole texts by a public tokenizer library.

Workers receive texts in Arrow batches and give back only lengths. Within a batch,
texts are cut at safe boundaries and each distinct piece is encoded once, in
library batches of equal size in characters, so one very long text neither holds
up a batch nor needs an encoding of its own size in memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm.token_pieces import PieceIndex, by_bytes

#: Characters handed to the library at once.
BATCH_CHARS = 1 << 18
#: Distinct pieces a worker remembers before it starts afresh.
REMEMBERED = 800_000


class PieceCounter:
    """Counts tokens by a byte-level tokenizer, encoding each distinct piece once."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._restart()

    def _restart(self) -> None:
        self.index, self.counts = PieceIndex(), np.zeros(0, np.int64)

    def _count_fresh(self) -> None:
        found = [
            len(encoding)
            for batch in by_bytes(self.index.take_fresh(), BATCH_CHARS)
            for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        self.counts = np.concatenate([self.counts, np.array(found, np.int64)])

    def __call__(self, texts: list[str]) -> list[int]:
        totals: list[int] = []
        for part in by_bytes(texts, BATCH_CHARS * 8):
            if self.index.size > REMEMBERED:
                self._restart()
            numbers = [
                self.index.numbers(t, cautious=any(s in t for s in self.special)) for t in part
            ]
            self._count_fresh()
            totals += [int(self.counts[n].sum()) for n in numbers]
        return totals


def _json_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    plain = pre_tokenizers.ByteLevel(add_prefix_space=False)
    if tokenizer.normalizer is None and repr(tokenizer.pre_tokenizer) == repr(plain):
        return PieceCounter(tokenizer)
    return lambda texts: [
        len(encoding)
        for batch in by_bytes(texts, BATCH_CHARS)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _piece_model_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        len(ids) for batch in by_bytes(texts, BATCH_CHARS) for ids in model.encode(batch, num_threads=1)
    ]


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function giving the number of tokens of a text column (BIGINT).

    ``tokenizer_file`` is read on the driver and sent to the workers once: a ``.json``
    file of the tokenizers library or a ``.model`` file of sentencepiece. No begin, end
    or padding tokens are counted and nothing is truncated; special strings inside texts
    count as the library's default has it. NULL and empty texts count 0.
    """
    with open(tokenizer_file, "rb") as f:
        shipped = spark.sparkContext.broadcast(f.read())
    build = _piece_model_counter if tokenizer_file.endswith(".model") else _json_counter

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        counter = build(shipped.value)
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            yield pa.array(counter(texts), pa.int64())

    return count
