"""Token counts and byte-pair encoding agree with the public libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberpulse.llm.byte_bpe import LONGEST_ROW, ByteBPE, Codec, TokenBytes, read_ranks
from memberpulse.llm.token_counts import token_counter
from memberpulse.llm.token_pieces import SPLIT_PATTERN

# Made up: white space, special strings, scripts and runs that tokenizers treat specially.
ODD = [
    "", " ", "a  b", "a\n b", "a\n \nb", "a \n", "a   ", "\x1c \x1c  x", "it's  they'll 12a", "<|endoftext|>",
    " <|endoftext|>\n <|endoftext|> x", "日本語 テキスト 😀", "a" * (LONGEST_ROW + 90), "ab" * 400 + " " * 300 + "é" * 300,
]


def mixed_texts(n: int) -> list[str]:
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "b1", "é", "!", "'s", "\x1c", "\xa0", "<|endoftext|>"]
    return ODD + ["".join(pick.choice(parts) for _ in range(pick.randint(1, 14))) for _ in range(n)]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library():
    import tiktoken

    with open(path("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts, own = mixed_texts(3000), ByteBPE(ranks)
    ids, ends = own.encode(texts)
    found = np.split(ids, ends[:-1])
    assert [f.tolist() for f in found] == library.encode_ordinary_batch(texts)
    tokens = TokenBytes(ranks)
    assert [tokens.decode(f).tobytes().decode() for f in found] == texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    texts = mixed_texts(300)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        wanted = [len(e) for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]
    else:
        from sentencepiece import SentencePieceProcessor

        wanted = [len(ids) for ids in SentencePieceProcessor(model_file=path(name)).encode(texts)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "id int, text string")
    counts = dict(df.select("id", token_counter(spark, path(name))(F.col("text"))).collect())
    assert [counts[i] for i in range(len(counts))] == [*wanted, 0]


def test_columns_round_trip_nulls_and_empty_tables(spark):
    codec = Codec(spark, path("byte_bpe_multi_50k.tiktoken"))
    df = spark.createDataFrame([("naïve café",), ("",), (None,)], "text string")
    encoded = df.select("text", codec.encode(F.col("text")).alias("ids"))
    rows = encoded.select("text", "ids", codec.decode(F.col("ids")).alias("back")).collect()
    assert all(bytes(r.back).decode() == (r.text or "") for r in rows)
    assert encoded.where("false").count() == 0
