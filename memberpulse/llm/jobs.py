"""Corpus jobs over a folder of Parquet tables, each ``job(spark, source_dir) -> DataFrame``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding). Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberpulse.llm import toxicity
from memberpulse.llm.byte_bpe import Codec
from memberpulse.llm.decontamination import leak_finder
from memberpulse.llm.line_dedup import linked_documents
from memberpulse.llm.near_duplicates import near_duplicate_classes
from memberpulse.llm.neighbours import nearest_vectors
from memberpulse.llm.page_text import extract_main_text
from memberpulse.llm.quality_ledger import BASE, MEASURES, STANDARD, build_ledger, passes
from memberpulse.llm.spelling import spelling_forms, vocabulary_of, words_in
from memberpulse.llm.token_counts import token_counter
from memberpulse.llm.web_archive import read_archives, with_revisits, write_archives
from memberpulse.llm.whitening import fit_whitening, whitener

#: Context length that ``document_token_counts`` compares with, in tokens.
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens and UTF-8 bytes of every document, and whether it exceeds the context length."""
    count = token_counter(spark, tokenizer_file("byte_bpe_50k.json"))
    text = F.coalesce("text", F.lit(""))
    return (
        read_table(spark, source_dir, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    codec = Codec(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, source_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, failed rules and the verdicts of both policies for every document."""
    ledger = build_ledger(read_table(spark, source_dir, "documents"))
    return ledger.select(
        "document.doc_id",
        *MEASURES,
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "failed_bits",
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document and benchmark item that occurs in it, with edits and place."""
    leaks = leak_finder(read_table(spark, source_dir, "benchmark"))
    found = read_table(spark, source_dir, "documents").select("doc_id", leaks(F.col("text")).alias("leaks"))
    return found.selectExpr("doc_id", "inline(leaks)")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the smallest id among its copies and near-duplicates."""
    documents = read_table(spark, source_dir, "documents")
    return near_duplicate_classes(documents).select("doc_id", "class_id")


def documents_with_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class and number of links by shared lines, and the lines that repeat earlier ones."""
    documents = read_table(spark, source_dir, "documents")
    found = documents.select("doc_id").join(linked_documents(documents), "doc_id", "left")
    return found.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(removed, array()) AS removed_lines",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read_table(spark, source_dir, "pages"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives every web page and lists the records as read back from the archive files."""
    files = write_archives(with_revisits(read_table(spark, source_dir, "pages")))
    return read_archives(files).where("is_last").selectExpr(
        "CAST(nullif(record_id, '') AS BIGINT) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "CAST(refers_to AS BIGINT) AS refers_to",
    )


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw the held-out fifth of the labels."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, source_dir, "labels").where(~held_out).select("doc_id", "toxic")
    labels = labels.where("toxic IN (0, 1)")
    model = toxicity.fit(documents.select("doc_id", "text", "lang").join(labels, "doc_id"))
    score = toxicity.scorer(documents, model)
    found = documents.select("doc_id", "lang", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return found.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.threshold(model, F.col("lang"))).alias("toxic_for_language"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's value in each leading component, with its distance from the mean.

    One row per usable vector and component. ``deviation`` is NULL where it exceeds a long.
    """
    vectors = read_table(spark, source_dir, "embeddings")
    model = fit_whitening(vectors, "embedding")
    if model is None:
        columns = "n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id bigint, component int, {columns}")
    explained = ", ".join(f"{share!r}D" for share in model.explained.tolist())
    return (
        vectors.select("vec_id", whitener(model)("embedding").alias("found"))
        .where("found IS NOT NULL")
        .selectExpr("vec_id", "found.deviation", "posexplode(found.whitened) AS (place, whitened)")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.n}L AS n",
            "try_cast(deviation AS BIGINT) AS deviation",
            "whitened",
            f"array({explained})[place] AS explained",
            f"{model.identity_error!r}D AS identity_error",
        )
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    found = nearest_vectors(vectors, "vec_id", "embedding", "vec_id % 20 = 0", 20)
    return found.withColumnRenamed("id", "vec_id")


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every frequent word of the documents with its more frequent form, if it looks like a variant."""
    return spelling_forms(vocabulary_of(words_in(read_table(spark, source_dir, "documents"))))
