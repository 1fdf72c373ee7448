"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over lines. A line's tokens are its word five-grams (in
lower case, signs aside), ordered from rare to common. Two lines with a Jaccard
similarity of 0.8 share a token within the first fifth of that order, so only those
are compared; lengths, places in the order and a 128-bit summary of each token set rule
out most pairs before both sets are compared in full. Rare tokens first means that a
phrase which occurs everywhere hardly ever brings two lines together.

A line of fewer than five words has one token made of them all, so it repeats only lines
of equal words. In scripts without spaces every character counts as a word. Lines without
words, such as blank ones and rules, stay. Texts of any length are read whole, some lines
at a time; a single line is handled at once and takes about a hundred times its length in memory.
Documents are ordered by id and lines by number; of two similar lines the later one goes.

Tokens are formed in Arrow functions, the join is SQL: forming them by SQL functions alone
took more time than all the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from memberpulse.llm.components import connected_components
from memberpulse.llm.line_tokens import batches_of_lines, distinct, tokens_of
from memberpulse.llm.stored import stored

SIMILARITY = 0.8
#: Token frequencies are counted in this many buckets, by the upper bits of a token's hash.
BUCKET_BITS = 18
#: Bits of a token's hash that stay below its rarity.
_HASH_BITS = 57
#: Repeated lines that a task remembers, so as to hand on their tokens only once.
_REMEMBERED = 1 << 16

_Batches = Iterator[pa.RecordBatch]


def _summed(counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"counts": pa.array([counts.tobytes()], pa.binary())})


def _count_tokens(batches: _Batches) -> _Batches:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for _, _, lines in batches_of_lines(batch.column("text")):
            buckets = tokens_of(lines).token >> np.uint64(64 - BUCKET_BITS)
            counts += np.bincount(buckets.astype(np.int64), minlength=len(counts))
    yield _summed(counts)


def _add_counts(batches: _Batches) -> _Batches:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for part in batch.column("counts"):
            counts += np.frombuffer(part.as_buffer(), np.int64)
    yield _summed(counts)


def _rarity(documents: DataFrame) -> np.ndarray:
    """How common the tokens of each bucket are in all texts, from 0 to 63.

    Most buckets hold many rare tokens and are about equally full. A bucket counts as common by
    how far it exceeds the middle one, measured in the spread that chance gives, so a token stands
    out long before it outweighs all others in its bucket. The table has one size for any input.
    """
    parts = documents.select("text").mapInArrow(_count_tokens, "counts binary")
    parts = parts.repartition(8).mapInArrow(_add_counts, "counts binary")
    counts = sum(np.frombuffer(bytes(row.counts), np.int64) for row in parts.collect())
    usual = np.median(counts)
    excess = np.maximum(counts - usual, 0) / np.sqrt(usual + 1)
    return np.minimum(4 * np.log2(1 + excess), 63).astype(np.uint8)


def _by_rarity(token: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The tokens as numbers whose order is that of rarity."""
    level = rarity[(token >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(_HASH_BITS)) | (token & np.uint64((1 << _HASH_BITS) - 1))


def _prefix_finder(rarity: np.ndarray) -> Callable[[_Batches], _Batches]:
    def found(batches: _Batches) -> _Batches:
        frequent = np.zeros(0, np.uint64)
        for batch in batches:
            for row, line_no, lines in batches_of_lines(batch.column("text")):
                n_words, line_id, line, token = tokens_of(lines)
                line, token = distinct(line, _by_rarity(token, rarity))
                filled = np.flatnonzero(n_words)
                if not len(filled):
                    continue
                starts = np.searchsorted(line, filled)
                n_tokens = np.diff(starts, append=len(line))
                flipped = np.uint64(1) << (token & np.uint64(63))
                in_second = token & np.uint64(64) > 0
                parity = np.bitwise_xor.reduceat(np.where(in_second, 0, flipped), starts)
                parity_2 = np.bitwise_xor.reduceat(np.where(in_second, flipped, 0), starts)
                n_rarest = n_tokens - np.ceil(SIMILARITY * n_tokens - 1e-9).astype(np.int64) + 1
                place = np.arange(len(line)) - np.repeat(starts, n_tokens)
                rarest = token[place < np.repeat(n_rarest, n_tokens)]
                ids, first, n_equal = np.unique(line_id[filled], return_index=True, return_counts=True)
                is_new = np.zeros(len(filled), bool)
                is_new[first] = ~np.isin(ids, frequent)
                frequent = np.union1d(frequent[:_REMEMBERED], ids[n_equal > 1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(row[filled])),
                        "line_no": pa.array(line_no[filled], pa.int32()),
                        "line_id": pa.array(line_id[filled].view(np.int64)),
                        "n_tokens": pa.array(n_tokens, pa.int32()),
                        "parity": pa.array(parity.view(np.int64)),
                        "parity_2": pa.array(parity_2.view(np.int64)),
                        "is_new": pa.array(is_new),
                        "rarest": pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(n_rarest)]), pa.int32()),
                            pa.array(rarest.view(np.int64)),
                        ),
                    }
                )

    return found


def _with_doc_id(documents: DataFrame, columns: str) -> StructType:
    """A schema of the documents' own type of id, then ``columns``."""
    return StructType([StructField("doc_id", documents.schema["doc_id"].dataType), *StructType.fromDDL(columns)])


def _prefixes(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line_id, n_tokens, parity, parity_2, is_new, rarest) of every line with words.

    ``line_id`` is a hash of all words: lines with equal words are one line. Each token of the
    line flips one bit of ``parity`` or ``parity_2``, so two lines differ in at least as many tokens as bits.
    ``is_new`` holds for one of the equal lines that a task meets, or a few of them.
    """
    columns = "line_no int, line_id bigint, n_tokens int, parity bigint, parity_2 bigint, is_new boolean, rarest array<bigint>"
    return documents.mapInArrow(_prefix_finder(_rarity(documents)), _with_doc_id(documents, columns))


def _with_company(prefixes: DataFrame) -> DataFrame:
    """The lines that share one of their rarest tokens with a different line.

    Most lines don't, and nothing but ids and tokens is moved to find out.
    """
    met = prefixes.sparkSession.sql(
        """
        SELECT DISTINCT line_id FROM (
          SELECT line_id, lag(line_id) OVER same AS before, lead(line_id) OVER same AS after
          FROM (SELECT line_id, explode(rarest) AS token FROM {p} WHERE is_new)
          WINDOW same AS (PARTITION BY token ORDER BY line_id)
        ) WHERE line_id != before OR line_id != after
        """,
        p=prefixes,
    )
    # Equal lines lie side by side, and the outer ones of each run see the different line next to it.
    return prefixes.join(stored(met, "lines-in-company"), "line_id", "left_semi")


def _shared_tokens(prefixes: DataFrame) -> DataFrame:
    """The rarest tokens that several different lines share, each with the earliest line that has it."""
    return prefixes.sparkSession.sql(
        """
        WITH firsts AS (
          SELECT line_id, inline(array(first)) FROM (
            SELECT line_id, min(struct(doc_id, line_no, n_tokens, parity, parity_2, rarest)) AS first FROM {p} GROUP BY line_id
          )
        ),
        tokens AS (SELECT line_id, doc_id, line_no, n_tokens, parity, parity_2, posexplode(rarest) AS (place, token) FROM firsts),
        met AS (
          SELECT *, first_value(struct(line_id, n_tokens, parity, parity_2, place)) OVER earlier AS pivot, lead(line_id) OVER same AS next
          FROM tokens
          WINDOW same AS (PARTITION BY token ORDER BY doc_id, line_no),
                 earlier AS (PARTITION BY token ORDER BY doc_id, line_no ROWS UNBOUNDED PRECEDING)
        )
        SELECT line_id, struct(doc_id, line_no) AS at, n_tokens, parity, parity_2, place, token, pivot FROM met
        WHERE next IS NOT NULL OR pivot.line_id != line_id
        """,
        p=prefixes,
    )


def _may_match(a: str, b: str) -> str:
    """Filter by length, place and parity for two lines that share a token at their ``place``."""
    needed = f"{SIMILARITY / (1 + SIMILARITY)!r} * ({a}.n_tokens + {b}.n_tokens) - 1e-6"
    overlap = (
        f"least({a}.place, {b}.place) + least({a}.n_tokens - {a}.place, {b}.n_tokens - {b}.place)"
    )
    return (
        f"least({a}.n_tokens, {b}.n_tokens) >= {SIMILARITY} * greatest({a}.n_tokens, {b}.n_tokens)"
        f" AND {overlap} >= {needed}"
        f" AND bit_count({a}.parity ^ {b}.parity) + bit_count({a}.parity_2 ^ {b}.parity_2) <= {a}.n_tokens + {b}.n_tokens - 2 * ({needed})"
    )


def _wanted_tokens(batches: _Batches) -> _Batches:
    for batch in batches:
        wanted = [set(places) for places in batch.column("wanted").to_pylist()]
        for row, line_no, lines in batches_of_lines(batch.column("text")):
            chosen = np.array([n in wanted[r] for r, n in zip(row.tolist(), line_no.tolist(), strict=True)])
            if not chosen.any():
                continue
            n_words, line_id, line, token = tokens_of(lines.filter(pa.array(chosen)))
            line, token = distinct(line, token)
            edges = np.searchsorted(line, np.arange(len(n_words) + 1))
            tokens = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(token.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"line_id": pa.array(line_id.view(np.int64)), "tokens": tokens})


def _similar(pairs: DataFrame, shared: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (line_id, earlier_id) whose full token sets are similar enough.

    Token sets are formed anew, for the lines of ``pairs`` only. Their places are stored, so that
    their size is known and texts stay where they are while it is small.
    """
    spark = pairs.sparkSession
    pairs = stored(pairs, "line-pairs")
    places = spark.sql(
        """
        SELECT at.doc_id, collect_set(at.line_no) AS wanted FROM {s}
        LEFT SEMI JOIN (SELECT explode(array(line_id, earlier_id)) AS line_id FROM {p}) USING (line_id)
        GROUP BY at.doc_id
        """,
        s=shared,
        p=pairs,
    )
    texts = documents.join(stored(places, "line-places"), "doc_id").select("text", "wanted")
    token_sets = texts.mapInArrow(_wanted_tokens, "line_id bigint, tokens array<bigint>")
    token_sets = stored(token_sets.groupBy("line_id").agg(F.any_value("tokens").alias("tokens")), "token-sets")
    return spark.sql(
        f"""
        WITH sets AS (
          SELECT p.line_id, p.earlier_id, x.tokens AS a, y.tokens AS b
          FROM {{p}} p JOIN {{t}} x ON p.line_id = x.line_id JOIN {{t}} y ON p.earlier_id = y.line_id
        )
        SELECT line_id, earlier_id FROM sets
        WHERE size(array_intersect(a, b)) >= {SIMILARITY} * size(array_union(a, b))
        """,
        p=pairs,
        t=token_sets,
    )


class Matches(NamedTuple):
    """Tables of one join: the ``documents``, all their ``lines``, the ``shared`` tokens, and what was found.

    ``by_pivot`` has the lines that resemble the earliest line with one of their tokens,
    ``near`` these and all others that are similar to an earlier line (line_id, earlier_id).
    """

    documents: DataFrame
    lines: DataFrame
    shared: DataFrame
    by_pivot: DataFrame
    near: DataFrame


def _matches(documents: DataFrame) -> Matches:
    """Finds at least one earlier match of every line that has one."""
    spark = documents.sparkSession
    documents = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    prefixes = stored(_prefixes(documents), "line-prefixes")
    shared = stored(_shared_tokens(_with_company(prefixes)), "shared-tokens")
    # Most repeats resemble the earliest line that has one of their tokens.
    by_pivot = spark.sql(
        f"""
        SELECT DISTINCT line_id, pivot.line_id AS earlier_id FROM {{s}} s
        WHERE pivot.line_id != line_id AND {_may_match("s", "pivot")}
        """,
        s=shared,
    )
    matched = stored(_similar(by_pivot, shared, documents), "line-matches")
    # The others are compared with every earlier line that shares a token.
    others = spark.sql(
        f"""
        WITH open AS (SELECT s.* FROM {{s}} s LEFT ANTI JOIN {{m}} m ON s.line_id = m.line_id)
        SELECT DISTINCT o.line_id, e.line_id AS earlier_id
        FROM open o JOIN {{s}} e ON o.token = e.token AND e.at < o.at AND e.line_id != o.pivot.line_id
        AND {_may_match("o", "e")}
        """,
        s=shared,
        m=matched,
    )
    near = stored(matched.union(_similar(others, shared, documents)), "near-lines")
    return Matches(documents, prefixes, shared, matched, near)


def _line_classes(found: Matches) -> DataFrame:
    """(node, component) of every line that is similar to a different one; chains are one class.

    Lines that matched a pivot have not met their other similar lines yet. They are compared
    with all earlier ones that share a token, except those already in their class.
    """
    classes = connected_components(found.near.selectExpr("line_id AS a", "earlier_id AS b"))
    apart = found.near.sparkSession.sql(
        f"""
        WITH placed AS (
          SELECT s.*, coalesce(c.component, s.line_id) AS class FROM {{s}} s LEFT JOIN {{c}} c ON s.line_id = c.node
        ),
        matched AS (SELECT p.* FROM placed p LEFT SEMI JOIN {{m}} m ON p.line_id = m.line_id),
        meeting AS (
          SELECT x.token, x.class, y.class AS other
          FROM (SELECT DISTINCT token, class FROM matched) x JOIN (SELECT DISTINCT token, class FROM placed) y
          ON x.token = y.token AND x.class != y.class
        )
        SELECT DISTINCT o.line_id, e.line_id AS earlier_id
        FROM meeting t JOIN matched o ON t.token = o.token AND t.class = o.class
        JOIN placed e ON t.token = e.token AND t.other = e.class AND e.at < o.at AND {_may_match("o", "e")}
        """,
        s=found.shared,
        c=classes,
        m=found.by_pivot,
    )
    more = stored(_similar(apart, found.shared, found.documents), "class-links")
    if more.isEmpty():
        return classes
    return connected_components(found.near.union(more).selectExpr("line_id AS a", "earlier_id AS b"))


def _removed(found: Matches) -> DataFrame:
    return found.lines.sparkSession.sql(
        """
        WITH firsts AS (SELECT line_id, min(struct(doc_id, line_no)) AS at FROM {p} GROUP BY line_id),
        known AS (
          SELECT f.line_id, f.at.doc_id AS first_doc, f.at.line_no AS first_line, n.line_id IS NOT NULL AS is_near
          FROM firsts f LEFT JOIN (SELECT DISTINCT line_id FROM {m}) n ON f.line_id = n.line_id
        )
        SELECT l.doc_id, array_sort(collect_set(l.line_no)) AS removed
        FROM {p} l JOIN known k ON l.line_id = k.line_id
        WHERE k.is_near OR l.doc_id != k.first_doc OR l.line_no != k.first_line
        GROUP BY l.doc_id
        """,
        m=found.near,
        p=found.lines,
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, removed) of every document with repeats: the numbers of the lines to remove, from 0.

    Rows that share an id count as one document; rows without id or text have no lines.
    """
    return _removed(_matches(documents))


def linked_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links, removed) of every document that shares a line or repeats its own.

    Lines that are alike form a class, and a document has one link for each class and each
    other document with a line of it. ``class_id`` is the smallest id among all documents that
    links lead to, directly or through others. Links are counted, never listed: each document
    is tied to the first one of a line class only.
    """
    spark = documents.sparkSession
    found = _matches(documents)
    ties = stored(
        spark.sql(
            """
            WITH held AS (
              SELECT DISTINCT l.doc_id, coalesce(c.component, l.line_id) AS class
              FROM {l} l LEFT JOIN {c} c ON l.line_id = c.node
            ),
            classes AS (
              SELECT class, min(doc_id) AS first_doc, count(*) AS n_docs FROM held GROUP BY class HAVING count(*) > 1
            )
            SELECT doc_id, first_doc, sum(n_docs - 1) AS n_links FROM held JOIN classes USING (class)
            GROUP BY doc_id, first_doc
            """,
            l=found.lines,
            c=_line_classes(found),
        ),
        "document-ties",
    )
    return spark.sql(
        """
        WITH named AS (SELECT component, min(node) AS class_id FROM {c} GROUP BY component),
        linked AS (SELECT doc_id, sum(n_links) AS n_links FROM {t} GROUP BY doc_id)
        SELECT doc_id, coalesce(n.class_id, doc_id) AS class_id, coalesce(l.n_links, 0) AS n_links, r.removed
        FROM linked l FULL JOIN {r} r USING (doc_id)
        LEFT JOIN {c} c ON doc_id = c.node LEFT JOIN named n ON c.component = n.component
        """,
        c=connected_components(ties.selectExpr("doc_id AS a", "first_doc AS b")),
        t=ties,
        r=_removed(found),
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated lines, with their own columns.

    ``text`` loses the lines, ``n_chars``, if there is one, follows it, and documents of
    which no word is left go.
    """
    found = documents.select(F.struct("*").alias("document"), "doc_id").join(
        repeated_lines(documents), "doc_id", "left"
    )
    text = F.expr(
        r"IF(removed IS NULL, document.text, array_join(filter(split(document.text, '\n'), "
        r"(l, i) -> NOT array_contains(removed, i)), '\n'))"
    )
    found = found.select("document", "removed", text.alias("left"))
    columns = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return found.where(r"removed IS NULL OR left RLIKE '[\\p{L}\\p{N}]'").select(
        *(columns.get(c, F.col("document")[c]).alias(c) for c in documents.columns)
    )
