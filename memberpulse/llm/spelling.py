"""Groups spelling variants: words one letter apart, of which one is much more frequent.

Near words are found with a position index. For every position and letter, a bitset over
the vocabulary says which words have that letter there. Reading a word letter by letter,
one set keeps the words that agree so far and others those that agree but for one replaced,
added or missing letter; after an added or missing one, positions are shifted by one. Each
step handles 64 words of the vocabulary at a time.

Two words at most one letter apart agree in the first or in the last half of the shorter
one. So the vocabulary is split by halves, and only words with a half in common meet. Where
very many words share a half, they are split further: each word is looked up in all
parts. Every near pair is found once, and no pair is written that isn't near.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from memberpulse.llm.stored import stored

#: Letters that words are made of: those of Latin-1.
LETTER = "[A-Za-z\u00C0-\u00FF]"
#: Least letters and occurrences of a word.
LETTERS = 5
OCCURRENCES = 3
#: How many times as frequent as a variant its form must be.
DOMINANCE = 2
#: Words of one position index, about, and words looked up at once.
INDEXED = 8_192
LOOKED_UP = 512


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


class PositionIndex:
    """Bitsets of the words of ``length`` and ``length + 1`` letters, by position and letter.

    Bits follow the order of ``words``.
    """

    def __init__(self, words: list[str], length: int):
        self.length = length
        sizes = np.array([len(w) for w in words])
        self.letters = np.array(sorted({ord(c) for w in words for c in w}), np.uint32)
        blocks = -(-len(words) // 64)
        # One more letter that no word has, for those only looked-up words have.
        self.table = np.zeros((length + 1, len(self.letters) + 1, blocks), np.uint64)
        self.short, self.long = np.zeros(blocks, np.uint64), np.zeros(blocks, np.uint64)
        for size, members in ((length, self.short), (length + 1, self.long)):
            places = np.flatnonzero(sizes == size)
            if not len(places):
                continue
            bits = np.uint64(1) << (places % 64).astype(np.uint64)
            np.bitwise_or.at(members, places // 64, bits)
            codes = self._known(_codes([words[p] for p in places]))
            for position in range(size):
                np.bitwise_or.at(self.table[position], (codes[:, position], places // 64), bits)

    def _known(self, codes: np.ndarray) -> np.ndarray:
        found = np.searchsorted(self.letters, codes)
        return np.where(self.letters[np.minimum(found, len(self.letters) - 1)] == codes, found, len(self.letters))

    def near(self, words: list[str], same_start: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) exactly one letter apart.

        All ``words`` have one length, that of the index or one more. Of the pairs, only those
        whose first half is the same count, or only the others. Words of the greater length are
        compared with those of the smaller one.
        """
        codes = self._known(_codes(words))
        size = codes.shape[1]
        equal = start = np.broadcast_to(self.short | self.long, (len(words), len(self.short)))
        replaced = added = missing = np.zeros_like(equal)
        for i in range(size):
            here = self.table[i][codes[:, i]]
            if size == self.length:
                replaced = (replaced & here) | (equal & ~here)
                added = (added | equal) & self.table[i + 1][codes[:, i]]
            else:
                missing = (missing & self.table[i - 1][codes[:, i]] if i else missing) | equal
            equal = equal & here
            if i + 1 == self.length // 2:
                start = equal
        if size == self.length:
            found = (replaced & self.short) | ((added | equal) & self.long)
        else:
            found = missing & self.short
        found = found & (start if same_start else ~start)
        rows, blocks = np.nonzero(found)
        bits = np.unpackbits(found[rows, blocks].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hits, places = np.nonzero(bits)
        return rows[hits], blocks[hits] * 64 + places


def _near_in_group(rows: pa.Table) -> pa.Table:
    """For each word with near ones in the group: how many, and the most frequent of them."""
    length, same_start = rows["length"][0].as_py(), rows["same_start"][0].as_py()
    words, counts = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy()
    indexed = np.flatnonzero(rows["indexed"].to_numpy(zero_copy_only=False))
    found = []
    if len(indexed):
        # The most frequent words come first, so the first hit of a word is its best one.
        indexed = indexed[np.lexsort((words[indexed].astype(str), -counts[indexed]))]
        index = PositionIndex(words[indexed].tolist(), length)
        sizes = np.array([len(w) for w in words])
        for size in (length, length + 1):
            places = np.flatnonzero(sizes == size)
            for start in range(0, len(places), LOOKED_UP):
                part = places[start : start + LOOKED_UP]
                asked, hits = index.near(words[part].tolist(), same_start)
                order = np.lexsort((hits, asked))
                asked, firsts, n_near = np.unique(asked[order], return_index=True, return_counts=True)
                found.append((part[asked], n_near, indexed[hits[order][firsts]]))
    asked, n_near, best = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
    return pa.table(
        {
            "word": pa.array(words[asked].tolist() if found else [], pa.string()),
            "n_near": pa.array(n_near, pa.int64()),
            "near": pa.array(words[best].tolist() if found else [], pa.string()),
            "near_n": pa.array(counts[best] if found else [], pa.int64()),
        }
    )


def words_in(documents: DataFrame) -> DataFrame:
    """(doc_id, word) of every run of letters in the texts, A-Z as small letters. NULL texts have none."""
    return documents.selectExpr("doc_id", f"explode(regexp_extract_all(text, '{LETTER}+', 0)) AS word").selectExpr(
        "doc_id", "translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word"
    )


def vocabulary_of(words: DataFrame) -> DataFrame:
    """(word, n) of those ``word`` values, one an occurrence, that are long and frequent enough."""
    return words.sparkSession.sql(
        f"""
        SELECT word, count(*) AS n FROM {{w}} WHERE char_length(word) >= {LETTERS}
        GROUP BY word HAVING count(*) >= {OCCURRENCES}
        """,
        w=words,
    )


def nearest_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) of every word in ``vocabulary`` (word, n) with near words.

    ``near`` is the most frequent near word, of equally frequent ones the first in code-point order.
    """
    spark = vocabulary.sparkSession
    halves = spark.sql(
        """
        SELECT word, n, length, same_start,
               xxhash64(IF(same_start, left(word, length DIV 2), right(word, length - length DIV 2))) AS half
        FROM (SELECT word, n, explode(array(char_length(word), char_length(word) - 1)) AS length FROM {v})
        LATERAL VIEW explode(array(true, false)) AS same_start
        WHERE length > 0
        """,
        v=vocabulary,
    )
    # Halves share an index while there is room; frequent halves get several.
    met = spark.sql(
        f"""
        WITH shared AS (SELECT length, same_start, half, count(*) AS words FROM {{h}} GROUP BY ALL),
        totals AS (SELECT length, same_start, sum(words) AS total FROM shared GROUP BY ALL),
        frequent AS (
          SELECT length, same_start, half, words DIV {INDEXED} + 1 AS parts FROM shared WHERE words > {INDEXED}
        ),
        placed AS (
          SELECT h.*, IF(f.parts IS NULL, pmod(half, total DIV {INDEXED} + 1), half) AS place,
                 coalesce(f.parts, 1) AS parts, pmod(xxhash64(word), coalesce(f.parts, 1)) AS own
          FROM {{h}} h JOIN totals USING (length, same_start) LEFT JOIN frequent f USING (length, same_start, half)
        )
        SELECT length, same_start, place, part, word, n, part = own AS indexed
        FROM placed LATERAL VIEW explode(sequence(0, parts - 1)) AS part
        """,
        h=halves,
    )
    found = met.groupBy("length", "same_start", "place", "part").applyInArrow(
        _near_in_group, "word string, n_near bigint, near string, near_n bigint"
    )
    return spark.sql(
        """
        SELECT word, n_near, best.near AS near, -best.less AS near_n FROM (
          SELECT word, sum(n_near) AS n_near, min(struct(-near_n AS less, near)) AS best FROM {f} GROUP BY word
        )
        """,
        f=found,
    )


def spelling_forms(vocabulary: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word in ``vocabulary`` (word, n).

    ``form`` is the nearest word if it is ``DOMINANCE`` times as frequent, else NULL. ``root``
    is where following the forms ends, the word itself if it has none. Words are distinct.
    """
    spark = vocabulary.sparkSession
    vocabulary = stored(vocabulary, "vocabulary")
    known = stored(
        spark.sql(
            f"""
            SELECT word, n, coalesce(n_near, 0) AS n_near, near_n >= {DOMINANCE} * n AS varies, near, near_n
            FROM {{v}} LEFT JOIN {{m}} USING (word)
            """,
            v=vocabulary,
            m=nearest_words(vocabulary),
        ),
        "near-words",
    )
    # Each round doubles the number of forms followed, and every form is at least twice as frequent.
    roots = known.where("varies").selectExpr("word", "near AS root")
    while True:
        further = stored(
            spark.sql(
                """
                SELECT r.word, coalesce(f.root, r.root) AS root, f.root IS NOT NULL AS moved
                FROM {r} r LEFT JOIN {r} f ON r.root = f.word
                """,
                r=roots,
            ),
            "word-roots",
        )
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return spark.sql(
        """
        SELECT word, n, n_near, IF(varies, near, NULL) AS form, IF(varies, near_n, NULL) AS form_n,
               coalesce(root, word) AS root
        FROM {k} LEFT JOIN {r} USING (word)
        """,
        k=known,
        r=roots,
    )
