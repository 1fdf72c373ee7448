"""Finding names that differ by a typing error or two.

Every name is cut into overlapping groups of three letters. An edit changes at most three of
them, so of a name's rarest groups, one more than the allowed edits can change, at least one
is also among the rarest of any name that close. An equi-join on those groups finds all pairs
that need comparing and few others; their edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.operators.query import sql

GROUP_LETTERS = 3
# Names of at least this many letters may differ by two edits, shorter ones by one.
LONG_NAME = 16


def name_key(expr: str) -> str:
    """Case-, spacing- and order-insensitive form of a person's name (NULL when blank)."""
    tokens = f"array_sort(split(trim(regexp_replace(lower({expr}), '\\\\s+', ' ')), ' '))"
    return f"nullif(array_join({tokens}, ' '), '')"


def closest_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(name, closest, edits, ties) of every name in ``asked`` that is close to one in ``known``.

    Both have a column ``name``, already folded by :func:`name_key`; repeats and NULLs do no harm.
    ``closest`` is the known name with the fewest edits; ``ties`` counts the known names with as few.
    """
    edits = f"IF(char_length(name) >= {LONG_NAME}, 2, 1)"
    return sql(
        asked.sparkSession,
        f"""
        WITH names AS (
          SELECT name, max(asked) AS asked, max(known) AS known FROM (
            SELECT name, true AS asked, false AS known FROM {{asked}} UNION ALL SELECT name, false, true FROM {{known}}
          ) WHERE name IS NOT NULL GROUP BY name
        ),
        letters AS (
          SELECT name, asked, known, explode(array_distinct(transform(
            sequence(1, char_length(name) + {GROUP_LETTERS - 1}),
            i -> substr(concat('{"^" * (GROUP_LETTERS - 1)}', name, '{"$" * (GROUP_LETTERS - 1)}'), i, {GROUP_LETTERS})
          ))) AS letters FROM names
        ),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY name ORDER BY n, letters) AS place
          FROM letters JOIN (SELECT letters, count(*) AS n FROM letters GROUP BY letters) USING (letters)
        ),
        rarest AS (SELECT * FROM ranked WHERE place <= {GROUP_LETTERS} * {edits} + 1),
        pairs AS (
          SELECT DISTINCT a.name, k.name AS other FROM rarest a JOIN rarest k ON a.letters = k.letters
          WHERE a.asked AND k.known AND abs(char_length(a.name) - char_length(k.name)) <= 2
        ),
        compared AS (
          SELECT name, other, levenshtein(name, other) AS edits,
                 IF(least(char_length(name), char_length(other)) >= {LONG_NAME}, 2, 1) AS most
          FROM pairs
        )
        SELECT name, best.other AS closest, best.edits AS edits, size(filter(found, f -> f.edits = best.edits)) AS ties
        FROM (
          SELECT name, min(struct(edits, other)) AS best, collect_list(struct(edits)) AS found
          FROM compared WHERE edits <= most GROUP BY name
        )
        """,
        asked=asked,
        known=known,
    )
