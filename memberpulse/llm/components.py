"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.sources.workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by one of its nodes.

    Every round each node moves to the neighbour of smallest hash and the edges move along.
    Since hashes are random, the edges left shrink by a constant factor a round, and even a
    long chain takes a logarithmic number of them. Rounds are checkpointed to the shared
    folder. Loops and repeated edges do no harm; no edges give no rows.
    """
    spark = edges.sparkSession
    shared_root(spark)
    hashed = [f"struct(xxhash64({end}) AS hash, {end} AS node) AS {end}" for end in ("a", "b")]
    edges = edges.selectExpr(*hashed).distinct().checkpoint()
    found = spark.sql("SELECT DISTINCT explode(array(a, b)) AS node FROM {e}", e=edges)
    found = found.selectExpr("node", "node AS component")
    while not edges.where("a != b").isEmpty():
        moves = spark.sql(
            """
            SELECT inline(array(struct(a AS node, b AS near), struct(b AS node, a AS near))) FROM {e}
            """,
            e=edges,
        )
        moves = spark.sql("SELECT node, least(node, min(near)) AS target FROM {m} GROUP BY node", m=moves)
        moves = moves.checkpoint()
        found = spark.sql(
            "SELECT f.node, coalesce(m.target, f.component) AS component "
            "FROM {f} f LEFT JOIN {m} m ON f.component = m.node",
            f=found,
            m=moves,
        ).checkpoint()
        edges = spark.sql(
            """
            SELECT DISTINCT x.target AS a, y.target AS b
            FROM {e} e JOIN {m} x ON e.a = x.node JOIN {m} y ON e.b = y.node
            WHERE x.target != y.target
            """,
            e=edges,
            m=moves,
        ).checkpoint()
    return found.selectExpr("node.node AS node", "component.node AS component")
