"""Connected components, and the artist co-listening graph built on them.

Two artists are linked when they are played in the same session.  Instead of all
artist pairs of a session (quadratic in its artists), each session contributes a
star: every artist linked to the session's smallest artist, which keeps the same
components with one edge per (session, artist).

Components are found by random contraction.  In each round every vertex follows the
neighbour that draws the smallest random priority, edges move to the followed
vertices, and edges inside one vertex vanish.  About half of the vertices or more
disappear per round whatever the shape of the graph, long chains included, so the
rounds grow with the logarithm of the graph and need no cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.star import filter_plays
from playledger.session import checkpointed


def session_artists(events: DataFrame) -> DataFrame:
    """Distinct (userId, session_id, artist) of plays with an artist."""
    return (
        filter_plays(events).where(F.col("artist").isNotNull())
        .select("userId", "session_id", "artist").distinct()
    )


def colisten_edges(played: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, star edges) of the co-listening graph from ``session_artists``."""
    hubs = played.groupBy("userId", "session_id").agg(F.min("artist").alias("hub"))
    edges = (
        played.join(hubs, ["userId", "session_id"])
        .where(F.col("artist") != F.col("hub"))
        .select(F.col("artist").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    vertices = played.select(F.col("artist").alias("id")).distinct()
    return vertices, edges


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """One round: (id, to) for every vertex of ``edges``, and the edges left between the followed vertices."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    draw = F.xxhash64("dst", F.lit(seed))
    own = F.struct(F.xxhash64("src", F.lit(seed)).alias("draw"), F.col("src").alias("to"))
    best = both.groupBy("src").agg(F.min(F.struct(draw.alias("draw"), F.col("dst").alias("to"))).alias("best"))
    hops = checkpointed(best.select(F.col("src").alias("id"), F.least("best", own)["to"].alias("to")))
    moved = (
        edges.join(hops.select(F.col("id").alias("src"), F.col("to").alias("a")), "src")
        .join(hops.select(F.col("id").alias("dst"), F.col("to").alias("b")), "dst")
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )
    return hops, checkpointed(moved)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest vertex id of the id's component.

    ``vertices`` holds distinct non-null ``id``; ``edges`` holds ``src`` and ``dst``
    from among them, in either direction, repeats and self-links allowed.  Each
    round is checkpointed to the shared folder, so a lost executor costs one round.
    """
    left = checkpointed(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        hops, left = _contract(left, len(rounds))
        rounds.append(hops)
    if not rounds:
        return vertices.select("id", F.col("id").alias("label"))
    # From the last round back to the first: where does each vertex end up?
    ends = rounds[-1]
    for hops in reversed(rounds[:-1]):
        later = ends.select(F.col("id").alias("_at"), F.col("to").alias("_end"))
        ends = hops.join(later, hops["to"] == later["_at"], "left").select("id", F.coalesce("_end", "to").alias("to"))
    ends = checkpointed(ends)
    smallest = ends.groupBy("to").agg(F.min("id").alias("label"))
    labels = ends.join(smallest, "to").select("id", "label")
    return vertices.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def artist_colisten_components(events: DataFrame) -> DataFrame:
    """One row per artist: its component's smallest artist and the component size."""
    # Vertices and edges both come from one de-duplicated set of (session, artist)
    # rows, written once.
    vertices, edges = colisten_edges(checkpointed(session_artists(events)))
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("artist"), F.col("label").alias("component"), "size"
    )
