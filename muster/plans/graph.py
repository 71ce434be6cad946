"""Leader influence: PageRank over the attendee -> leader graph.

Edges point from a member who attended a session without leading it to
each leader of that session, weighted by the number of such sessions.
Edges are emitted per session as attendees x leaders (leaders per session
are few), then aggregated, so the edge table is bounded by the posts.

The iteration is plain DataFrame work: join scores to each follower's leaders and
aggregate contributions per leader.  Members who follow nobody would hand their
score to all members alike; that only scales all scores by one factor, so it is
left out and the scores are scaled to sum 1 at the end.  Several rounds run as one
job, whose result ``checkpoint()`` writes to the session's checkpoint folder, so a lost
executor costs those rounds at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from muster.session import ensure_checkpoint_dir

DAMPING = 0.85
# Rounds in one job: more save jobs, fewer keep plans small.
ROUNDS = 8


def influence_edges(posts: DataFrame) -> DataFrame:
    """(src, dst, w): distinct sessions where src attended and dst led."""
    roles = posts.select("session_id", "pax_id", "q_flag").distinct()
    followers = roles.where(~F.col("q_flag")).select("session_id", F.col("pax_id").alias("src"))
    leaders = roles.where(F.col("q_flag")).select("session_id", F.col("pax_id").alias("dst"))
    return (followers.join(leaders, "session_id", "inner")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))     # a session joins each pair once


def followed(edges: DataFrame, ids: DataFrame, damping: float) -> DataFrame:
    """One row per follower: ``node`` and the leaders (``to``) with the ``share`` of its score that each gets.

    Rounds then join and sort members, not edges, and compare numbers, not names.
    """
    leaders = (edges.join(ids.withColumnRenamed("pax_id", "dst"), "dst")
               .groupBy("src").agg(F.sum("w").alias("out"), F.collect_list(F.struct("node", "w")).alias("leaders")))
    shares = F.transform("leaders", lambda e: F.struct(e.node.alias("to"), (damping * e.w / F.col("out")).alias("share")))
    return leaders.join(ids.withColumnRenamed("pax_id", "src"), "src").select("node", shares.alias("leaders"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tol: float = 1e-10, max_iter: int = 300, rounds: int = ROUNDS) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling redistribution."""
    ensure_checkpoint_dir(nodes.sparkSession)
    # The checkpoint fixes the numbers that stand for the members.
    ids = nodes.select("pax_id").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    n = ids.count()
    if n == 0:
        return ids.select("pax_id", F.lit(0.0).alias("score"))
    follows, nodes = followed(edges, ids, damping).checkpoint(), ids.select("node")
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumn("r", F.lit(teleport))
    for i in range(0, max_iter, rounds):
        new = ranks
        for _ in range(rounds):
            # What each member passes on, and the teleport share, add up in one aggregate.
            passed = (follows.join(new, "node").select("r", F.inline("leaders"))
                      .select(F.col("to").alias("node"), (F.col("r") * F.col("share")).alias("r")))
            new = passed.unionByName(nodes.withColumn("r", F.lit(teleport))).groupBy("node").agg(F.sum("r").alias("r"))
        # The change since the last job is observed while this one writes.
        observed = Observation(f"pagerank_rounds_{i}")
        new = new.join(ranks.withColumnRenamed("r", "old"), "node").observe(
            observed, F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"), F.sum("r").alias("total")).checkpoint()
        ranks = new.drop("old")
        if observed.get["delta"] < tol * observed.get["total"]:
            return ids.join(ranks, "node").select("pax_id", (F.col("r") / observed.get["total"]).alias("score"))
    raise RuntimeError(f"scores still change by {observed.get['delta']:.1e} after {max_iter} rounds")


def leader_influence_rank(posts: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Influence score and rank of every member (1 = highest, ties by pax_id)."""
    nodes = posts.select("pax_id").distinct()
    scores = pagerank(nodes, influence_edges(posts), damping)
    ordered = scores.orderBy(F.desc("score"), F.asc("pax_id"))
    # A global rank needs one ordering; orderBy range-partitions the scores
    # and zipWithIndex numbers them without moving rows to one task.
    indexed = ordered.rdd.zipWithIndex().map(lambda p: (p[0]["pax_id"], p[0]["score"], p[1] + 1))
    return nodes.sparkSession.createDataFrame(indexed, "pax_id string, score double, rank long")
