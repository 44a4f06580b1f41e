"""Graph jobs: the mention graph, its iterated ranking and reply threads.

Iterative jobs keep each round a plain join and aggregation and cut the
lineage into the shared checkpoint folder every few rounds, so a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.session import cut_lineage


def mention_edges(posts_df: DataFrame) -> DataFrame:
    """``src, dst, posts``: lower-cased author -> mentioned account, counted in distinct posts.

    Each post gives each distinct mentioned name once; self mentions and null
    names are dropped.
    """
    rows = posts_df.where(F.col("user.screen_name").isNotNull()).select(
        "id",
        F.lower(F.col("user.screen_name")).alias("src"),
        F.explode(F.col("entities.user_mentions")["screen_name"]).alias("dst"),
    )
    rows = rows.where(F.col("dst").isNotNull()).withColumn("dst", F.lower("dst"))
    rows = rows.where(F.col("src") != F.col("dst")).distinct()
    return rows.groupBy("src", "dst").agg(F.count("*").alias("posts"))


def author_nodes(posts_df: DataFrame) -> DataFrame:
    """Lower-cased screen names of every post author."""
    return posts_df.where(F.col("user.screen_name").isNotNull()).select(
        F.lower(F.col("user.screen_name")).alias("name")
    ).distinct()


def rank_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
    cut_every: int = 5,
) -> DataFrame:
    """Stationary rank of a weighted graph by power iteration.

    ``nodes(name)`` and ``edges(src, dst, weight)``. Each round is
    r(v) = (1 - d) / N + d * (sum over u->v of r(u) * w(u,v) / W(u) + D / N),
    with W(u) the out-weight of u and D the rank held by nodes without
    out-edges. Stops when no score moves by more than ``tolerance``. Each
    round is a join on the edge list and an aggregation by target; the
    dangling mass and the largest change are one-row aggregates.
    """
    names = nodes.select("name").unionByName(edges.select(F.col("src").alias("name"))).unionByName(
        edges.select(F.col("dst").alias("name"))
    ).distinct()
    names = cut_lineage(names)
    n = names.count()
    if n == 0:
        return names.withColumn("score", F.lit(0.0).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    norm = cut_lineage(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("share"))
    )
    has_out = out_weight.select(F.col("src").alias("name"), F.lit(True).alias("has_out"))
    ranks = cut_lineage(names.join(has_out, "name", "left").select(
        "name", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")
    ))
    base, cached = (1.0 - damping) / n, []
    # The mass held by nodes without out-edges feeds every node; it is taken
    # in the same action that checks convergence, one job per round.
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    for i in range(1, max_rounds + 1):
        inflow = norm.join(ranks.select(F.col("name").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("share")).alias("inflow")
        )
        nxt = (
            ranks.select("name", "has_out", F.col("score").alias("prev"))
            .join(inflow.withColumnRenamed("dst", "name"), "name", "left")
            .select(
                "name", "has_out", "prev",
                (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("score"),
            )
        )
        nxt = cut_lineage(nxt) if i % cut_every == 0 else nxt.persist()
        cached.append(nxt)
        stats = nxt.agg(
            F.max(F.abs(F.col("score") - F.col("prev"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("score"))), F.lit(0.0)).alias("dangling"),
        ).first()
        if len(cached) > 1:
            cached.pop(0).unpersist()
        ranks = nxt.drop("prev")
        dangling = stats["dangling"]
        if stats["delta"] is None or stats["delta"] <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tolerance} after {max_rounds} rounds")
    ranks = cut_lineage(ranks.select("name", "score"))
    cached.pop().unpersist()
    return ranks


def thread_roots(posts_df: DataFrame) -> DataFrame:
    """``id, root_id, depth, replies_to`` for every post by pointer jumping.

    A post's parent is the post its ``in_reply_to_status_id`` names, when that
    post is present. Each round every post jumps to its pointer's pointer, so a
    chain of length L resolves in about log2(L) rounds of one join each. Replies
    that run in a circle have no first post; the smallest id among them counts as
    one. A very popular root only appears on the small side of each join, and
    adaptive execution splits the skewed side.
    """
    rows = posts_df.select("id", F.col("in_reply_to_status_id").alias("replies_to")).dropDuplicates(["id"])
    present = rows.select(F.col("id").alias("replies_to"), F.col("id").alias("parent"))
    links = cut_lineage(rows.join(present, "replies_to", "left"))
    enough = links.count().bit_length() + 1
    while True:
        state = links.select("id", "replies_to", F.col("parent").alias("ptr"), F.col("parent").isNotNull().cast("int").alias("depth"), F.col("id").alias("low"))
        for _ in range(enough):
            hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"), F.col("depth").alias("further"), F.col("low").alias("lower"))
            state = cut_lineage(state.join(hop, "ptr", "left").select(
                "id", "replies_to", F.coalesce("next", "ptr").alias("ptr"), F.least("low", "lower").alias("low"),
                (F.col("depth") + F.when(F.col("next").isNotNull(), F.col("further")).otherwise(0)).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            ))
            if state.where("moved").isEmpty():
                return state.select("id", F.coalesce("ptr", "id").alias("root_id"), F.col("depth").cast("int").alias("depth"), "replies_to")
        # More steps than there are posts: what still moves points into a circle, and ``low`` is the smallest id there.
        circles = state.join(state.where("moved").select(F.col("ptr").alias("id")).distinct(), "id", "left_semi")
        first = circles.select(F.col("low").alias("id"), F.lit(True).alias("first")).distinct()
        links = cut_lineage(links.join(first, "id", "left").select("id", "replies_to", F.when(F.col("first").isNull(), F.col("parent")).alias("parent")))
