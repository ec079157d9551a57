"""How central each item is in the network of items bought together (weighted PageRank).

The network is undirected, so the equations have real eigenvalues within plus and minus the damping
factor, and Chebyshev's iteration solves them in about a quarter of the steps of plain repetition.
A step joins the links with the current scores and sums them up per item. Sums are combined before
the shuffle, so an item with very many partners is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.operators import basket
from basketworks.session import ensure_checkpoint_dir, stored

C = F.col
DAMPING = 0.85
#: Iteration ends when no score changes by more than this share; true errors are of the same order.
PRECISION = 1e-8
STEPS_PER_CHECK = 4
#: Scores of up to so many items (about 10 MB) go to every task, so that the links needn't move.
BROADCAST_ITEMS = 200_000


def central_items(baskets: DataFrame) -> DataFrame:
    """(item, partners, score) of every item; the scores sum to 1."""
    pairs = stored(basket.pair_keys(baskets), "item-pairs")
    items = stored(basket.item_spellings(baskets), "items")
    links = pairs.select(C("key_a").alias("item_key"), C("key_b").alias("partner"), C("pair_order_count").alias("weight"))
    links = links.unionByName(links.select(C("partner").alias("item_key"), C("item_key").alias("partner"), "weight"))
    linked = stored(links.groupBy("item_key").agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("strength")), "linked-items")
    n_items = items.count()
    n_linked, strength = linked.agg(F.count(F.lit(1)), F.sum("strength")).first()
    # All items without partners have one and the same score, which is also what every item gets for nothing.
    base = (1 - DAMPING) / (n_items - DAMPING * (n_items - n_linked)) if n_items else 0.0
    scores = _solve(links, linked, base, (1 - base * (n_items - n_linked)) / (strength or 1), small=n_linked <= BROADCAST_ITEMS)
    return items.join(linked.join(scores, "item_key"), "item_key", "left").select(
        "item", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"), F.coalesce("score", F.lit(base)).alias("score")
    )


def _solve(links: DataFrame, linked: DataFrame, base: float, per_weight: float, small: bool) -> DataFrame:
    """(item_key, score) with score = base + DAMPING * what partners pass on, starting from each item's weight.

    Every item is linked to itself with a share of 0, by which it keeps its own last two scores.
    """
    ensure_checkpoint_dir(links.sparkSession)
    strengths = linked.select(C("item_key").alias("partner"), "strength")
    shares = links.join(strengths, "partner").select("item_key", "partner", (C("weight") / C("strength")).alias("share"))
    shares = stored(shares.unionByName(linked.select("item_key", C("item_key").alias("partner"), F.lit(0.0).alias("share"))), "link-shares")
    start = C("strength") * F.lit(per_weight)
    scores = linked.select(C("item_key").alias("partner"), start.alias("score"), start.alias("before"))
    omega, change = 1.0, 1.0
    while change > PRECISION:
        for _ in range(STEPS_PER_CHECK):
            own = C("item_key") == C("partner")
            sums = shares.join(F.broadcast(scores) if small else scores, "partner").groupBy("item_key").agg(
                F.sum(C("share") * C("score")).alias("passed"), F.max(F.when(own, C("score"))).alias("last"), F.max(F.when(own, C("before"))).alias("before")
            )
            following = F.lit(omega) * (F.lit(base) + DAMPING * C("passed") - C("before")) + C("before")
            scores = sums.select(C("item_key").alias("partner"), following.alias("score"), C("last").alias("before"))
            omega = 1 / (1 - DAMPING**2 / (2 if omega == 1 else 4 / omega))
        scores = scores.checkpoint()
        change = scores.agg(F.max(F.abs(C("score") - C("before")) / C("score"))).first()[0] or 0.0
    return scores.select(C("partner").alias("item_key"), "score")
