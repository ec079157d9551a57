"""Names that are nearly alike, found without comparing every pair.

Two names are as similar as their sets of trigrams. If that is at least a threshold, the rarest
trigrams of both, a few of each set, must have one in common. So names are only compared where
such a rare trigram brings them together, and the trigrams that half the catalogue shares never do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.numbers import rounded_ratio
from basketworks.functions.text import ci_key

C = F.col


def trigrams(c: str | Column) -> Column:
    """The distinct runs of three characters of a text; none of a shorter one."""
    c = C(c) if isinstance(c, str) else c
    starts = F.when(F.length(c) >= 3, F.sequence(F.lit(1), F.length(c) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(c, i, F.lit(3))))


def similar_names(left: DataFrame, left_col: str, right: DataFrame, right_col: str, percent: int = 80) -> DataFrame:
    """(left_col, right_col, similarity) of all names whose trigrams overlap by ``percent`` or more (Jaccard).

    Names compare ignoring case and are shown by their smallest spelling.
    """
    sides = []
    for side, (df, c) in enumerate(((left, left_col), (right, right_col))):
        names = df.where(C(c).isNotNull()).groupBy(ci_key(c).alias("key")).agg(F.min(c).alias("name"))
        sides.append(names.select(F.lit(side).alias("side"), "key", "name", F.explode(trigrams("key")).alias("gram")))
    grams = sides[0].unionByName(sides[1])
    often = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    sets = grams.join(often, "gram").groupBy("side", "key", "name").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("grams"))
    size = F.size("grams")
    # Without its first size - ceil(percent * size) + 1 members, a set can't reach the threshold.
    rarest = F.slice("grams", F.lit(1), (size - F.ceil(size * percent / F.lit(100)) + 1).cast("int"))
    filed = sets.select("side", "name", "grams", rarest.alias("rarest")).withColumn("at", F.explode("rarest"))

    def side_of(side: int, tag: str) -> DataFrame:
        return filed.where(C("side") == side).select(*[C(c).alias(f"{tag}_{c}") for c in ("name", "grams", "rarest")], "at")

    a, b = F.size("a_grams"), F.size("b_grams")
    near_sizes = (a * 100 >= b * percent) & (b * 100 >= a * percent)
    once = F.array_intersect("a_rarest", "b_rarest")[0] == C("at")
    met = side_of(0, "a").join(side_of(1, "b"), "at").where(near_sizes & once)
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    rated = met.select(C("a_name").alias(left_col), C("b_name").alias(right_col), shared.alias("_shared"), (a + b - shared).alias("_all"))
    return rated.where(C("_shared") * 100 >= C("_all") * percent).select(
        left_col, right_col, rounded_ratio(C("_shared"), C("_all"), 6).alias("similarity")
    )
