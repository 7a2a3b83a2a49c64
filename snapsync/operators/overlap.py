"""For every set of members, the other sets that overlap it most.

A plain self-join on members forms all pairs of owners that share one, which a member of a tenth of
all sets makes impossible.  Here a group of owners is cut to the few that can still win:

* Owners with equal sets are one class, so a thousand equal sets are compared once.
* Among classes that share at least the members S with a given one, those with the smallest sets are
  the most similar.  A group S of more than ``group_size`` classes therefore offers only its first few.
* A pair that shares more than S is found in the group of all it shares: crowded groups are refined to
  S and one more member, as long as the refined groups are crowded too.

Every class thus meets a bounded number of partners per group, and the result is exact at every size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

# Keys with more than this share of all rows are joined apart; there can be no more than 1 / HEAVY of them.
HEAVY = 0.001


def join_with_heavy_keys(rows: DataFrame, lists: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` (a written table) with one row per key, without gathering the rows of a heavy key.

    The lists of the at most 1,000 heavy keys are broadcast; all other keys are joined by a shuffle.
    """
    least = rows.count() * HEAVY
    heavy = written(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least).select(key), "heavy-keys")
    apart = lists.join(F.broadcast(heavy), key, "left_semi")
    return (rows.join(F.broadcast(apart), key)
                .unionByName(rows.join(F.broadcast(heavy), key, "left_anti").join(lists, key)))


def _first(df: DataFrame, n: int, by: str, *order: str | Column) -> DataFrame:
    """The first ``n`` rows per value of ``by``; map tasks already leave out the rest."""
    return (df.withColumn("_place", F.row_number().over(Window.partitionBy(by).orderBy(*order)))
              .filter(F.col("_place") <= n).drop("_place"))


def _compared(c: Column, partners: str, top: int) -> Column:
    """The ``top`` best of ``partners`` for the class ``c``: similarity (negated, to sort), first owner, shared, other owners."""
    others = F.filter(partners, lambda p: p["first"] != c["first"])
    counted = F.transform(others, lambda p: F.struct(
        F.size(F.array_intersect(p["members"], c["members"])).alias("shared"), p.alias("p")))
    # Quotients of numbers below 2 ** 26 are equal as doubles only where the fractions are equal.
    scored = F.transform(counted, lambda x: F.struct(
        (-x["shared"] / (c["size"] + x["p"]["size"] - x["shared"])).alias("distance"),
        x["p"]["first"].alias("first"), x["shared"].alias("shared"), F.slice(x["p"]["owners"], 2, top).alias("more")))
    return F.slice(F.sort_array(scored), 1, top)


def _refined(depth: int) -> Column:
    """Groups of ``depth`` + 1 members, each made from two crowded groups of ``keys`` that differ in their last."""
    def longer(x: Column) -> Column:
        same_start = F.filter("keys", lambda y: (F.slice(y, 1, depth - 1) == F.slice(x, 1, depth - 1))
                              & (F.element_at(y, depth) > F.element_at(x, depth)))
        return F.transform(same_start, lambda y: F.concat(x, F.array(F.element_at(y, depth))))
    return F.flatten(F.transform("keys", longer))


def most_similar(pairs: DataFrame, owner: str, member: str, top: int = 10, group_size: int = 100) -> DataFrame:
    """Per owner, the ``top`` others with the highest share of common members (Jaccard similarity above 0).

    ``pairs`` holds (owner, member) as text; repeated pairs count once and pairs with a null are left out.
    Returns ``owner``, rank, ``similar_<owner>``, shared and similarity; equal similarities are ordered by the
    other's id, binary.  ``group_size`` (``top`` + 1 at least) changes the work, not the result.
    """
    group_size = max(group_size, top + 1)
    sets = written(pairs.dropna(subset=[owner, member]).groupBy(F.col(owner).alias("owner"))
                        .agg(F.sort_array(F.collect_set(member)).alias("members")), "member-sets")
    owners = (_first(sets, top + 1, "members", "owner").groupBy("members")
              .agg(F.sort_array(F.collect_list("owner")).alias("owners")))
    classes = written(owners.select(F.struct(F.size("members").alias("size"), F.col("owners")[0].alias("first"),
                                             "members", "owners").alias("c")), "member-classes")

    # A class is its own best partner where several owners have the same set.
    found = [classes.filter(F.size("c.owners") > 1).select(F.col("c.first").alias("class"), F.array(F.struct(
        F.lit(-1.0).alias("distance"), "c.first", F.col("c.size").alias("shared"), F.slice("c.owners", 2, top).alias("more"))).alias("best"))]
    groups, depth = classes.select("c", F.explode(F.transform("c.members", lambda m: F.array(m))).alias("key")), 1
    while True:
        # A group that is not crowded is compared where it is gathered; of a crowded one the first few partners are kept.
        gathered = (_first(groups, group_size + 1, "key", "c.size", "c.first").groupBy("key")
                    .agg(F.sort_array(F.collect_list("c")).alias("partners")).filter(F.size("partners") > 1))
        crowded = F.size("partners") > group_size
        gathered = gathered.select("key", "partners", crowded.alias("crowded"), F.explode(
            F.when(crowded, F.slice("partners", 1, 1)).otherwise(F.col("partners"))).alias("c"))
        gathered = written(gathered.select(
            F.when(F.col("crowded"), F.col("key")).alias("key"), F.when(F.col("crowded"), F.slice("partners", 1, top + 1)).alias("partners"),
            F.col("c.first").alias("class"), _compared(F.col("c"), "partners", top).alias("best")), "partners-met")
        found.append(gathered.filter("partners IS NULL").select("class", "best"))
        lists = gathered.filter("partners IS NOT NULL").select("key", "partners")
        if lists.isEmpty():
            break
        rows = written(groups.join(lists.select("key"), "key", "left_semi"), "crowded-groups")
        met = written(join_with_heavy_keys(rows, lists, "key").select("c", "key", _compared(F.col("c"), "partners", top).alias("best")), "crowded-met")
        found.append(met.select(F.col("c.first").alias("class"), "best"))
        groups = written(met.groupBy("c").agg(F.sort_array(F.collect_list("key")).alias("keys"))
                            .filter(F.size("keys") > 1).select("c", F.explode(_refined(depth)).alias("key")), "member-groups")
        depth += 1

    # Partners met in several groups are equal entries.
    best = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("best")))), 1, top + 1)
    others = F.flatten(F.transform("best", lambda b: F.transform(F.concat(F.array(b["first"]), b["more"]), lambda o: F.struct(
        b["distance"].alias("distance"), o.alias("other"), b["shared"].alias("shared")))))
    lists = (reduce(DataFrame.unionByName, found).groupBy("class").agg(best.alias("best"))
             .select("class", F.slice(F.sort_array(others), 1, top + 1).alias("others"))
             .join(classes.select(F.col("c.first").alias("class"), "c.members"), "class").select("members", "others"))
    # Each owner leaves itself out of its class's list.
    own = F.slice(F.filter("others", lambda o: o["other"] != F.col("owner")), 1, top)
    return (join_with_heavy_keys(sets, written(lists, "similar-lists"), "members")
            .select("owner", F.posexplode(own).alias("at", "o"))
            .select(F.col("owner").alias(owner), (F.col("at") + 1).alias("rank"), F.col("o.other").alias(f"similar_{owner}"),
                    F.col("o.shared").cast("long").alias("shared"), (-F.col("o.distance")).alias("similarity")))
