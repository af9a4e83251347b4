"""Friend lists to edge lists.

A line is ``user,friend1 friend2 ...``. Trailing commas are removed and the
line is split on commas; lines without exactly two fields give nothing. The
friend field is split on single spaces after trailing spaces are removed,
keeping leading and inner empty tokens as edges to the empty friend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from eventide.functions.columns import split_keep_inner
from eventide.operators import scan
from eventide.operators.joins import spread_join
from eventide.session import written


def friend_edges(lines: DataFrame, value: str = "value", order: str = "offset") -> DataFrame:
    """One row per (line, position) friend token: ``order``, position (from 1), user, friend.

    No dedup of friends, no reverse edges, self-edges kept.
    """
    fields = split_keep_inner(F.col(value), ",")
    two = lines.select(order, fields.alias("_f")).filter(F.size("_f") == 2)
    return two.select(
        order,
        F.col("_f")[0].alias("user"),
        F.posexplode(split_keep_inner(F.col("_f")[1], " ")).alias("_p", "friend"),
    ).select(order, (F.col("_p") + 1).cast("int").alias("position"), "user", "friend")


def friend_degree(edges: DataFrame, order: str = "offset") -> DataFrame:
    """Per user: edges, distinct non-empty friends and distinct lines."""
    return edges.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct(F.when(F.col("friend") != "", F.col("friend"))).alias("n_friends"),
        F.count_distinct(order).alias("n_lines"),
    )


def listings(edges: DataFrame) -> DataFrame:
    """Who lists whom: each pair (user, friend) once, without the empty friend."""
    return edges.where(F.col("friend") != "").select("user", "friend").distinct()


#: People that a user may list before those whom their friends list are counted in several groups.
OWN_LIST = 1000


def friends_in_common(lists: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per person and candidate whom they don't list: ``n_common``, how many of those they list do; ``lists`` has person and lists (ids).

    Lists travel whole to the people who follow their owner and are only spelled
    out where they are counted, so no row per person, friend and candidate is shuffled.
    """
    groups = F.greatest(F.ceil(F.size("lists") / OWN_LIST), F.lit(1))
    links = lists.select("person", groups.alias("groups"), F.explode("lists").alias("via"))
    onward = lists.select(F.col("person").alias("via"), F.col("lists").alias("candidates"))
    followed = links.groupBy("via").count().join(onward, "via")
    counts = followed.agg(F.sum(F.col("count") * F.size("candidates"))).first()[0] or 0
    n = scan.tasks(lists, counts // 2)  # each takes less room than a row
    met = spread_join(links, onward, "via", "person", blocks or max(scan.default_blocks(lists), n), n)
    # People's own lists come along, so that one grouping both counts and excludes.
    both = met.select("person", "groups", "candidates", F.lit(False).alias("known")).unionByName(
        lists.select("person", groups.alias("groups"), F.col("lists").alias("candidates"), F.lit(True).alias("known")))
    part = F.when(F.col("groups") == 1, F.col("candidates")).otherwise(F.filter("candidates", lambda c: F.pmod(c, "groups") == F.col("group")))
    dealt = both.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))).select(
        "person", "group", "known", part.alias("candidates")).repartition(n, "person", "group")
    return (dealt.select("person", "group", "known", F.explode("candidates").alias("candidate"))
            .groupBy("person", "group", "candidate").agg(F.count("*").alias("n_common"), F.max("known").alias("known"))
            .where(~F.col("known") & (F.col("candidate") != F.col("person"))).select("person", "candidate", "n_common"))


def friend_suggestions(edges: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """Per user, up to ``k`` people they don't list but whom most of their friends list: user, rank, candidate, n_common.

    Ties rank by name. People are counted by ids that sort like their names. The
    followers of a popular person are dealt over several tasks when they meet that
    person's own list, and each task keeps its best ``k`` per user before users are brought together.
    """
    listed = written(listings(edges), "listings")
    people = written(listed.select(F.col("user").alias("name")).union(listed.select("friend")).distinct().sort("name")
                     .select("name", F.monotonically_increasing_id().alias("id")), "people")
    friends = spread_join(listed, people.toDF("friend", "id"), "friend", "user", blocks)
    lists = written(friends.groupBy("user").agg(F.collect_list("id").alias("lists")).join(people.toDF("user", "person"), "user")
                    .select("person", "lists"), "lists")
    best = Window.partitionBy("person").orderBy(F.desc("n_common"), "candidate")
    top = written(friends_in_common(lists, blocks).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "suggestions")
    named = spread_join(top.withColumnRenamed("candidate", "id"), people.withColumnRenamed("name", "candidate"), "id", "person", blocks).drop("id")
    return named.join(people.toDF("user", "person"), "person").select("user", "rank", "candidate", "n_common")


def passed_on(listed: DataFrame, now: DataFrame, evenly: float, follow: float) -> DataFrame:
    """One round of ``influence``: everybody's new value and its change; ``evenly`` is what each user gets anyway.

    Both joins are merge joins: a broadcast in every round would send all users through the driver again and again.
    """
    shares = now.where("n_lists > 0").select("user", (F.col("influence") / F.col("n_lists")).alias("share"))
    passed = listed.join(shares.hint("merge"), "user").groupBy(F.col("friend").alias("user")).agg(F.sum("share").alias("share"))
    value = evenly + follow * F.coalesce("share", F.lit(0.0))
    return now.join(passed.hint("merge"), "user", "left").select("user", "n_lists", "n_listed_by", value.alias("influence"), F.abs(value - F.col("influence")).alias("change"))


def influence(edges: DataFrame, follow: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Per user: influence, which adds up to 1, and n_listed_by, the number of people who list them.

    People pass on the share ``follow`` of their influence in equal parts to those they
    list, or to everybody if they list nobody; the rest is spread evenly. Listing
    oneself counts for nothing. Rounds go on until no value changes by more than
    ``tolerance`` times what everybody gets anyway, which proves that every value
    lies within ``tolerance`` of the solution. Each round is written to the
    scratch folder, so a lost executor costs part of one round.
    """
    listed = written(listings(edges).where(F.col("user") != F.col("friend")), "listings")
    ends = listed.select("user", F.lit(1).alias("lists"), F.lit(0).alias("by")).unionByName(
        listed.select(F.col("friend").alias("user"), F.lit(0).alias("lists"), F.lit(1).alias("by")))
    users = written(ends.groupBy("user").agg(F.sum("lists").alias("n_lists"), F.sum("by").alias("n_listed_by")), "users")
    n, silent = users.agg(F.count("*"), F.count(F.when(F.col("n_lists") == 0, 1))).first()
    if not n:
        return users.select("user", F.lit(0.0).alias("influence"), "n_listed_by")
    now, unspent, change = users.withColumn("influence", F.lit(1 / n)), silent / n, 1.0
    while change > tolerance / (1 + tolerance) * (1 - follow) / n:
        after = passed_on(listed, now, (1 - follow + follow * unspent) / n, follow)
        seen = Observation()
        now = written(after.observe(seen, F.max("change").alias("change"), F.sum(F.when(F.col("n_lists") == 0, F.col("influence"))).alias("unspent")), "influence")
        change, unspent = seen.get["change"], seen.get["unspent"] or 0.0
        now = now.drop("change")
    return now.select("user", "influence", "n_listed_by")
