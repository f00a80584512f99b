"""Items that the same users reviewed.

A user of k items adds one to k * k / 2 pairs of items.  For most users that is
little, but a few users of many thousand items would add more pairs than all others.
To find each item's best partners, the pairs of such heavy users are not listed: items
with the same heavy reviewers form a kind, and only kinds are compared.

Where all pairs are asked for, a user's items are dealt into blocks, and each two
blocks meet in a cell of their own, so no task ever holds more than two blocks of one
user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one user that are paired in one place, about.
BLOCK_ITEMS = 200
# Users with more items than this are heavy.
HEAVY_ITEMS = 500
TOP_PARTNERS = 10


def shared_user_counts(pairs: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``low``, ``high`` (items, ``low`` < ``high``) and ``shared_users``, the number of users who have both.

    ``pairs`` has ``user`` and ``item``; repeated rows count once and NULLs not at all."""
    pairs = pairs.select("user", "item").where(F.col("user").isNotNull() & F.col("item").isNotNull()).distinct()
    blocks = pairs.groupBy("user").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > 1)
    blocks = blocks.select("user", F.ceil(F.col("items") / block_items).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    placed = pairs.join(blocks, "user").withColumn("block", block)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = placed.select("user", "item", "block", F.explode(every).alias("partner")).select(
        "user", F.least("block", "partner").alias("row"), F.greatest("block", "partner").alias("column"), "block", "item"
    )
    met = cells.groupBy("user", "row", "column").agg(
        F.collect_list(F.when(F.col("block") == F.col("row"), F.col("item"))).alias("left"),
        F.collect_list(F.when(F.col("block") == F.col("column"), F.col("item"))).alias("right"),
    )
    both = met.select("row", "column", F.explode("left").alias("a"), "right").select("row", "column", "a", F.explode("right").alias("b"))
    both = both.where((F.col("row") < F.col("column")) | (F.col("a") < F.col("b")))
    return both.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.count(F.lit(1)).alias("shared_users"))


def top_partners(counts: DataFrame, k: int = TOP_PARTNERS) -> DataFrame:
    """For every item its ``k`` partners with the most shared users, ties by item key: ``item``, ``rank``, ``other_item``, ``shared_users``.

    Spark keeps only the first ``k`` of each task before the rows of an item come
    together, so an item with very many partners floods no task."""
    ways = F.array(F.struct(F.col("low").alias("item"), F.col("high").alias("other_item")), F.struct(F.col("high").alias("item"), F.col("low").alias("other_item")))
    directed = counts.select(F.inline(ways), "shared_users")
    order = Window.partitionBy("item").orderBy(F.desc("shared_users"), "other_item")
    return directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "other_item", "shared_users")


def _kinds(heavy: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Items (of ``user``, ``item`` pairs) by who has them.  A kind is named after its smallest item.

    Returns ``item, kind`` for all items, the first ``k + 1`` items of each kind as ``kind, member``, and
    ``low, high, common``: how many users have two kinds, or the same kind twice."""
    items = heavy.groupBy("item").agg(F.sort_array(F.collect_list("user")).alias("users"))
    kinds = items.groupBy("users").agg(F.min("item").alias("kind"))
    kind_of = items.join(kinds, "users").select("item", "kind")
    place = F.row_number().over(Window.partitionBy("kind").orderBy("item"))
    members = kind_of.withColumn("place", place).where(F.col("place") <= k + 1).select("kind", F.col("item").alias("member"))
    common = shared_user_counts(kinds.select(F.explode("users").alias("user"), F.col("kind").alias("item")))
    alone = kinds.select(F.col("kind").alias("low"), F.col("kind").alias("high"), F.size("users").cast("long").alias("common"))
    return kind_of, members, common.withColumnRenamed("shared_users", "common").unionByName(alone)


def _first_by_kind(members: DataFrame, common: DataFrame, k: int) -> DataFrame:
    """For each kind the ``k + 1`` items that most of its heavy users have: ``kind, member, common``.

    The first ``k + 1`` other kinds, ordered by their smallest item, hold them all."""
    ways = F.array(F.struct(F.col("low").alias("kind"), F.col("high").alias("other")), F.struct(F.col("high").alias("kind"), F.col("low").alias("other")))
    both = common.select(F.inline(F.array_distinct(ways)), "common")
    for key in ("other", "member"):
        if key == "member":
            both = both.join(members.withColumnRenamed("kind", "other"), "other")
        place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("common"), key))
        both = both.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    return both.select("kind", "member", "common")


def best_partners(pairs: DataFrame, k: int = TOP_PARTNERS, heavy_items: int = HEAVY_ITEMS) -> DataFrame:
    """:func:`top_partners` of all pairs of items that a user has, without listing the pairs of heavy users.

    A pair that some other user has, too, gets the number of heavy users from its two
    kinds.  All other partners of an item rank by heavy users alone, so the first ``k``
    of that order are enough."""
    pairs = pairs.select("user", "item").where(F.col("user").isNotNull() & F.col("item").isNotNull()).distinct()
    heavy_users = pairs.groupBy("user").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > heavy_items).select("user")
    kind_of, members, common = _kinds(pairs.join(heavy_users, "user", "left_semi"), k)
    light = pairs.join(heavy_users, "user", "left_anti").join(kind_of, "item", "left")
    counts = shared_user_counts(light.select("user", F.struct("item", "kind").alias("item")))
    kinds = F.least("low.kind", "high.kind"), F.greatest("low.kind", "high.kind")
    counts = counts.select(F.col("low.item").alias("a"), F.col("high.item").alias("b"), "shared_users", *(F.when(F.col("low.kind").isNotNull() & F.col("high.kind").isNotNull(), kind).alias(name) for kind, name in zip(kinds, ("low", "high"), strict=True)))
    full = counts.join(common, ["low", "high"], "left").select(F.col("a").alias("low"), F.col("b").alias("high"), (F.col("shared_users") + F.coalesce("common", F.lit(0))).alias("shared_users"))
    by_kind = kind_of.join(_first_by_kind(members, common, k), "kind").where(F.col("item") != F.col("member"))
    by_kind = by_kind.select(F.least("item", "member").alias("low"), F.greatest("item", "member").alias("high"), F.col("common").alias("shared_users"))
    # A pair found both ways has its full count from the first.
    return top_partners(full.unionByName(by_kind).groupBy("low", "high").agg(F.max("shared_users").alias("shared_users")), k)
