"""The k-core of interactions: the rows in which every user and every item stays frequent.

Removing a rare item may leave one of its users rare, whose removal may leave
another item rare, and so on.  Users and items take turns.  Each turn looks only
at the keys that fell below the limit in the turn before and takes their rows off
the counts of the other side, until no key falls any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.interactions import MIN_SUPPORT
from shelfscope.operators.joins import hot_keys_of_counts, skew_aware_join
from shelfscope.sources.tables import fresh_output_path, read_parquet, remove_own_output, write_parquet


def k_core(interactions: DataFrame, min_items: int = MIN_SUPPORT, min_users: int = MIN_SUPPORT) -> DataFrame:
    """The largest part of ``interactions`` in which every ``item_id`` has ``min_items`` rows and every ``user_id`` has ``min_users``.

    Rows count, not different partners.  Rows with a NULL key belong to no core.
    ``interactions`` is read twice, so a costly one should be stored first.  State
    is kept in the shared work folder: a turn that loses an executor is repeated
    alone, and the rows are rewritten without removed keys whenever these hold half of them."""
    spark = interactions.sparkSession
    limits = {"item_id": min_items, "user_id": min_users}
    own: list[str] = []

    def stored(df: DataFrame, name: str) -> DataFrame:
        own.append(fresh_output_path(spark, name))
        write_parquet(df, own[-1])
        return read_parquet(spark, own[-1])

    keyed = interactions.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
    pairs = stored(keyed.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("rows")), "core-pairs")
    counts = {key: stored(pairs.groupBy(key).agg(F.sum("rows").alias("rows")), f"core-{key}") for key in limits}
    pair_rows = pairs.agg(F.sum("rows")).first()[0] or 0

    side, other = "item_id", "user_id"
    while True:
        fallen = counts[side].where(F.col("rows") < limits[side]).select(side)
        counts[side] = counts[side].where(F.col("rows") >= limits[side])
        lost = pairs.join(fallen, side, "left_semi").groupBy(other).agg(F.sum("rows").alias("lost"))
        left = counts[other].join(lost, other, "left").select(other, (F.col("rows") - F.coalesce("lost", F.lit(0))).alias("rows"))
        counts[other] = stored(left, f"core-{other}")
        alive = F.col("rows") >= limits[other]
        more, rows_left = counts[other].agg(F.count_if(~alive), F.coalesce(F.sum(F.when(alive, F.col("rows"))), F.lit(0))).first()
        if not more:
            break
        if 2 * rows_left < pair_rows:
            # The keys that fall next still have to hand their rows over, so only this side's are taken out.
            pairs = stored(pairs.join(counts[side].select(side), side, "left_semi"), "core-pairs")
            pair_rows = pairs.agg(F.sum("rows")).first()[0] or 0
        side, other = other, side

    core = keyed
    for key in limits:
        core = skew_aware_join(core, counts[key].select(key), key, "left_semi", hot=hot_keys_of_counts(counts[key], key, "rows"))
    core = stored(core.select(*interactions.columns), "core")
    for path in own[:-1]:
        remove_own_output(spark, path)
    return core
