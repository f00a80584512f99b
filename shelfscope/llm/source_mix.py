"""Mix document sources to target sizes, in an order that changes the mix over time.

Every source has a schedule: its weight at the start and at the end of training,
and in between on a straight line.  The area under that line is the source's share
of all words.  As training goes on, the demand for a source's words adds up from
nothing to its target.  A document stands somewhere in the stream of its source's
words, and the moment when the demand reaches that place is its training position.
Sorting by position gives the training order, in which each source is as dense as
its schedule asks for at that time.

A source that is asked for more words than it has is read several times, each time
in the same order.  The last pass ends at the document in which the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.sources import tables

# No source is read more often than this.
MAX_PASSES = 3
# The documents of a source are dealt into this many blocks, whose sizes are added up before those within them.
BLOCKS = 1000


def word_count(text: Column) -> Column:
    """Number of words, which end at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``weights`` with ``source_size`` and ``target``, the number of words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, ``weights`` has ``source``,
    ``start_weight`` and ``end_weight``.  The targets add up to all words there are and
    follow the mean weights, but none is above ``max_passes`` times its source's size:
    what is too much for one source goes to the others by weight.  Sources fill up in
    the order of size to weight, so one pass over the sorted sources tells which do."""
    mean = (F.col("start_weight") + F.col("end_weight")) / 2
    limit = F.when(mean > 0, F.col("source_size") * max_passes).otherwise(0)
    limited = weights.join(sizes, weights["source"].eqNullSafe(sizes["source"])).select(
        weights["*"], "source_size", mean.alias("_weight"), limit.alias("_limit"), F.coalesce(F.try_divide(limit, mean), F.lit(0.0)).alias("_fills_at")
    )
    by_limit = Window.orderBy("_fills_at", "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    # Words for each unit of weight, if this source and all later ones share what is left.
    level = F.coalesce(F.try_divide(left, F.sum("_weight").over(onward)), F.lit(0.0))
    levelled = limited.withColumn("_level", level).withColumn("_full", F.col("_fills_at") <= F.col("_level"))
    open_level = F.min(F.when(~F.col("_full"), F.struct("_fills_at", "source", "_level"))).over(everything)["_level"]
    target = F.when(F.col("_full"), F.col("_limit").cast("double")).otherwise(open_level * F.col("_weight"))
    return levelled.withColumn("target", target).drop("_weight", "_limit", "_fills_at", "_level", "_full")


def _moment(share: Column, start: Column, end: Column) -> Column:
    """The time in [0, 1] by which a schedule has asked for ``share`` of its words.

    By time t it has asked for start * t + (end - start) * t * t / 2 of (start + end) / 2."""
    area = share * (start + end) / 2
    speed = F.sqrt(F.greatest(start * start + 2 * (end - start) * area, F.lit(0.0)))
    return F.coalesce(F.try_divide(2 * area, start + speed), F.lit(0.0))


def mix_documents(docs: DataFrame, weights: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Each document's share in the mix: ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has one row for each
    source (see :func:`source_targets`), and documents of other sources are left out.
    ``positions`` holds the training time, from 0 to 1, of each use of the document, and
    ``taken`` counts its words as often as they are used.  Rows are sorted by their first
    position; documents that the mix does not use come last.

    Documents without words, NULL texts included, have size 0 and are used like others.
    Repeated rows are documents of their own.  The order within a source follows hashes
    of the rows, so every run gives the same mix.  Empty tables give an empty mix."""
    spark = docs.sparkSession
    path = tables.fresh_output_path(spark, "document-sizes")
    place = F.xxhash64("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("_place"), F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("_block"))
    tables.write_parquet(sized, path)
    sized = tables.read_parquet(spark, path)

    blocks = sized.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_passes).withColumnRenamed("source", "_source")
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).join(targets, F.col("source").eqNullSafe(F.col("_source")))
    starts = starts.select("_source", F.col("_block").alias("_of_block"), "_before", "source_size", "target", "start_weight", "end_weight")

    within = Window.partitionBy("source", "_block").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of_block"))
    )
    # The middle of the document in the stream of its source, on each pass; it is used while that lies before the target.
    middle = F.col("_before") + F.col("_offset") + F.col("size") / 2
    uses = [middle + F.col("source_size") * k for k in range(max_passes)]
    positions = F.array_compact(
        F.array(*[F.when(use < F.col("target"), _moment(F.try_divide(use, F.col("target")), F.col("start_weight"), F.col("end_weight"))) for use in uses])
    )
    mixed = placed.withColumn("positions", positions).select(
        "doc_id", "source", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions"
    )
    return mixed.orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id")


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` in training order, each row as often as the mix uses it, with its ``position``.

    Ids must be unique in ``docs``.  The result is split by ranges of the position, so
    its files follow each other in training order."""
    uses = mixed.select(F.col("doc_id").alias("_id"), F.explode("positions").alias("position"))
    return docs.drop("position").join(uses, F.col("doc_id") == F.col("_id")).drop("_id").orderBy("position", "doc_id")
