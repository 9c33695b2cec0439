"""Mix the sources of a corpus to target weights.

Every source gets a weight and a share of the mix. A source may be repeated,
up to a limit; what a source cannot give is shared out again by weight. The
documents of a source are then taken by the hash of their id: whole copies
of the source first, and for the remaining words all documents whose hash lies
under a threshold. Histograms of words by hash find that threshold: only the
bucket in which the budget ends is split further, so nothing is sorted and
no document list leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payback.llm import tables

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most copies of a source.
MIX_SHARE = 1.5
MAX_COPIES = 2
#: Bits of the hash that each histogram resolves, and the number of histograms.
BITS, LEVELS = 12, 3


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources are weighted in code-point order, null last. Targets are in
    proportion to weight, but no source exceeds ``max_copies`` times its size.
    Sources reach that limit in the order of limit per weight: one is at its
    limit if it and the sources after it could share out at least that much.
    """
    everywhere = Window.partitionBy()
    in_order = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_limit = everywhere.orderBy("_limit", F.col("source").asc_nulls_last())
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    words, cap = F.sum("source_size").over(everywhere) * share, F.col("source_size") * float(max_copies)
    return (
        totals.withColumn("_w", F.get(cycle, F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))))
        .withColumn("_limit", cap / F.col("_w"))
        .withColumn("_level", (words - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_w").over(onwards))
        .withColumn("_capped", F.col("_limit") <= F.col("_level"))
        # Past the first source below its limit the level only falls, so the highest is the one they all share.
        .withColumn("_level", F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everywhere))
        .withColumn("target", F.when(F.col("_capped"), cap).otherwise(F.col("_w") * F.col("_level")))
        .drop("_w", "_limit", "_level", "_capped")
    )


def copy_thresholds(sized: DataFrame, targets: DataFrame, bits: int = BITS, levels: int = LEVELS) -> DataFrame:
    """For each source its whole ``copies``, and the ``threshold`` under which documents are taken once more.

    ``sized`` has ``key`` (of the source), ``size`` and ``ticket``, a hash of
    ``bits * levels`` bits. Each level sums the words of the open range by
    bucket, and opens the first bucket that the budget does not cover whole.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.select("key", "source_size", "target", whole.cast("int").alias("copies"))
    found = found.withColumn("_left", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("_from", F.lit(0).cast("long"))
    # Spark knows the size of a stored table, so it sends few sources to the documents rather than documents to their source.
    found = tables.store(found, "mix-thresholds")
    for level in range(levels - 1, -1, -1):
        width = 1 << (bits * level)
        in_range = (F.col("ticket") >= F.col("_from")) & (F.col("ticket") < F.col("_from") + (width << bits))
        histogram = (
            sized.join(found, "key")
            .where(in_range)
            .groupBy("key", "_left", F.floor(F.col("ticket") / width).alias("_bucket"))
            .agg(F.sum("size").alias("_words"))
            .withColumn("_end", F.sum("_words").over(Window.partitionBy("key").orderBy("_bucket")))
        )
        boundary = histogram.where("_end > _left").groupBy("key").agg(F.min(F.struct("_bucket", "_words", "_end")).alias("_b"))
        left, start = F.col("_left") - (F.col("_b._end") - F.col("_b._words")), F.col("_b._bucket") * width
        if level == 0:  # the last bucket is taken whole if that comes nearer to the budget
            start = start + F.when(left * 2 >= F.col("_b._words"), 1).otherwise(0)
        found = found.join(boundary, "key", "left").select(
            "key",
            "source_size",
            "target",
            "copies",
            F.coalesce(left, "_left").alias("_left"),
            # Without a boundary the budget covers the whole range.
            F.coalesce(start, F.col("_from") + (width << bits)).cast("long").alias("_from"),
        )
        found = tables.store(found, "mix-thresholds")
    return found.withColumnRenamed("_from", "threshold").drop("_left")


def _ticket() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - BITS * LEVELS)


def _key() -> Column:
    """The source as text that tells a missing source from every named one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _copies() -> Column:
    return F.col("copies") + F.when(F.col("ticket") < F.col("threshold"), 1).otherwise(0)


def _plan(docs: DataFrame, weights, share: float, max_copies: int) -> tuple[DataFrame, DataFrame]:
    sized = docs.select("doc_id", "source", _key().alias("key"), tables.word_count(F.col("text")).alias("size"), _ticket().alias("ticket"))
    sized = tables.store(sized, "mix-sizes")
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    return sized, copy_thresholds(sized, source_targets(totals, weights, share, max_copies))


def mix_sources(
    docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (of the source), ``taken``
    (words the mix takes, copies counted) and ``copies``. The choice depends on
    ids and sizes alone, so reruns agree. A text that is null has no words, and a
    missing source is a source of its own. Repeated rows are taken alike. An empty table gives
    an empty result. Other columns of ``docs`` play no part.
    """
    sized, found = _plan(docs, weights, share, max_copies)
    return sized.join(found, "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), _copies().alias("copies")
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it.

    Documents without words go, since the mix takes nothing of them.
    """
    _, found = _plan(docs, weights, share, max_copies)
    rows = docs.where(F.col("text").rlike(tables.WORD)).select(F.struct("*").alias("doc"), _key().alias("key"), _ticket().alias("ticket"))
    chosen = rows.join(found, "key").where(_copies() > 0).select("doc", F.explode(F.sequence(F.lit(1), _copies())))
    return chosen.select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document of ``documents``."""
    return mix_sources(tables.read(spark, folder, "documents"))
