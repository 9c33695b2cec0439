"""Shared steps of the corpus operators: stored intermediate tables, gapless ranks, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payback.session import run_folder
from payback.sources.tables import table_path

#: Rows that one bucket of a gapless rank holds on average.
ROWS_PER_BUCKET = 20_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read a table that every executor reaches, instead of
    recomputing the steps before it. The files stay as long as a lazy result
    may need them; clear the checkpoint folder as for Spark's own checkpoints.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def gapless_rank(df: DataFrame, group: str, order: list[str], total: int, name: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A group may hold any share of all rows, so its rows are first dealt into
    hash buckets. Only bucket counts are summed up in order; rows are sorted
    within a bucket. ``total`` is the number of rows, which sets the number of
    buckets. The buckets come from the first column of ``order``.
    """
    buckets = max(64, total // ROWS_PER_BUCKET)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order[0]), F.lit("bucket")), F.lit(buckets)))
    counts = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(counts, [group, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_row") - 1)
        .drop("_bucket", "_row", "_before")
    )


def connected_components(edges: DataFrame, left: str = "a", right: str = "b", max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from every node of an undirected edge list.

    Returns ``node`` and ``component`` for each node that has an edge to
    another node. Nodes may have any type that sorts. Each round points the
    neighbours of a node at the smallest of them, first those above the node,
    then those below it; chains halve with each round. Minima are taken before
    the shuffle, so a node with very many edges does not gather them in a task.
    """
    a, b = F.col(left), F.col(right)
    pairs = store(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "component-edges"
    )
    state = _state(pairs)
    for _ in range(max_rounds):
        if not state[0]:
            break
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.where("v > u").join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = above.distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(lowest, "u")
        pairs = below.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = store(pairs.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "component-edges")
        now = _state(pairs)
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    code = F.xxhash64("u", "v")
    return tuple(pairs.agg(F.count("*"), F.sum(F.shiftright(code, 20)), F.bit_xor(code)).first())


WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
