"""Deal documents into shards of equal row counts that keep linked documents together.

Documents with the same text are linked. Large groups of them are placed first,
each on as few shards as have room for it. Every other group then asks for the shard
that holds most of it, and each shard admits groups up to its free rows. Groups
that were turned away ask again among the shards that still have room, until all are placed.
Documents without links then fill every shard to its exact quota, so counts
differ by one at most, and only groups that no shard has room for are cut.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payback.llm import tables

SHARDS = 24
#: Groups of more than this part of a shard are placed one by one, and so are the last groups of this number for each shard.
PARTS = 64
#: Buckets in which each shard admits groups.
ADMISSION_BUCKETS = 4096


def _quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (s < total % shards) for s in range(shards)]


def _at(values: list[int], index: Column) -> Column:
    """The value for each shard, from a list as long as the number of shards."""
    return F.get(F.array(*(F.lit(v).cast("long") for v in values)), index.cast("int"))


def _counts(placed: DataFrame, shards: int) -> list[int]:
    """Rows in each shard: a table of ``shards`` rows at most."""
    found = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _pack(groups: list[tuple[int, int]], free: list[int]) -> list[tuple[int, list[int], list[int]]]:
    """Place groups (link, rows), the largest first, each on as few shards as possible, and take their rows off ``free``.

    Returns for each link its shards, and the number of its rows up to the end of each of them.
    """
    plan = []
    for link, rows in sorted(groups, key=lambda g: (-g[1], g[0])):
        taken, ends = [], [0]
        while ends[-1] < rows:
            rest = rows - ends[-1]
            holding = [s for s, n in enumerate(free) if n >= rest]
            shard = min(holding, key=free.__getitem__) if holding else max(range(len(free)), key=free.__getitem__)
            n = min(rest, free[shard])
            free[shard] -= n
            taken.append(shard)
            ends.append(ends[-1] + n)
        plan.append((link, taken, ends[1:]))
    return plan


def _admit(waiting: DataFrame, free: list[int], attempt: int) -> DataFrame:
    """The shard that admits each waiting group, or null. Groups without a wish ask shards in proportion to their free rows."""
    ends = list(itertools.accumulate(free))
    spot = F.pmod(F.xxhash64("link", F.lit(attempt)), F.lit(ends[-1]))
    drawn = F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: e <= spot))
    bucket = F.pmod(F.xxhash64("link", F.lit("turn"), F.lit(attempt)), F.lit(ADMISSION_BUCKETS))
    asked = waiting.select("link", "n", F.coalesce("wish", drawn).alias("to"), bucket.alias("_bucket"))
    so_far = F.sum("_rows").over(Window.partitionBy("to").orderBy("_bucket"))
    turns = asked.groupBy("to", "_bucket").agg(F.sum("n").alias("_rows")).withColumn("_so_far", so_far)
    admitted = turns.where(F.col("_so_far") <= _at(free, F.col("to"))).select("to", "_bucket", F.lit(True).alias("_in"))
    return asked.join(admitted, ["to", "_bucket"], "left").select("link", "n", F.when(F.col("_in"), F.col("to")).alias("shard"))


def _place_groups(linked: DataFrame, quotas: list[int], total: int) -> DataFrame:
    """``linked`` with the shard of each row's group in place of the shard where the row started."""
    free = list(quotas)
    cells = tables.store(linked.groupBy("link", "shard").agg(F.count("*").alias("n")), "shard-groups")
    large = F.col("n") * PARTS > min(quotas)
    # At most PARTS groups for each shard are large.
    plan = _pack([tuple(r) for r in cells.groupBy("link").agg(F.sum("n").alias("n")).where(large).collect()], free)
    most = F.max(F.when(_at(free, F.col("shard")) > 0, F.struct("n", F.xxhash64("link", "shard").alias("draw"), "shard")))
    waiting = cells.groupBy("link").agg(F.sum("n").alias("n"), most["shard"].alias("wish")).where(~large)
    waiting = tables.store(waiting, "shard-waiting")
    whole = []
    for attempt in itertools.count():
        if waiting.count() <= PARTS * len(quotas):
            break
        asked = tables.store(_admit(waiting, free, attempt), "shard-admitted")
        placed = asked.where("shard IS NOT NULL")
        for shard, n in placed.groupBy("shard").agg(F.sum("n")).collect():
            free[shard] -= n
        whole.append(placed.select("link", "shard"))
        waiting = asked.where("shard IS NULL").select("link", "n", F.lit(None).cast("int").alias("wish"))
    plan += _pack([(r.link, r.n) for r in waiting.collect()], free)

    # The plan has a bounded number of groups, the largest among them, so their rows are not gathered by link.
    planned = linked.sparkSession.createDataFrame(plan, "link bigint, _shards array<int>, _ends array<bigint>")
    rows = linked.drop("shard").join(F.broadcast(planned), "link", "left")
    cut = tables.gapless_rank(rows.where("size(_shards) > 1"), "link", ["doc_id"], total, "_place")
    cut = cut.withColumn("shard", F.get("_shards", F.size(F.filter("_ends", lambda e: e <= F.col("_place")))))
    parts = [cut, rows.where("size(_shards) = 1").withColumn("shard", F.get("_shards", F.lit(0)))]
    if whole:
        groups = whole[0]
        for more in whole[1:]:
            groups = groups.unionByName(more)
        parts.append(rows.where("_shards IS NULL").join(groups, "link"))
    out = parts[0].select(*linked.columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*linked.columns))
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each document and its place there.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 8), ``text_crc32``, ``law`` (``rows``: counts differ by one at most),
    ``shard``, ``slot`` (from 0 without gaps in each shard) and ``grown_shard`` (null
    under this law). Every row gets a slot, repeated rows too. A text that is null has no bytes and no
    links; empty texts are linked like others. A group larger than a shard is spread over as few shards
    as can hold it. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    light = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("_text"),
    )
    light = tables.store(light, "shard-sizes")
    total = light.count()
    quotas = _quotas(total, shards)

    groups = light.where(F.col("_text").isNotNull()).groupBy("_text", "text_crc32", "size").agg(F.count("*").alias("_n"))
    groups = groups.where("_n > 1").select("_text", "text_crc32", "size", F.xxhash64("_text", "text_crc32", "size").alias("link"))
    marked = light.join(groups, ["_text", "text_crc32", "size"], "left").select("doc_id", "size", "text_crc32", "link")
    # Each document starts on the shard of its id.
    marked = tables.store(marked.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")), "shard-links")
    linked = tables.store(_place_groups(marked.where(F.col("link").isNotNull()), quotas, total), "shard-moves")

    # Linked documents take the first slots, the others those that are left.
    ranked = tables.store(tables.gapless_rank(linked, "shard", ["doc_id", "link"], total, "slot"), "shard-slots")
    held = _counts(ranked, shards)
    columns = ["doc_id", "size", "text_crc32"]
    rest = marked.where(F.col("link").isNull()).select(*columns)
    rest = tables.gapless_rank(rest.withColumn("_all", F.lit(0)), "_all", ["doc_id", "text_crc32"], total, "_place")
    ends, free = [], 0
    for q, n in zip(quotas, held, strict=True):
        free += q - n
        ends.append(free)
    shard = F.size(F.filter(F.array(*(F.lit(e).cast("long") for e in ends)), lambda e: e <= F.col("_place")))
    begins = [0, *ends[:-1]]
    rest = rest.withColumn("shard", shard).withColumn("slot", _at(held, F.col("shard")) + F.col("_place") - _at(begins, F.col("shard")))
    placed = ranked.select(*columns, "shard", "slot").unionByName(rest.select(*columns, "shard", "slot"))
    return placed.select(*columns, F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and ``slot``, which replace columns of those names.

    Rows that repeat an id get the places of that id one each.
    """
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    places = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    places = places.select("*", F.row_number().over(Window.partitionBy("doc_id").orderBy("shard", "slot")).alias("copy"))
    kept = docs.drop("shard", "slot").select("doc_id", F.struct("*").alias("document")).withColumn("copy", copy)
    same = kept["doc_id"].eqNullSafe(places["doc_id"]) & (kept["copy"] == places["copy"])
    return kept.join(places, same).select("document.*", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of ``documents``."""
    return assign_shards(tables.read(spark, folder, "documents"))
