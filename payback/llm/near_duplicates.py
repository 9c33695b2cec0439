"""Find near-duplicate documents: sketches propose links, full shingle sets confirm them.

Every text becomes the set of its five-word shingles. Equal sets form one class
from the start. The sketch of a set has a bin for each coordinate; hashing puts
shingles into bins round by round until no bin is empty, which needs one round
for all but short texts. Two sets agree in a coordinate with the probability of
their similarity. Bands of coordinates bring similar classes together.

A band may gather a large family of texts. All members are first compared with
one hub, the smallest id. Each member then stands as its difference from the hub, a
short list, and two members differ in what only one of their lists holds. Members
that the hub does not link are compared with a second hub, chosen among them, so one odd
text with the smallest id cannot keep a family apart. Members outside the largest group are then compared
with all others, in blocks of bounded size. A block writes only links that join two groups, so the links of a
family stay in proportion to its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

SHINGLE_WORDS = 5
#: Least similarity of linked documents in hundredths.
SIMILARITY = 80
#: 36 bands of 5 coordinates miss a pair at the least similarity with a probability of 6e-7.
BANDS, BAND_WIDTH = 36, 5
#: Members of a family on each side of a block, and the shingles in their differences, on average.
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000

_SKETCH = "n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>"


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def sketch_sets(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches of ``size`` coordinates, one row per non-empty set.

    In round ``r`` below ``size`` each element falls into a random bin with a value of ``r`` plus a
    random fraction. From round ``size`` on, all elements go to bin ``r - size``. A bin
    keeps its least value, and a set stops after the round that fills its last bin.
    """
    n = len(offsets) - 1
    sketch = np.full((n, size), np.iinfo(np.uint64).max, np.uint64)
    open_sets = np.flatnonzero(np.diff(offsets) > 0)
    round_bits = np.uint64(56)
    for r in range(2 * size):
        if not len(open_sets):
            break
        counts = offsets[open_sets + 1] - offsets[open_sets]
        begin = np.concatenate([[0], np.cumsum(counts)])
        take = np.arange(begin[-1]) + np.repeat(offsets[open_sets] - begin[:-1], counts)
        value = textscan.mix(shingles[take] + np.uint64((r + 1) * 0xD6E8FEB86659FD93 % (1 << 64)))
        row = np.repeat(open_sets, counts)
        bins = (value % np.uint64(size)).astype(np.int64) if r < size else np.full(len(take), r - size)
        ranked = (np.uint64(r) << round_bits) | (textscan.mix(value) >> np.uint64(8))
        np.minimum.at(sketch.reshape(-1), row * size + bins, ranked)
        open_sets = open_sets[(sketch[open_sets] == np.iinfo(np.uint64).max).any(1)]
    return sketch


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in textscan.text_slices(batch.column("text")):
            shingles, offsets = textscan.shingle_sets(textscan.split_words(texts, lower=True), SHINGLE_WORDS)
            sketch = sketch_sets(shingles, offsets, BANDS * BAND_WIDTH)
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for k in range(BAND_WIDTH):
                bands = textscan.mix(bands * np.uint64(31) + sketch[:, k::BAND_WIDTH])
            bands += np.arange(BANDS, dtype=np.uint64)
            arrays = [np.diff(offsets)]
            for seed in (0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47):
                arrays.append(_sums(textscan.mix(shingles ^ np.uint64(seed)), offsets).view(np.int64))
            values = pa.array(bands.view(np.int64).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, BANDS), pa.int32()), values)
            ids = batch.column("doc_id").slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, arrays), lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted shingles of each text as bytes."""
    for batch in batches:
        for texts in textscan.text_slices(batch.column("text")):
            shingles, offsets = textscan.shingle_sets(textscan.split_words(texts, lower=True), SHINGLE_WORDS)
            ids = batch.column("doc_id").slice(texts.first_row, len(texts))
            packed = pa.array([shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, packed], ["doc_id", "shingles"])


def _similar(common, size_a, size_b, similarity: int):
    return 100 * common >= similarity * (size_a + size_b - common)


def _compare_with_hub(similarity: int):
    """Whether each member is linked with its hub, and the shingles that only one of the two has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, differences = [], []
            columns = [batch.column(c).to_pylist() for c in ("hub_set", "member_set", "family")]
            for hub_set, member_set, family in zip(*columns, strict=True):
                hub, member = np.frombuffer(hub_set, np.uint64), np.frombuffer(member_set, np.uint64)
                difference = np.setxor1d(hub, member, assume_unique=True)
                common = (len(hub) + len(member) - len(difference)) // 2
                linked.append(_similar(common, len(hub), len(member), similarity))
                differences.append(difference.view(np.int64) if family else np.zeros(0, np.int64))
            names = ["hub", "member", "size"]
            arrays = [*(batch.column(c) for c in names), pa.array(linked, pa.bool_()), pa.array(differences, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "linked", "difference"])

    return run


def _compare_with_second(similarity: int):
    """Whether each member is linked with the second hub of its family, given what sets both apart from the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            columns = [batch.column(c).to_pylist() for c in ("second_difference", "difference", "second_size", "size")]
            for one, other, size, other_size in zip(*columns, strict=True):
                apart = len(np.setxor1d(np.array(one, np.int64), np.array(other, np.int64), assume_unique=True))
                linked.append(_similar((size + other_size - apart) // 2, size, other_size, similarity))
            names = ["hub", "member", "second"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(linked, pa.bool_())], [*names, "linked"])

    return run


def _block_links(similarity: int):
    """Links between members of one block of a family; only those that join two groups."""

    def run(block: pa.Table) -> pa.Table:
        loose = block.column("loose").to_numpy()
        sides = []
        for side in (block.filter(pa.array(loose)), block.filter(pa.array(~loose))):
            lists = side.column("difference").combine_chunks()
            counts = np.diff(lists.offsets.to_numpy())
            sides.append((*(side.column(c).to_numpy().copy() for c in ("member", "size", "label")), counts, lists.flatten().to_numpy()))
        (ids, sizes, labels, counts, values), (other_ids, other_sizes, other_labels, other_counts, other_values) = sides
        order = np.argsort(other_values)
        owner, other_values = np.repeat(np.arange(len(other_ids)), other_counts)[order], other_values[order]
        begin = np.searchsorted(other_values, values)
        hits = np.searchsorted(other_values, values, "right") - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        links = []
        for i in range(len(ids)):
            if (other_labels == labels[i]).all():
                continue
            at, n = begin[ends[i] : ends[i + 1]], hits[ends[i] : ends[i + 1]]
            found = np.arange(n.sum()) + np.repeat(at - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            shared = np.bincount(owner[found], minlength=len(other_ids))
            different = counts[i] + other_counts - 2 * shared
            common = (sizes[i] + other_sizes - different) // 2
            near = np.flatnonzero(_similar(common, sizes[i], other_sizes, similarity) & (other_labels != labels[i]))
            joined, first = np.unique(other_labels[near], return_index=True)
            links += [(ids[i], other) for other in other_ids[near[first]]]
            if len(joined):
                labels[np.isin(labels, joined)] = labels[i]
                other_labels[np.isin(other_labels, joined)] = labels[i]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"hub": pairs[:, 0], "member": pairs[:, 1]})

    return run


def similar_links(groups: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links that connect all similar documents within groups of candidates.

    ``groups`` has ``key``, ``doc_id`` and ``size`` (of the shingle set). Returns pairs ``hub`` and
    ``member``: not every similar pair, but all that connect documents which the hubs leave apart.
    """
    hubs = groups.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    pairs = groups.join(hubs, "key").where("doc_id != hub").groupBy("hub", F.col("doc_id").alias("member"))
    pairs = tables.store(pairs.agg(F.max("size").alias("size"), F.max(F.col("n") > 2).alias("family")), "near-pairs")
    # The ids grow with the documents, so they are never sent to every task.
    wanted = pairs.select(F.explode(F.array("hub", "member")).alias("doc_id")).distinct().hint("merge")
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_pack_sets, "doc_id:bigint,shingles:binary")
    sets = tables.store(sets, "near-sets")
    pairs = pairs.join(sets.select(F.col("doc_id").alias("member"), F.col("shingles").alias("member_set")), "member")
    pairs = pairs.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_set")), "hub")
    schema = "hub:bigint,member:bigint,size:bigint,linked:boolean,difference:array<bigint>"
    compared = tables.store(pairs.mapInArrow(_compare_with_hub(similarity), schema), "near-compared")

    family = compared.where("size(difference) > 0")
    apart = family.where("NOT linked")
    seconds = apart.groupBy("hub").agg(F.min(F.struct("member", "size", "difference")).alias("s"))
    seconds = seconds.select(
        "hub", F.col("s.member").alias("second"), F.col("s.size").alias("second_size"), F.col("s.difference").alias("second_difference")
    )
    schema = "hub:bigint,member:bigint,second:bigint,linked:boolean"
    second = tables.store(apart.join(seconds, "hub").mapInArrow(_compare_with_second(similarity), schema), "near-second").where("linked")

    # A member's label is the hub that links it, or itself.
    family = family.join(second.drop("linked"), ["hub", "member"], "left")
    family = family.withColumn("label", F.when(F.col("linked"), F.col("hub")).otherwise(F.coalesce("second", "member")))
    groups = family.groupBy("hub", "label").agg(F.count("*").alias("n"), F.sum(F.size("difference")).alias("shingles"))
    totals = groups.groupBy("hub").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")
    )
    share = F.greatest(F.lit(1 / BLOCK), F.col("shingles") / F.col("n") / BLOCK_SHINGLES)  # blocks for each member
    blocks = totals.where("n_main < n").select(
        "hub", "main", F.ceil((F.col("n") - F.col("n_main")) * share).alias("rows"), F.ceil(F.col("n") * share).alias("columns")
    )
    family = family.join(blocks, "hub")
    place = F.xxhash64("member", F.lit("block"))
    row, column = F.pmod(place, F.col("rows")), F.pmod(place, F.col("columns"))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("rows", "columns")]
    keep = ["hub", "member", "size", "difference", "label"]
    left = family.where("label != main").select(*keep, F.lit(True).alias("loose"), row.alias("row"), every[1].alias("column"))
    right = family.select(*keep, F.lit(False).alias("loose"), every[0].alias("row"), column.alias("column"))
    others = left.unionByName(right).groupBy("hub", "row", "column").applyInArrow(_block_links(similarity), "hub:bigint,member:bigint")
    by_second = second.where("member != second").select(F.col("second").alias("hub"), "member")
    return compared.where("linked").select("hub", "member").unionByName(by_second).unionByName(others)


def group_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of each document.

    ``docs`` has ``doc_id`` and ``text``. Two documents are linked if their shingle sets (five words,
    A-Z in lower case) have ``similarity`` hundredths of their union in common. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept``, true for the document
    with that id. A text with fewer words has one shingle; one without words, or null, has none and is linked
    with nothing. An id names one document: rows that repeat it are returned each, with the same group.
    An empty table gives an empty result. Other columns play no part.
    """
    docs = docs.select("doc_id", "text")
    light = tables.store(docs.mapInArrow(_sketch_texts, f"doc_id:bigint,{_SKETCH}"), "near-sketches")
    classes = light.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    classes = tables.store(classes, "near-classes")
    bands = light.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    groups = bands.select(F.explode("bands").alias("key"), "doc_id", F.col("n_shingles").alias("size"))
    links = similar_links(groups, docs, similarity)
    components = tables.connected_components(links, "hub", "member").withColumnRenamed("node", "class_id")
    placed = light.join(classes, ["set_a", "set_b", "n_shingles"], "left").join(components, "class_id", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that are kept: one document of each group, with all columns.

    Of rows that repeat an id one stays. A row without an id cannot be told from others and stays.
    """
    groups = tables.store(group_near_duplicates(docs, similarity).select("doc_id", "kept"), "near-kept")
    rest = docs.join(groups.where("NOT kept").select("doc_id").hint("merge"), "doc_id", "left_anti")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = rest.join(repeated, "doc_id", "left_anti")
    return once.unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of every document of ``documents``."""
    return group_near_duplicates(tables.read(spark, folder, "documents"), similarity)
