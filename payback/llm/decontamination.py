"""Find training documents that hold passages of a benchmark, edited copies included.

Rare three-word runs of the test items are the seeds. Wherever a document
has a seed, the words around it are aligned with the item (Smith-Waterman), so a
copy with changed, missing or added words still scores high, while a chance
match of three words does not.

The benchmark is handled in blocks of a fixed number of words. A block's seeds
and items go to every task, so the documents are read once for each block and
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

SEED_WORDS, SPACING = 3, 3
#: Least alignment score of a leak, as a share of the score of a perfect copy.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Words of test items that one pass over the documents looks for (a few tens of megabytes in a task).
BLOCK_WORDS = 1_000_000
_FILTER_BITS = 22


@dataclass
class Lookup:
    """Sorted keys with a bit filter in front, for finding the few known ones among many hashes."""

    keys: np.ndarray

    def __post_init__(self):
        self.bits = np.zeros(1 << _FILTER_BITS, bool)
        self.bits[self.keys & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` whose value is a key."""
        maybe = np.flatnonzero(self.bits[hashes & np.uint64((1 << _FILTER_BITS) - 1)])
        if not len(self.keys):
            return maybe
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        return maybe[self.keys[at] == hashes[maybe]]


@dataclass
class Items:
    """A block of test items as word hashes, with the seeds chosen from them."""

    ids: list[int]
    words: textscan.Words
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_offset: np.ndarray


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage, as a share of a perfect copy, and the word it ends at."""
    rows, columns = max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((len(items), rows), np.uint64), np.ones((len(items), columns), np.uint64)
    for i, (a, b) in enumerate(zip(items, passages, strict=True)):
        item[i, : len(a)], passage[i, : len(b)] = a, b
    slope = -GAP * np.arange(columns + 1, dtype=np.float32)
    score = np.zeros((len(items), columns + 1), np.float32)
    best, end = np.zeros(len(items), np.float32), np.zeros(len(items), np.int64)
    for r in range(rows):
        step = np.where(passage == item[:, r : r + 1], np.float32(MATCH), np.float32(MISMATCH))
        new = np.maximum(score + np.float32(GAP), 0)
        np.maximum(new[:, 1:], score[:, :-1] + step, out=new[:, 1:])
        score = np.maximum.accumulate(new + slope, axis=1) - slope
        at = score.argmax(1)
        top = score[np.arange(len(items)), at]
        end = np.where(top > best, at - 1, end)
        best = np.maximum(best, top)
    return best / (MATCH * np.array([len(a) for a in items])), end


def _leaks(texts: textscan.Texts, items: Items, lookup: Lookup, min_score: float) -> Iterator[tuple[int, int, float, int]]:
    """Text, item, score and last word of each leak in some texts."""
    words = textscan.split_words(texts, lower=True)
    runs, run_offsets = textscan.windows(words, SEED_WORDS)
    hits = lookup.find(runs)
    first, last = np.searchsorted(items.seeds, runs[hits]), np.searchsorted(items.seeds, runs[hits], "right")
    n = last - first
    hits = np.repeat(hits, n)
    seed = np.arange(n.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    text = np.searchsorted(run_offsets, hits, "right") - 1
    item = items.seed_item[seed]
    length = np.diff(items.words.offsets)[item]
    # Seeds that place the item at about the same word of a text belong to one passage.
    begin = hits - run_offsets[text] - items.seed_offset[seed]
    places = np.unique(np.stack([text, item, begin // np.maximum(length // 2, 1)]), axis=1, return_index=True)[1]
    found: dict[tuple[int, int], tuple[float, int]] = {}
    for at in range(0, len(places), 256):
        chosen = places[at : at + 256]
        lows = [max(0, int(begin[k] - length[k])) for k in chosen]
        spans = [words.hashes[words.offsets[text[k]] :][low : int(begin[k] + 2 * length[k])] for k, low in zip(chosen, lows, strict=True)]
        spans = [s[: int(words.offsets[text[k] + 1] - words.offsets[text[k]] - low)] for s, k, low in zip(spans, chosen, lows, strict=True)]
        wanted = [items.words.hashes[items.words.offsets[item[k]] : items.words.offsets[item[k] + 1]] for k in chosen]
        for k, low, score, end in zip(chosen, lows, *align(wanted, spans), strict=True):
            pair = int(text[k]), int(item[k])
            if score >= min_score and score > found.get(pair, (0.0, 0))[0]:
                found[pair] = float(score), low + int(end)
    for (t, i), (score, end) in sorted(found.items()):
        yield t, i, score, end


def _count_words(lookup: Lookup) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for texts in textscan.text_slices(batch.column("text")):
                hashes = textscan.split_words(texts, lower=True).hashes
                total += len(hashes)
                known = lookup.find(hashes)
                seen += np.bincount(np.searchsorted(lookup.keys, hashes[known]), minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["word", "n"])

    return run


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple[list[int], textscan.Words]]:
    """Test items in blocks of about ``block_words`` words, one block at a time on the driver."""
    ids, parts, size = [], [], 0

    def block():
        return ids, textscan.split_words(next(textscan.text_slices(pa.array(parts, pa.string()), 1 << 40)), lower=True)

    for row in benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        ids, parts, size = [*ids, row.item_id], [*parts, row.text], size + row.text.count(" ") + 1
        if size >= block_words:
            yield block()
            ids, parts, size = [], [], 0
    if ids:
        yield block()


def choose_seeds(docs: DataFrame, ids: list[int], words: textscan.Words) -> Items:
    """The rarer half of each item's word runs, and the rarest of every three along it, so that each part has a seed.

    Rarity is how seldom the words occur in all documents.

    Counting words rather than whole runs keeps a passage that leaked very often from looking common.
    """
    lookup = Lookup(np.unique(words.hashes))
    counts = np.ones(len(lookup.keys))
    tally = docs.select("text").mapInArrow(_count_words(lookup), "word:bigint,n:bigint").groupBy("word").agg(F.sum("n").alias("n"))
    for word, n in tally.collect():  # one row for each word of the block at most
        counts[word] += n
    rarity = -np.log(counts)[np.searchsorted(lookup.keys, words.hashes)]
    size = SEED_WORDS
    runs, offsets = textscan.windows(words, size)
    kept, owner, places = [], [], []
    for i in range(len(ids)):
        n = offsets[i + 1] - offsets[i]
        if not n:
            continue
        at = words.offsets[i] + np.arange(n)
        rare = sum(rarity[at + k] for k in range(size))
        parts = np.arange(n) // SPACING
        rarest = np.lexsort((-rare, parts))[np.flatnonzero(np.diff(parts, prepend=-1))]
        chosen = np.union1d(np.flatnonzero(rare >= np.median(rare)), rarest)
        kept.append(runs[offsets[i] + chosen])
        owner.append(np.full(len(chosen), i))
        places.append(chosen)
    seeds, item, offset = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (kept, owner, places))
    order = np.argsort(seeds)
    return Items(ids, words, seeds[order].astype(np.uint64), item[order], offset[order])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents that hold a copy of a test item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``item_id``, ``score`` (1 for a perfect copy) and ``last_word`` (where the copy ends, counted in words from 0),
    one row for each document and item. Texts that are null or empty, and items of fewer than three words, match nothing.
    Repeated rows are reported each. Without a match or with an empty table the result is empty.
    """
    schema = "doc_id bigint, item_id bigint, score double, last_word bigint"
    out = docs.sparkSession.createDataFrame([], schema)
    for ids, words in _blocks(benchmark, block_words):
        items = choose_seeds(docs, ids, words)

        def scan(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            lookup = Lookup(items.seeds)
            for batch in batches:
                for texts in textscan.text_slices(batch.column("text")):
                    rows = list(_leaks(texts, items, lookup, min_score))
                    text, item, score, end = map(list, zip(*rows, strict=True)) if rows else ([], [], [], [])
                    doc = batch.column("doc_id").take(pa.array([texts.first_row + t for t in text], pa.int64()))
                    found = [doc, pa.array([items.ids[i] for i in item], pa.int64()), pa.array(score, pa.float64()), pa.array(end, pa.int64())]
                    yield pa.RecordBatch.from_arrays(found, ["doc_id", "item_id", "score", "last_word"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(scan, schema))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item, with all of their columns."""
    clean = docs
    for ids, words in _blocks(benchmark, block_words):
        items = choose_seeds(docs, ids, words)

        def scan(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            lookup = Lookup(items.seeds)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts in textscan.text_slices(batch.column("text")):
                    keep[[texts.first_row + t for t, *_ in _leaks(texts, items, lookup, min_score)]] = False
                yield batch.filter(pa.array(keep))

        clean = clean.mapInArrow(scan, docs.schema)
    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``documents`` that hold a copy of an item of ``benchmark``."""
    return find_leaks(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
