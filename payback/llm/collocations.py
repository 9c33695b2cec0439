"""Find phrases whose words keep together more than their frequency explains.

Phrases are counted exactly in counting quotient filters. Each word has a number of 64 bits, made from its language and
spelling, and a phrase packs the numbers of its words. An invertible step mixes the later words into the first number. Its
upper bits, the quotient, then spread any text evenly and say which filter counts the phrase; the filter stores
everything else, the remainder, so no two phrases ever share a counter. Counters are bytes: a count is written as its
digits in base 32, a record for each digit that is not zero. So filters merge by putting their records together
and adding up equal ones. Each task builds filters of its texts, and one task merges all filters of a quotient.

A phrase is only as frequent as its parts. So words are counted first, then pairs of frequent words, then triples of
frequent pairs. Tasks know frequent parts from a bitmap of fixed size. Where it grows full it lets more rare phrases
through, which their own count removes later; it never hides a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payback.llm import tables, textscan

#: Least count of a phrase, and the share in per cent of its count at which a longer phrase replaces it.
MIN_COUNT, REPLACED = 10, 50
TOP = 2_000
#: Bits of the bitmap of frequent parts (8 MB).
BITMAP_BITS = 26
#: Text that is counted at once, and the words whose phrases one filter counts.
SLICE_BYTES, WORDS_PER_FILTER = 6 << 20, 500_000

_BUCKETS = 256
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATOR = _PIECE_END.copy()
_SEPARATOR[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Tokens:
    """Words of some texts in order: their numbers, places, texts, and whether the next word belongs to the same piece."""

    ids: np.ndarray
    words: textscan.Words
    text_of: np.ndarray
    joined: np.ndarray


def read_tokens(texts: textscan.Texts, languages: np.ndarray) -> Tokens:
    """``languages`` holds a number for the language of each text."""
    words = textscan.split_words(texts, lower=True, separator=_SEPARATOR)
    text_of = words.text_of()
    piece = np.cumsum(_PIECE_END[texts.data], dtype=np.int32)[words.starts] if len(texts.data) else words.starts
    joined = np.zeros(len(text_of), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (text_of[1:] == text_of[:-1])
    return Tokens(textscan.mix(words.hashes ^ languages[text_of]), words, text_of, joined)


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[textscan.Texts, Tokens]]:
    languages = batch.column("language").to_numpy().view(np.uint64)
    for texts in textscan.text_slices(batch.column("text"), SLICE_BYTES):
        yield texts, read_tokens(texts, languages[texts.first_row : texts.first_row + len(texts)])


def _spellings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[data[places]])]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, id, word, n) for each word of each slice, and the number of all its words with a null word."""
    for batch in batches:
        for texts, tokens in _tokens(batch):
            ids, first, counts = np.unique(tokens.ids, return_index=True, return_counts=True)
            spelled = _spellings(texts.data, tokens.words.starts[first], tokens.words.ends[first])
            totals = np.diff(tokens.words.offsets)
            rows = np.concatenate([tokens.text_of[first], np.flatnonzero(totals)]) + texts.first_row
            numbers = np.concatenate([ids.view(np.int64), np.zeros(np.count_nonzero(totals), np.int64)])
            words = pa.concat_arrays([spelled, pa.nulls(len(rows) - len(ids), pa.string())])
            counts = np.concatenate([counts, totals[totals > 0]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(rows)), pa.array(numbers), words, pa.array(counts)], ["lang", "id", "word", "n"]
            )


# ---------------------------------------------------------------------------
# Counting quotient filters
# ---------------------------------------------------------------------------


def _remainder_bytes(quotient_bits: int) -> int:
    return -(-(64 - quotient_bits) // 8)


def write_filters(first: np.ndarray, rest: list[np.ndarray], quotient_bits: int) -> tuple[np.ndarray, pa.Array]:
    """Count phrases and return the quotients that occur with the filter of each.

    ``first`` holds the mixed first numbers and ``rest`` those of the later words. A record is the part of the
    first number below the quotient, the other numbers in full, and a byte for a digit of the count and its place.
    """
    first, rest, counts = _added_up(first, rest, np.ones(len(first), np.int64))
    digits = [(counts >> (5 * place)) & 31 for place in range(8)]
    which = np.concatenate([np.flatnonzero(digit) for digit in digits])
    counter = np.concatenate([digit[digit > 0] | place << 5 for place, digit in enumerate(digits)]).astype(np.uint8)
    order = np.argsort(which, kind="stable")
    which, counter = which[order], counter[order]
    columns = [first[which, None].view(np.uint8)[:, : _remainder_bytes(quotient_bits)]]
    columns += [numbers[which, None].view(np.uint8) for numbers in rest]
    records = np.concatenate([*columns, counter[:, None]], axis=1)
    quotients = _quotient(first[which], quotient_bits)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    offsets = np.append(starts, len(quotients)) * records.shape[1]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(records))]
    return quotients[starts], pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(pa.binary())


def read_filters(filters: list[bytes], quotient: int, quotient_bits: int, size: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Merge filters of one quotient: the mixed first numbers, the later ones, and the count of each phrase of ``size`` words."""
    low = _remainder_bytes(quotient_bits)
    records = np.frombuffer(b"".join(filters), np.uint8).reshape(-1, low + 8 * (size - 1) + 1)
    first = np.zeros((len(records), 8), np.uint8)
    first[:, :low] = records[:, :low]
    first = first.view(np.uint64)[:, 0]
    if quotient_bits:
        kept = np.uint64((1 << (64 - quotient_bits)) - 1)
        first = (first & kept) | np.uint64(quotient << (64 - quotient_bits))
    rest = [np.ascontiguousarray(records[:, low + 8 * k : low + 8 * k + 8]).view(np.uint64)[:, 0] for k in range(size - 1)]
    counter = records[:, -1].astype(np.int64)
    return _added_up(first, rest, (counter & 31) << (5 * (counter >> 5)))


def _quotient(first: np.ndarray, quotient_bits: int) -> np.ndarray:
    return (first >> np.uint64(64 - quotient_bits)).astype(np.int64) if quotient_bits else np.zeros(len(first), np.int64)


def _added_up(first: np.ndarray, rest: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Each different phrase once, in order, with the sum of its counts."""
    order = np.argsort(first, kind="stable")

    def starts() -> np.ndarray:
        new = np.ones(len(order), bool)
        new[1:] = first[order[1:]] != first[order[:-1]]
        same = ~new
        for numbers in rest:
            new[1:] |= numbers[order[1:]] != numbers[order[:-1]]
        return new, (same & new).any()

    new, mixed = starts()
    if mixed:  # different phrases with an equal first number may lie in turns
        order = np.lexsort((*rest, first))
        new, _ = starts()
    at = np.flatnonzero(new)
    sums = np.add.reduceat(counts[order], at) if len(at) else counts[:0]
    return first[order[at]], [numbers[order[at]] for numbers in rest], sums


# ---------------------------------------------------------------------------
# Phrases
# ---------------------------------------------------------------------------


def _frequent(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bitmap_of(numbers: DataFrame) -> np.ndarray:
    """The bitmap of the column ``number``; at most its own size comes to the driver."""
    place = F.shiftrightunsigned("number", 64 - BITMAP_BITS)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    parts = numbers.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("part")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[parts["part"].to_numpy()] = parts["bits"].to_numpy().view(np.uint64)
    return bitmap


def _phrase_filters(bitmap, size: int, quotient_bits: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in _tokens(batch):
                if len(tokens.ids) < size:
                    continue
                # A phrase's number is that of its first word plus the mixed number of the phrase after it.
                pairs = tokens.ids[:-1] + textscan.mix(tokens.ids[1:])
                if size == 2:
                    known = _frequent(bitmap.value, tokens.ids)
                    at = np.flatnonzero(tokens.joined[:-1] & known[:-1] & known[1:])
                    first, rest = pairs[at], [tokens.ids[at + 1]]
                else:
                    known = _frequent(bitmap.value, pairs) & tokens.joined[:-1]
                    at = np.flatnonzero(known[:-1] & known[1:])
                    first, rest = tokens.ids[at] + textscan.mix(pairs[at + 1]), [tokens.ids[at + 1], tokens.ids[at + 2]]
                quotients, filters = write_filters(first, rest, quotient_bits)
                yield pa.RecordBatch.from_arrays([pa.array(quotients), filters], ["quotient", "filter"])

    return count


def count_phrases(docs: DataFrame, frequent_parts: DataFrame, size: int, quotient_bits: int, min_count: int) -> DataFrame:
    """``number, w1, w2[, w3], a``: phrases of 2 or 3 words that occur ``min_count`` times or more.

    ``docs`` has ``text`` and the number ``language``; ``frequent_parts`` has the ``number`` of each phrase one
    word shorter that is frequent enough.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_of(frequent_parts))
    filters = docs.mapInArrow(_phrase_filters(bitmap, size, quotient_bits), "quotient bigint, filter binary")
    names = ["number", *(f"w{k + 1}" for k in range(size)), "a"]

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        first, rest, counts = read_filters(table["filter"].to_pylist(), key[0].as_py(), quotient_bits, size)
        at = np.flatnonzero(counts >= min_count)
        first, rest = first[at], [numbers[at] for numbers in rest]
        after = rest[0] if size == 2 else rest[0] + textscan.mix(rest[1])
        columns = [first, first - textscan.mix(after), *rest]
        return pa.table([*(pa.array(c.view(np.int64)) for c in columns), pa.array(counts[at])], names=names)

    return filters.groupBy("quotient").applyInArrow(merge, ", ".join(f"{name} bigint" for name in names))


def _score(left: str, right: str) -> Column:
    """A million times a²/(l·r), rounded down; decimals of 38 digits keep the products exact."""
    return F.expr(f"(1000000BD * CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(15,0))) div (CAST({left} AS DECIMAL(19,0)) * CAST({right} AS DECIMAL(19,0)))")


def mine_collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, replaced: int = REPLACED) -> DataFrame:
    """The ``top`` phrases of 2 and 3 words of each language whose words keep together most.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A-Z count as a-z. Texts are cut into pieces at
    ``.,;:!?`` and line ends, and pieces into words at blanks and tabs; a phrase lies within a piece. A null text is
    empty and a null language counts as ``und``. Repeated rows count each time. A table without frequent
    phrases gives no rows.

    A phrase that occurs ``a`` times, at least ``min_count``, is cut in two where ``a² / (l · r)`` is least; ``l`` and ``r``
    are the counts of the parts. The score is a million times that, rounded down. A phrase is left out if a longer frequent
    one holds it and occurs at least ``replaced`` per cent as often. Returned are lang, rank, phrase, a, l, r, n (all words of
    the language) and score; ties go to the more frequent phrase, then to the first in byte order.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    counted = docs.mapInArrow(_count_words, "lang string, id bigint, word string, n bigint")
    counted = counted.groupBy("lang", "id", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word").isNull())
    counted = tables.store(counted, "phrase-words")
    totals = counted.where("word IS NULL").select("lang", "n")
    words = counted.where("word IS NOT NULL")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    quotient_bits = min(max(4, (n_words // WORDS_PER_FILTER).bit_length()), 40)

    pairs = count_phrases(docs, words.select(F.col("id").alias("number")), 2, quotient_bits, min_count)
    pairs = tables.store(pairs, "phrase-pairs")
    triples = tables.store(count_phrases(docs, pairs.select("number"), 3, quotient_bits, min_count), "phrase-triples")

    left = words.select(F.col("id").alias("w1"), "lang", F.col("word").alias("word1"), F.col("n").alias("l"))
    right = words.select(F.col("id").alias("w2"), F.col("word").alias("word2"), F.col("n").alias("r"))
    pairs = tables.store(pairs.join(left, "w1").join(right, "w2"), "phrase-pairs")

    before = pairs.select("w1", "w2", "lang", "word1", "word2", F.col("l").alias("f1"), F.col("a").alias("f12"))
    after = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("r").alias("f3"), F.col("a").alias("f23"))
    triples = triples.join(before, ["w1", "w2"]).join(after, ["w2", "w3"])
    triples = triples.withColumns({"cut1": _score("f1", "f23"), "cut2": _score("f12", "f3")})
    first_cut = F.col("cut1") <= F.col("cut2")
    long = triples.select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        "a",
        F.when(first_cut, F.col("f1")).otherwise(F.col("f12")).alias("l"),
        F.when(first_cut, F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least("cut1", "cut2").alias("score"),
    )
    holding = triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    holding = holding.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    short = pairs.join(holding, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < replaced * F.col("a"), F.lit(True)))
    short = short.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r", _score("l", "r").alias("score"))

    # The best of each bucket are found first, so that a language with most phrases is spread over tasks.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = long.unionByName(short).withColumn("_bucket", F.pmod(F.xxhash64("phrase"), F.lit(_BUCKETS)))
    best = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("lang", "_bucket").orderBy(*order))).where(F.col("_place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of ``documents`` whose words keep together most."""
    return mine_collocations(tables.read(spark, folder, "documents"))
