"""Remove passages of 200 bytes or more that occur elsewhere in the corpus.

This is prefix doubling over a thinned set of positions. Start positions are ranked by growing
lengths of what they hold; those that prove unique leave early, and the rest are ranked again:

1. Every 200-byte string is stood for by its least part of the round's length, by hash. Neighbouring
   strings share that part, so they form stretches, and only one row for each is sorted.
2. A stretch whose part occurs once holds nothing repeated. Equal stretches are repeated throughout.
3. What is left lies at the edges of repeated passages. It goes on to the next, longer part. In the
   last round the part is the whole string, which settles everything.

Spark counts and joins the hashes. Texts are shuffled in compressed form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

LENGTH = 200
#: Length of the parts in each round.
PARTS = (64, 136, 176, LENGTH)
#: Bytes of a text that are searched at once. Places within them take 20 bits.
PIECE_BYTES = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)
_STRETCH = "doc_id:bigint,first:bigint,more:int,alone:boolean,part:bigint,whole:bigint"
_SOURCE = "doc_id:bigint,begins:array<bigint>,sizes:array<bigint>,packed:binary"


@cache
def _scale() -> tuple[np.ndarray, np.ndarray]:
    """Powers that the hashes of a piece need, and their inverses."""
    n = PIECE_BYTES + LENGTH + 1
    return textscan._powers(textscan._BASE, n), textscan._powers(textscan._INVERSE, n)


def stretches(data: np.ndarray, offsets: np.ndarray, part: int) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte strings with the same least part.

    Text i is ``data[offsets[i]:offsets[i + 1]]``. Returns each run's text, first and last start (in ``data``), the
    hash of its part and the hash of all its bytes.
    """
    starts, (up, down) = len(data) - LENGTH + 1, _scale()
    if starts < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(textscan._BYTE_CODE[data] * up[: len(data)], out=sums[1:])
    parts = (sums[part:] - sums[:-part]) * down[: len(data) - part + 1]
    least, width, span = (parts & ~_PLACE) | np.arange(len(parts), dtype=np.uint64), 1, LENGTH - part + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    chosen = np.minimum(least[:starts], least[span - width : span - width + starts]) & _PLACE
    new = np.ones(starts + 1, bool)
    new[1:-1] = chosen[1:] != chosen[:-1]
    new[offsets[offsets < starts]] = True
    bounds = np.flatnonzero(new)
    first, last = bounds[:-1], bounds[1:] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(last, offsets[text + 1] - LENGTH)
    text, first, last = (x[last >= first] for x in (text, first, last))
    whole = (sums[last + LENGTH] - sums[first]) * down[first] + (last - first).astype(np.uint64)
    return text, first, last, parts[chosen[first].astype(np.int64)], whole


def _rows(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, begins: np.ndarray, alone: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
    """Stretches of some texts, searched in pieces of bounded size. Text i starts at ``begins[i]`` of document ``ids[i]``."""
    row = 0
    while row < len(ids):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        for at in range(int(offsets[row]), max(int(offsets[stop]) - LENGTH + 1, 0), PIECE_BYTES):
            end = min(at + PIECE_BYTES + LENGTH - 1, int(offsets[stop]))
            inner = np.clip(offsets[row : stop + 1] - at, 0, end - at)
            text, first, last, part_hash, whole = stretches(data[at:end], inner, part)
            text += row
            columns = [ids[text], first + at - offsets[text] + begins[text], (last - first).astype(np.int32), alone[text]]
            columns += [part_hash.view(np.int64), whole.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "first", "more", "alone", "part", "whole"])
        row = stop


def _find_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for texts in textscan.text_slices(batch.column("text")):
            n = len(texts)
            yield from _rows(texts.data, texts.offsets, ids[texts.first_row :][:n], np.zeros(n, np.int64), np.ones(n, bool), PARTS[0])


def _pack(data: bytes) -> bytes:
    return pa.Codec("zstd", 3).compress(data, asbytes=True)


def _unpack(row: dict) -> bytes:
    return pa.Codec("zstd").decompress(row["packed"], sum(row["sizes"]), asbytes=True)


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        columns = [pa.array([[0]] * len(texts), pa.list_(pa.int64())), pa.array([[len(t)] for t in texts], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns, pa.array(map(_pack, texts), pa.binary())], ["doc_id", "begins", "sizes", "packed"]
        )


def _together(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Lists of rows whose bytes make up a few megabytes, or of one longer row."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += sum(row["sizes"])
        if size >= textscan.SLICE_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _open_bytes(row: dict) -> dict:
    """Only the bytes of a document's open stretches."""
    data, begins, opened = _unpack(row), np.array(row["begins"]), row["opened"]
    offsets = np.concatenate([[0], np.cumsum(row["sizes"])])
    first = np.array([o["first"] for o in opened])
    k = np.searchsorted(begins, first, "right") - 1
    sizes = [o["more"] + LENGTH for o in opened]
    kept = b"".join(data[at : at + size] for at, size in zip(offsets[k] + first - begins[k], sizes, strict=True))
    return {"doc_id": row["doc_id"], "begins": first.tolist(), "sizes": sizes, "packed": _pack(kept), "alone": [o["alone"] for o in opened]}


def _narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _together(map(_open_bytes, _single_rows(batches))):
        yield pa.RecordBatch.from_pylist(group)


def _find_in_open(part: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _together(_single_rows(batches)):
            data = np.frombuffer(b"".join(map(_unpack, group)), np.uint8)
            sizes, begins, alone = (np.concatenate([row[c] for row in group]) for c in ("sizes", "begins", "alone"))
            ids = np.repeat([row["doc_id"] for row in group], [len(row["sizes"]) for row in group])
            yield from _rows(data, np.concatenate([[0], np.cumsum(sizes)]), ids, begins, alone, part)

    return find


def _settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stretches into those repeated throughout and those to be ranked by a longer part.

    Of equal stretches, one goes on to stand for all (not ``alone``) where others with the same part are open.

    Counts are stored before they are joined: Spark can then split a part that very many stretches share.
    """
    parts = found.groupBy("part").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    parts = tables.store(parts.where("n > 1").select("part", F.expr("low < high").alias("mixed")), "repeat-parts")
    shared = found.join(parts, "part").select(
        "doc_id", "first", "more", "alone", *(F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("part", "whole"))
    )
    shared = tables.store(shared, "repeat-shared")
    mixed = shared.where("part IS NOT NULL").withColumn("place", F.xxhash64("doc_id", "first"))
    kinds = mixed.groupBy("part", "whole").agg(F.count("*").alias("n"), F.min("place").alias("one"), F.max("alone").alias("asks"))
    still = kinds.where("n = 1 AND asks").select("part").distinct().withColumn("open", F.lit(True))
    kinds = tables.store(kinds.drop("asks").join(still, "part", "left").where("n > 1 OR open"), "repeat-kinds")
    ranked = mixed.join(kinds, ["part", "whole"])
    ranked = ranked.select("doc_id", "first", "more", "alone", "n", F.expr("open AND place = one").alias("open"))
    ranked = tables.store(ranked, "repeat-ranked")
    repeated = shared.where("part IS NULL AND alone").unionByName(ranked.where("n > 1 AND alone"), allowMissingColumns=True)
    opened = ranked.where("open").select("doc_id", "first", "more", F.expr("alone AND n = 1").alias("alone"))
    return repeated.select("doc_id", "first", "more"), opened


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where repeated 200-byte strings start: ``doc_id``, the ``first`` start of each stretch of them and how many ``more`` follow it.

    ``docs`` has unique ``doc_id`` and ``text``.
    """
    found = tables.store(docs.mapInArrow(_find_in_texts, _STRETCH), "repeat-stretches")
    repeated, opened = _settle(found)
    source = docs.mapInArrow(_pack_texts, _SOURCE)
    for part in PARTS[1:]:
        opened = opened.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "more", "alone"))).alias("opened"))
        source = source.select("doc_id", "begins", "sizes", "packed").join(opened.hint("merge"), "doc_id")
        source = tables.store(source.mapInArrow(_narrow, _SOURCE + ",alone:array<boolean>"), "repeat-open")
        found = tables.store(source.mapInArrow(_find_in_open(part), _STRETCH), "repeat-stretches")
        settled, opened = _settle(found)
        repeated = repeated.unionByName(settled)
    return repeated


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the covered bytes out of each text."""
    for batch in batches:
        rows = []
        for row in _single_rows([batch]):
            data, covered = _unpack(row), []
            for s in sorted(row["spans"] or [], key=lambda s: s["first"]):
                end = s["first"] + s["more"] + LENGTH
                if covered and s["first"] <= covered[-1][1]:
                    covered[-1][1] = max(covered[-1][1], end)
                else:
                    covered.append([s["first"], end])
            kept, at = hashlib.sha256(), 0
            for begin, end in covered:
                kept.update(data[at:begin])
                at = end
            kept.update(data[at:])
            removed = sum(end - begin for begin, end in covered)
            rows.append((row["doc_id"], len(data), removed, len(covered), kept.hexdigest()))
        yield pa.RecordBatch.from_pylist([dict(zip(_RESULT.names, r, strict=True)) for r in rows], _RESULT)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the bytes that a repeated 200-byte string covers.

    ``docs`` has ``doc_id`` and ``text``. Strings may repeat within a text and may overlap; they never cross
    texts, and all are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_sha256`` (of the remaining bytes). A text that is null is empty. An id names one document. An empty
    table gives an empty result. Other columns play no part.
    """
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs.where(F.octet_length("text") >= LENGTH))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "more")).alias("spans"))
    whole = docs.mapInArrow(_pack_texts, _SOURCE).join(spans.hint("merge"), "doc_id", "left")
    return whole.mapInArrow(_cut, "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of every document of ``documents``."""
    return remove_repeats(tables.read(spark, folder, "documents"))
