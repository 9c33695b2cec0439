"""Score documents by how well a small network predicts each word from the words on both sides.

Words are the leaves of a tree with 16 branches at every node. A word's path comes from
its neighbours in the corpus: each bit says on which side of a fixed random plane their
mean lies, so words used alike lie close together. The tree grows with the number of
distinct words. From the nearest words on both sides the network predicts every branch of
a word's path; words that end in one leaf are told apart by their corpus counts. Rare words
share a leaf of their own. A document's score is the sum of the log-probabilities of all
its words (masked pseudo-likelihood).

Words are counted in a table, however many there are. Only the common ones go to every
task; the probabilities of the rare ones are joined to the words of each document. Training
reads all documents. They are dealt into groups by their content, every group improves the
same starting weights in a fixed order, and Spark averages the results by number of words.
Hence scores do not depend on how the table is partitioned, and only sums as large as the
network reach the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

#: A word is common if it makes up at least this part of all words, so there are no more than this many.
COMMON = 1 << 20
#: Branches of a node; rare words take one more, and places outside the text are seen as yet another.
BRANCHES, RARE, OUTSIDE = 16, 16, 17
#: Bits of a word's path that its neighbours give: enough for four levels, which suit 16 ** 8 distinct words.
PATH_BITS = 16
#: Places of the words that the network sees, relative to the word it predicts, and how many branches of their paths.
CONTEXT, SEEN_LEVELS = (-2, -1, 1, 2), 2
HIDDEN, ROUNDS, STEP_WORDS, RATE = 24, 2, 512, 0.5
#: Words in a training group.
GROUP_WORDS = 1_000_000

_INPUTS = len(CONTEXT) * SEEN_LEVELS * (OUTSIDE + 1)
_LEAST = 1e-9


@dataclass
class Vocabulary:
    """The common words, sorted by hash, with their leaves and log-probabilities there, and the tree.

    ``branches`` holds the path to each leaf, and ``prior`` the log-probabilities in the corpus of all branches of the nodes on
    it. The last leaf holds the rare words.
    """

    words: np.ndarray
    leaves: np.ndarray
    within: np.ndarray
    branches: np.ndarray
    prior: np.ndarray
    total: int

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each word, and its log-probability there (0 if the word is rare)."""
        if not len(self.words):
            return np.full(len(hashes), len(self.branches) - 1), np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        common = self.words[at] == hashes
        return np.where(common, self.leaves[at], len(self.branches) - 1), np.where(common, self.within[at], 0.0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's number and, for each plane, how many of its neighbours lie above it."""
    names = ["word", "n", *(f"s{j}" for j in range(PATH_BITS))]
    for batch in batches:
        for texts in textscan.text_slices(batch.column("text")):
            words = textscan.split_words(texts, lower=True)
            if not len(words.hashes):
                continue
            code = words.hashes.astype(np.uint32)  # 16 bits as a left neighbour, 16 as a right one
            sides = np.zeros((len(code), 2), np.uint16)
            sides[1:, 0], sides[:-1, 1] = code[:-1] & 0xFFFF, code[1:] >> 16
            edges = words.offsets[:-1][np.diff(words.offsets) > 0]
            sides[edges, 0], sides[edges - 1, 1] = 0, 0  # the word before a text's first ends the text before
            bits = np.unpackbits(sides.view(np.uint8), axis=1)
            order = np.argsort(words.hashes)
            found = words.hashes[order]
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            sums = np.add.reduceat((bits[:, :PATH_BITS] + bits[:, PATH_BITS:])[order], first, axis=0, dtype=np.int64)
            columns = [found[first].view(np.int64), np.diff(np.append(first, len(found))), *sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)


def _tree(leaf_words: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The path to every leaf and the log-probabilities at its nodes, from the number of words by leaf."""
    leaf = np.arange(BRANCHES**levels)
    branches, prior = [], []
    for level in range(levels):
        above = BRANCHES**level  # nodes of this level; below the first, rare words have one more
        branches.append(np.append(leaf // BRANCHES ** (levels - level - 1) % BRANCHES, RARE))
        nodes = np.append(leaf // BRANCHES ** (levels - level), above if level else 0)
        counts = np.zeros((above + 1, BRANCHES + 1))
        np.add.at(counts, (nodes, branches[-1]), leaf_words)
        share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        prior.append(np.log(np.maximum(share, _LEAST))[nodes])
    return np.stack(branches, 1), np.concatenate(prior, 1).astype(np.float32)


def count_words(docs: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The common words with their tree, and the log-probability ``within`` its leaf of every rare ``word``."""
    sums = [f"s{j}" for j in range(PATH_BITS)]
    found = docs.select("text").mapInArrow(_count, ",".join(f"{c} bigint" for c in ["word", "n", *sums]))
    counts = tables.store(found.groupBy("word").agg(*(F.sum(c).alias(c) for c in ["n", *sums])), "word-counts")
    distinct, total, *above = counts.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ["n", *sums])).first()
    # As many leaves as the root of the number of words, so that neither the tree nor its leaves grow large.
    levels = min(max(SEEN_LEVELS, math.ceil(math.log(max(distinct, 1), BRANCHES) / 2)), PATH_BITS // 4)
    sides = (F.when(F.col(f"s{j}") / F.col("n") > above[j] / max(total, 1), 1 << j).otherwise(0) for j in range(4 * levels))
    leaf = sum(sides, F.lit(0)).cast("int")
    is_common = F.col("n") * COMMON >= total
    common = counts.where(is_common).select("word", "n", leaf.alias("leaf")).toArrow()  # COMMON rows at most
    words, n, leaves = (common.column(c).to_numpy() for c in common.column_names)
    words = words.astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, n, leaves = words[order], n[order].astype(np.int64), leaves[order].astype(np.int64)
    leaf_words = np.bincount(leaves, n, BRANCHES**levels + 1)
    leaf_words[-1] = rare = total - int(n.sum())
    vocabulary = Vocabulary(words, leaves, np.log(n / leaf_words[leaves]), *_tree(leaf_words, levels), total)
    return vocabulary, counts.where(~is_common).select("word", F.log(F.col("n") / F.lit(float(max(rare, 1)))).alias("within"))


def _contexts(leaves: np.ndarray, offsets: np.ndarray, branches: np.ndarray) -> np.ndarray:
    """The input rows of each word's neighbours, one word a column; places outside the text have rows of their own."""
    n, lengths = len(leaves), np.diff(offsets)
    rows = np.empty((len(CONTEXT) * SEEN_LEVELS, n), np.int64)
    for level in range(SEEN_LEVELS):
        seen = branches[:, level].take(leaves)
        for k, shift in enumerate(CONTEXT):
            row = rows[k * SEEN_LEVELS + level]
            if shift < 0:
                row[-shift:] = seen[:shift]
            else:
                row[:-shift] = seen[shift:]
            for j in range(abs(shift)):  # the words of each text that are too close to its edge
                long = lengths > j
                row[offsets[:-1][long] + j if shift < 0 else offsets[1:][long] - 1 - j] = OUTSIDE
    rows += np.arange(len(rows))[:, None] * (OUTSIDE + 1)
    return rows


def _forward(weights: list[np.ndarray], rows: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values, and probabilities of all branches at each word's nodes, given their log-probabilities without context."""
    hidden = weights[1] + weights[0].take(rows[0], 0)
    for row in rows[1:]:
        hidden += weights[0].take(row, 0)
    hidden /= 1 + np.abs(hidden)
    p = hidden @ weights[2]
    np.clip(p, -60, 60, out=p)  # keeps the exponentials finite
    p += prior
    np.exp(p, out=p)
    nodes = p.reshape(-1, BRANCHES + 1)
    nodes /= (nodes @ np.ones(BRANCHES + 1, np.float32))[:, None]
    return hidden, p


def _taken(p: np.ndarray, branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``p`` holds the branches that the words' paths take."""
    return np.arange(len(p))[:, None], branches + np.arange(branches.shape[1]) * (BRANCHES + 1)


def _shapes(levels: int) -> list[tuple[int, ...]]:
    return [(_INPUTS, HIDDEN), (HIDDEN,), (HIDDEN, levels * (BRANCHES + 1))]


def _unpack(flat: np.ndarray, levels: int) -> list[np.ndarray]:
    shapes = _shapes(levels)
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [part.reshape(s).astype(np.float32) for part, s in zip(np.split(flat, ends[:-1]), shapes, strict=True)]


def train_step(weights: list[np.ndarray], rows: np.ndarray, wanted: np.ndarray, prior: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the mean loss of some words, whose paths take the branches ``wanted``."""
    hidden, error = _forward(weights, rows, prior)
    error[_taken(error, wanted)] -= 1
    error *= np.float32(rate / len(wanted))
    back = (error @ weights[2].T) * (1 - np.abs(hidden)) ** 2
    weights[2] -= hidden.T @ error
    weights[1] -= back.sum(0)
    seen = np.zeros((len(wanted), len(weights[0])), np.float32)
    seen.reshape(-1)[rows + np.arange(len(wanted)) * len(weights[0])] = 1
    weights[0] -= seen.T @ back


def _train_group(start: np.ndarray, vocabulary: Vocabulary, columns: Iterator[pa.Array]) -> tuple[np.ndarray, int]:
    """Weights after one pass over a group's texts, and its number of words.

    Steps run on across texts, so they do not depend on the batches in which the texts arrive.
    """
    levels = vocabulary.branches.shape[1]
    weights, total = _unpack(start, levels), 0
    rows, leaves = np.empty((len(CONTEXT) * SEEN_LEVELS, 0), np.int64), np.empty(0, np.int64)

    def steps(stop: int) -> None:
        for at in range(0, stop, STEP_WORDS):
            part = leaves[at : min(at + STEP_WORDS, stop)]
            prior = vocabulary.prior.take(part, 0)
            train_step(weights, rows[:, at : at + len(part)], vocabulary.branches[part], prior, RATE)

    for column in columns:
        for texts in textscan.text_slices(column):
            words = textscan.split_words(texts, lower=True)
            found, _ = vocabulary.look_up(words.hashes)
            rows = np.concatenate([rows, _contexts(found, words.offsets, vocabulary.branches)], 1)
            leaves, total = np.concatenate([leaves, found]), total + len(found)
            whole = len(leaves) // STEP_WORDS * STEP_WORDS
            steps(whole)
            rows, leaves = rows[:, whole:], leaves[whole:]
    steps(len(leaves))
    return np.concatenate([w.reshape(-1) for w in weights]).astype(np.float64), total


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of one group, in order."""
    for batch in batches:
        group = batch.column("group").to_numpy()
        edges = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), len(group)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b > a:
                yield int(group[a]), batch.column("text").slice(a, b - a)


def _train(start: np.ndarray, vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, total = np.zeros(len(start)), 0
        for _, runs in itertools.groupby(_groups(batches), key=lambda run: run[0]):
            trained, n = _train_group(start, vocabulary, (column for _, column in runs))
            flat, total = flat + trained * n, total + n
        if total:
            columns = [np.arange(len(flat)), flat, np.full(len(flat), total)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "value", "n"])

    return run


def fit_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Weights trained on all documents, as one flat array. Without training, they predict a word's share of the corpus."""
    random = np.random.default_rng(7)
    inputs, *others = _shapes(vocabulary.branches.shape[1])
    flat = np.concatenate([random.normal(0, 0.3, int(np.prod(inputs))), np.zeros(sum(int(np.prod(s)) for s in others))])
    groups = vocabulary.total // GROUP_WORDS + 1
    key = F.xxhash64("doc_id", "text")
    dealt = docs.select("text", key.alias("key"), F.pmod(key, F.lit(groups)).cast("int").alias("group"))
    # A task takes one group or several, as many as the session's shuffle partitions ask for.
    parts = min(groups, max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), groups // 64))
    dealt = dealt.repartitionById(parts, F.col("group") % parts).sortWithinPartitions("group", "key").select("text", "group")
    for _ in range(rounds):
        trained = dealt.mapInArrow(_train(flat, vocabulary), "place bigint, value double, n bigint")
        for place, value in trained.groupBy("place").agg(F.sum("value") / F.sum("n")).collect():  # one row for each weight
            flat[place] = value
    return flat


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The log-likelihood of each document under a network trained on all of them.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``, ``log_likelihood`` (natural logarithm) and
    ``per_word``. A text that is null or has no words scores 0, with a null ``per_word``. Repeated rows score
    alike. An empty table gives an empty result. Other columns play no part. Scores are the same for every
    partitioning of ``docs``, up to the last digits.
    """
    docs = docs.select("doc_id", "text")
    vocabulary, others = count_words(docs)
    flat = fit_network(docs, vocabulary, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = vocabulary.branches
        weights = _unpack(flat, branches.shape[1])
        for batch in batches:
            for texts in textscan.text_slices(batch.column("text")):
                words = textscan.split_words(texts, lower=True)
                offsets = words.offsets
                leaves, found = vocabulary.look_up(words.hashes)
                rows = _contexts(leaves, offsets, branches)
                for at in range(0, len(leaves), 1024):
                    part = leaves[at : at + 1024]
                    _, p = _forward(weights, rows[:, at : at + 1024], vocabulary.prior.take(part, 0))
                    found[at : at + 1024] += np.log(p[_taken(p, branches[part])]).sum(1)
                total = np.concatenate([[0], np.cumsum(found)])
                n, sums = np.diff(offsets), total[offsets[1:]] - total[offsets[:-1]]
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                # Each text's rare words, once each with their number.
                rare = leaves == len(branches) - 1
                text, other = words.text_of()[rare], words.hashes[rare]
                order = np.lexsort((other, text))
                text, other = text[order], other[order]
                first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (other[1:] != other[:-1]))[: len(text)])
                ends = pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32())
                times = np.diff(np.append(first, len(text)))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (other[first].view(np.int64), times)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(sums), *lists], ["doc_id", "n_words", "score", "words", "times"])

    schema = "doc_id:bigint,n_words:bigint,score:double,words:array<bigint>,times:array<bigint>"
    # Rows are told apart by a number of their own, since ids may repeat.
    scored = tables.store(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "word-scores")
    rest = scored.select("row", F.inline(F.arrays_zip("words", "times"))).withColumnRenamed("words", "word").join(others, "word")
    rest = rest.groupBy("row").agg(F.sum(F.col("times") * F.col("within")).alias("rest"))
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document of ``documents``."""
    return score_documents(tables.read(spark, folder, "documents"))
