"""Score document quality with a small convolutional network over bytes.

The network reads every byte of a text. A byte enters as one of 16 kinds (letters, blanks, symbols, parts
of longer characters, ...) with a flag for bytes that repeat what stood just before them. Learned filters look
at three neighbouring bytes each. Their responses are averaged over chunks of ``CHUNK`` bytes, which overlap by
half and cover the whole text. Each filter then keeps its strongest chunk, so that a spoilt part counts
however long the text is, and a last layer turns these peaks into one probability.

Three bytes have only 32,768 forms, so the filters are evaluated once for each form, and reading a
text is a table lookup per byte. Training needs the labels of a bounded sample of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

#: Most documents that the network learns from, and the longest of them in characters.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 2_000, 8_000
FILTERS, ROUNDS = 16, 60
CHUNK = 128
#: Scores from here on are read as good.
GOOD = 0.3

_KINDS = 32  # 16 kinds of byte, each with and without the repeat flag
_HALF = CHUNK // 2
_LAGS = range(2, 25)
_BLOCK = 4_096  # half chunks that are looked up at once

_PAD = 0
_KIND = np.full(256, 1, np.uint8)  # control characters
for _kind, _bytes in enumerate(
    [
        b" ",
        b"\n",
        b"aeiouy",
        b"bcdfghjklmnpqrstvwxz",
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".",
        b",",
        b"!?",
        b"\"'();:-",
        b"#*$%&|<>",
        b"+/=@[\\]^_`{}~",
        bytes(range(0xC0, 0x100)),
        bytes(range(0x80, 0xC0)),
    ],
    start=2,
):
    _KIND[list(_bytes)] = _kind


@dataclass
class Network:
    """``filters[place, kind, filter]`` with their ``bias``, and the last layer's ``weights`` and ``offset``."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self) -> np.ndarray:
        """Each filter's response to each of the three-byte forms, negative ones cut to zero."""
        a, b, c = self.filters
        sums = a[:, None, None] + b[None, :, None] + c[None, None, :] + self.bias
        return np.maximum(sums, 0).reshape(-1, len(self.bias)).astype(np.float32)


@dataclass
class Forms:
    """Three-byte forms of some texts, the half chunks they are summed over, and the chunks of each text.

    Half chunk i starts at ``halves[i]``. Text i has the half chunks ``texts[i]`` to ``texts[i + 1]``; an empty one has none.
    """

    codes: np.ndarray
    halves: np.ndarray
    texts: np.ndarray


def _repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the eight bytes from each place on equal those a few bytes before, within one text."""
    flags = np.zeros(len(data), bool)
    if len(data) < 8:
        return flags
    words = np.ndarray(len(data) - 7, np.uint64, np.ascontiguousarray(data), strides=(1,))
    for lag in _LAGS:
        flags[lag : len(words)] |= words[lag:] == words[:-lag]
    edges = np.concatenate([offsets[:-1, None] + np.arange(_LAGS[-1]), offsets[1:, None] - np.arange(1, _LAGS[-1] + 1)])
    flags[np.clip(edges.ravel(), 0, len(data) - 1)] = False  # near the ends the bytes may belong to another text
    return flags


def read_forms(texts: textscan.Texts) -> Forms:
    data, offsets = texts.data, texts.offsets
    kinds = _KIND[data] + 16 * _repeats(data, offsets).astype(np.uint8)
    ends = offsets[1:][np.diff(offsets) > 0]
    second, third = np.append(kinds[1:], _PAD), np.append(kinds[2:], [_PAD, _PAD])[: len(kinds)]
    second[ends - 1] = third[ends - 1] = _PAD
    third[np.maximum(ends - 2, 0)] = _PAD
    codes = (kinds.astype(np.uint16) * _KINDS + second) * _KINDS + third
    counts = -(-np.diff(offsets) // _HALF)
    first = np.concatenate([[0], np.cumsum(counts)])
    halves = np.repeat(offsets[:-1] - first[:-1] * _HALF, counts) + np.arange(first[-1]) * _HALF
    return Forms(codes, halves, first)


def chunk_means(forms: Forms, responses: np.ndarray) -> np.ndarray:
    """The mean response of every filter in each chunk; chunk i covers the half chunks i and i + 1 of its text."""
    n = len(forms.halves)
    ends = np.append(forms.halves[1:], len(forms.codes))
    sums = np.empty((n, responses.shape[1]), np.float32)
    for at in range(0, n, _BLOCK):
        to = min(at + _BLOCK, n)
        part = responses[forms.codes[forms.halves[at] : ends[to - 1]]]
        sums[at:to] = np.add.reduceat(part, forms.halves[at:to] - forms.halves[at], axis=0)
    sizes = (ends - forms.halves).astype(np.float32)
    joined = np.ones(n, bool)
    joined[forms.texts[1:][np.diff(forms.texts) > 0] - 1] = False
    at = np.flatnonzero(joined)
    sums[at] += sums[at + 1]
    sizes[at] += sizes[at + 1]
    return sums / np.maximum(sizes, _HALF)[:, None]


def _peaks(means: np.ndarray, forms: Forms) -> np.ndarray:
    """The strongest response of each filter in each text; zero in an empty one."""
    peaks = np.zeros((len(forms.texts) - 1, means.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(forms.texts))
    if len(full):
        peaks[full] = np.maximum.reduceat(means, forms.texts[full], axis=0)
    return peaks


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds.astype(float), -30, 30)))


def score(network: Network, texts: textscan.Texts, responses: np.ndarray | None = None) -> np.ndarray:
    """The probability that each text is good."""
    forms = read_forms(texts)
    peaks = _peaks(chunk_means(forms, network.responses() if responses is None else responses), forms)
    return _probability(peaks @ network.weights + network.offset)


def train(texts: list[str], good: np.ndarray, rounds: int = ROUNDS, seed: int = 7) -> Network:
    """Fit the network to labelled texts by gradient descent; both classes weigh alike.

    Without texts of both classes the last layer stays at zero and every score is the share of good texts.
    """
    dice = np.random.default_rng(seed)
    network = Network(dice.normal(0, 0.5, (3, _KINDS, FILTERS)), np.zeros(FILTERS), np.zeros(FILTERS), 0.0)
    good = np.asarray(good, float)
    if len(set(good.tolist())) < 2:
        network.offset = float(np.clip(good.sum() * 60 - 30, -30, 30)) if len(good) else 0.0
        return network
    network.weights = dice.normal(0, 0.5, FILTERS)
    whole = next(textscan.text_slices(pa.array(texts, pa.large_string()), 1 << 40))
    forms = read_forms(whole)
    full = np.flatnonzero(np.diff(forms.texts))
    ends = np.append(forms.halves[1:], len(forms.codes))
    last = forms.texts[1:] - 1
    share = np.where(good == 1, 0.5 / good.sum(), 0.5 / (1 - good).sum())
    moments = [np.zeros((2, *np.shape(p))) for p in (network.filters, network.bias, network.weights, network.offset)]
    for step in range(1, rounds + 1):
        responses = network.responses()
        means = chunk_means(forms, responses)
        peaks = _peaks(means, forms)
        wrong = (_probability(peaks @ network.weights + network.offset) - good) * share
        by_form = np.zeros(responses.shape)
        text_of = np.repeat(np.arange(len(texts)), np.diff(forms.texts))
        for k in range(FILTERS):
            # Only the strongest chunk of a text passes its error on to the filter.
            at = np.flatnonzero(means[:, k] == peaks[text_of, k])
            at = at[np.unique(text_of[at], return_index=True)[1]]
            stop = ends[np.minimum(at + 1, last[text_of[at]])]
            sizes = stop - forms.halves[at]
            places = np.repeat(forms.halves[at] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
            error = np.repeat(wrong[text_of[at]] * network.weights[k] / np.maximum(sizes, _HALF), sizes)
            by_form[:, k] = np.bincount(forms.codes[places], error, len(by_form))
        by_form = (by_form * (responses > 0)).reshape(_KINDS, _KINDS, _KINDS, FILTERS)
        slopes = [
            np.stack([by_form.sum((1, 2)), by_form.sum((0, 2)), by_form.sum((0, 1))]),
            by_form.sum((0, 1, 2)),
            peaks[full].T @ wrong[full] + 1e-4 * network.weights,
            wrong.sum(),
        ]
        moved = []
        for (mean, square), slope in zip(moments, slopes, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            moved.append(0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9))
        network.filters -= moved[0]
        network.bias -= moved[1]
        network.weights -= moved[2]
        network.offset -= float(moved[3])
    return network


def train_on_sample(
    docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, characters: int = TRAINING_CHARACTERS
) -> Network:
    """A network fitted to at most ``documents`` labelled documents of up to ``characters`` characters.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor; null is ignored). The sample follows
    from the ids alone, so a rerun trains the same network. Only the sampled ids are sent to the executors and only the
    sampled texts to the driver; both are bounded by the parameters.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("quality IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = chosen.orderBy(order, "doc_id", "quality").limit(documents)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= characters)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(order, "doc_id", "quality", "text").limit(documents).collect()
    return train([r.text for r in rows], np.array([r.quality for r in rows]))


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is good.

    The other columns pass through, except an older ``score``. A null text counts as empty, and all
    empty texts score alike. Repeated rows get equal scores; an empty table stays empty.
    """
    docs = docs.drop("score")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = network.responses()
        for batch in batches:
            parts = [score(network, texts, responses) for texts in textscan.text_slices(batch.column("text"))]
            scores = pa.array(np.concatenate(parts) if parts else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(score_batches, f"{docs.schema.simpleString()[7:-1]}, score:double")


def score_held_out(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, with a fifth of the ids never used for training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    network = train_on_sample(docs, tables.read(spark, folder, "labels").where(~held_out))
    scored = score_documents(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
