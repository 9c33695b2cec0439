"""Judge the quality of documents by rules that vote.

Each rule looks at one trait of a text and votes for good, for poor, or
abstains. Nobody tells how far to trust a rule: expectation-maximisation
estimates from the agreement of the votes how often good and poor documents get
each vote, and with that the probability that a document is good. So one
odd trait does not reject a document, and rules that echo noise lose weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payback.llm import tables, textscan

#: Traits measured on the whole text, all counts.
TRAITS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_letterless",
    "n_stutters",
    "n_distinct",
    "n_ended",
]
WINDOW = 8
#: The share of good documents before any vote is seen, and pseudo-counts that keep estimates off 0 and 1.
PRIOR, SMOOTHING = 0.8, 1.0
MIN_POSTERIOR = 0.5

_SYMBOL, _LETTER, _CAPITAL, _END = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_CAPITAL[65:91] = True
_END[list(b".!?")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _equal_in_text(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with the same key in the same text: each place but the first of its kind, and one before it."""
    mixed = textscan.mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(mixed)
    again = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    return order[again + 1], order[again]


def _line_counts(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines), len(lines) - len(set(lines))


def _traits(texts: textscan.Texts) -> dict[str, np.ndarray]:
    data, words = texts.data, textscan.split_words(texts)
    n_words, text = np.diff(words.offsets), words.text_of()
    out = {"n_words": n_words, "n_symbols": _per_text(_SYMBOL[data], texts.offsets)}
    is_word = ~textscan._SEPARATOR[data]
    out["word_chars"] = _per_text(is_word & ((data & 0xC0) != 0x80), texts.offsets)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    out["n_letters"] = letters[texts.offsets[1:]] - letters[texts.offsets[:-1]]
    out["n_capitals"] = _per_text(_CAPITAL[data], texts.offsets)
    out["n_letterless"] = _per_text(letters[words.ends] == letters[words.starts], words.offsets)
    out["n_ended"] = _per_text(_END[data[words.ends - 1]], words.offsets)
    stutter = np.zeros(len(text), bool)
    stutter[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    out["n_stutters"] = _per_text(stutter, words.offsets)
    later, _ = _equal_in_text(words.hashes, text)
    out["n_distinct"] = n_words - np.bincount(text[later], minlength=len(texts))
    runs, run_offsets = textscan.windows(words, WINDOW)
    run_text = np.repeat(np.arange(len(texts)), np.diff(run_offsets))
    again = np.unique(np.concatenate(_equal_in_text(runs, run_text)))
    first = again - run_offsets[run_text[again]] + words.offsets[run_text[again]]
    cover = np.zeros(len(text) + 1, np.int64)
    cover[first] += 1
    cover[first + WINDOW] -= 1
    out["n_repeat_words"] = _per_text(np.cumsum(cover)[:-1] > 0, words.offsets)
    raw = data.tobytes()
    lines = np.array([_line_counts(raw[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]).reshape(-1, 2)
    out["n_lines"], out["n_dup_lines"] = lines[:, 0], lines[:, 1]
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_traits(texts) for texts in textscan.text_slices(batch.column("text"))]
        counts = [pa.array(np.concatenate([p[t] for p in parts]) if parts else [], pa.int64()) for t in TRAITS]
        yield pa.RecordBatch.from_arrays([*batch.columns, *counts], [*batch.schema.names, *TRAITS])


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with a count column for each of ``TRAITS``, which replace columns of the same names."""
    docs = docs.drop(*TRAITS)
    return docs.mapInArrow(_measure, ", ".join([docs.schema.simpleString()[7:-1], *(f"{t}:bigint" for t in TRAITS)]))


def votes() -> dict[str, Column]:
    """Each rule's vote on a measured document: 1 for good, -1 for poor, 0 to abstain."""

    def rule(good: str, poor: str) -> Column:
        return F.when(F.expr(poor), -1).when(F.expr(good), 1).otherwise(0)

    return {
        "symbols": rule("n_symbols * 100 < n_words", "n_symbols * 10 > n_words"),
        "capitals": rule("n_capitals * 10 < n_letters", "n_capitals * 3 > n_letters"),
        "letterless": rule("n_letterless * 100 < n_words", "n_letterless * 10 > n_words"),
        "letters": rule("n_letters * 100 > word_chars * 93", "n_letters * 100 < word_chars * 85"),
        "stutters": rule("n_stutters * 50 < n_words", "n_stutters * 10 > n_words"),
        "windows": rule("n_repeat_words = 0", "n_repeat_words * 2 > n_words"),
        "lines": rule("n_dup_lines = 0 AND n_lines > 2", "n_dup_lines * 2 > n_lines"),
        "variety": rule("n_distinct * 2 > least(n_words, 1000)", "n_distinct * 5 < least(n_words, 1000)"),
        "sentences": rule("n_ended * 60 > n_words AND n_ended * 3 < n_words", "n_ended * 200 < n_words OR n_ended * 2 > n_words"),
    }


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Estimate how good and poor documents are voted on, from vote patterns and how often each occurs.

    ``patterns`` has a row of votes (-1, 0, 1) per pattern. Starts from the balance of
    votes. Returns the share of good documents and a table ``[class, rule, vote + 1]`` of probabilities,
    with class 1 for good.
    """
    n_rules = patterns.shape[1]
    poor = (patterns == -1).sum(1)
    good = np.where(poor >= 2, 0.05, np.where(poor == 1, 0.6, 0.95))
    chosen = np.stack([patterns == v for v in (-1, 0, 1)], 2).astype(float)
    for _ in range(rounds):
        by_class = np.stack([counts * (1 - good), counts * good])
        table = np.einsum("cp,prv->crv", by_class, chosen) + SMOOTHING
        table /= table.sum(2, keepdims=True)
        share = (by_class[1].sum() + PRIOR) / (by_class.sum() + 1)
        log_odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", chosen, np.log(table[1] / table[0]))
        new = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        moved, good = np.abs(new - good).max(initial=0), new
        if moved < 1e-9:
            break
    assert table.shape == (2, n_rules, 3)
    return float(share), table


def judge_quality(docs: DataFrame, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """``docs`` with measured traits, ``base_failed``, ``posterior`` and ``kept``.

    ``docs`` needs a ``text`` column; its other columns pass through, except those that
    share a name with a result. A document fails the base rules with fewer than 20 words or
    with more than 30% of its words in repeated windows; it is then not kept. The
    others are kept if the probability that they are good reaches ``min_posterior``. A text that is null
    counts as empty. Repeated rows are judged alike, and an empty table gives an empty result.

    The estimate reads all documents but gathers only counts of vote patterns,
    of which there are at most 3 to the power of the number of rules.
    """
    docs = docs.drop("base_failed", "posterior", "kept")
    rules = votes()
    measured = measure_texts(docs.select("text")).select(*(v.alias(k) for k, v in rules.items()))
    seen = np.array([tuple(r) for r in measured.groupBy(*rules).count().collect()], np.int64).reshape(-1, len(rules) + 1)
    share, table = estimate_votes(seen[:, :-1], seen[:, -1])
    weights = np.log(table[1] / table[0])
    log_odds = F.lit(float(np.log(share / (1 - share))))
    for (_, vote), (poor, none, good) in zip(rules.items(), weights.tolist(), strict=True):
        log_odds = log_odds + F.when(vote == -1, poor).when(vote == 1, good).otherwise(none)
    judged = measure_texts(docs).withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    judged = judged.withColumn("posterior", 1 / (1 + F.exp(-log_odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= min_posterior))


def good_documents(docs: DataFrame, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """The rows of ``docs`` that are kept, with all columns as they were."""
    judged = judge_quality(docs.select("text", F.struct("*").alias("document")), min_posterior)
    return judged.where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The traits and the verdict on every document of ``documents``."""
    columns = ["doc_id", *TRAITS[:5], "base_failed", "kept", "posterior"]
    return judge_quality(tables.read(spark, folder, "documents").select("doc_id", "text")).select(*columns)
