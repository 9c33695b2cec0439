"""Phrase mining against a plain count. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from payback.llm import collocations


def _plain(rows, top, min_count=10):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    found = collections.defaultdict(list)
    for (lang, *words), a in counts.items():
        if len(words) == 1 or a < min_count:
            continue
        longer = [c for (other, *w), c in counts.items() if other == lang and len(w) == 3 and c >= min_count and words in (w[:2], w[1:])]
        if len(words) == 2 and any(100 * c >= 50 * a for c in longer):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda c: 1000000 * a * a // (c[0] * c[1]))
        found[lang].append((-(1000000 * a * a // (left * right)), -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(4)
    common = ["New", "york", "city", "of", "the", "ＡＢ", "café", "x" * 40, "a", "𝄞"]
    rows = []
    for k in range(160):
        words = []
        for _ in range(dice.randrange(80)):
            words += ["new", "York", "City"] if dice.random() < 0.1 else [dice.choice(common) if dice.random() < 0.7 else f"w{dice.randrange(900)}"]
            words[-1] += dice.choice(["", "", "", "", ".", ",", "!?", "\t", "\n", " "])
        rows.append((["en", "en", None, "und", "ß"][k % 5], " ".join(words)))
    return rows + [("en", None), ("en", ""), (None, " . \n"), *rows[:3], ("en", "to be or not " * 9_000)]


@pytest.mark.parametrize("top", [15, 2_000])
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, top):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 3_000)
    table = [(lang, text, "clash", 1) for lang, text in rows]
    docs = spark.createDataFrame(table, "lang string, text string, word string, n int").repartition(4)
    found = sorted(map(tuple, collocations.mine_collocations(docs, top).collect()))
    assert found == sorted(_plain(rows, top))


def test_filters_count_exactly_and_merge():
    dice = np.random.default_rng(1)
    first = dice.integers(0, 5, 3_000).astype(np.uint64) << np.uint64(61) | np.uint64(7)
    rest = [dice.integers(0, 4, 3_000).astype(np.uint64), dice.integers(0, 3, 3_000).astype(np.uint64)]
    first[:1_500], rest[0][:1_500], rest[1][:1_500] = 9, 1, 2
    expected = collections.Counter(zip(first.tolist(), rest[0].tolist(), rest[1].tolist(), strict=True))
    for bits in (0, 4, 13):
        filters = collections.defaultdict(list)
        for part in (slice(0, 2_000), slice(2_000, None), slice(0, 0)):
            for quotient, data in zip(*collocations.write_filters(first[part], [r[part] for r in rest], bits), strict=True):
                filters[int(quotient)].append(data.as_py())
        found = {}
        for quotient, parts in filters.items():
            keys, others, counts = collocations.read_filters(parts, quotient, bits, 3)
            found |= dict(zip(zip(keys.tolist(), *(o.tolist() for o in others), strict=True), counts.tolist(), strict=True))
        assert found == expected


def test_scores_stay_exact_beyond_64_bits(spark):
    big = spark.createDataFrame([(3_000_000_007, 4_000_000_009, 3_000_000_019)], "a bigint, l bigint, r bigint")
    a, left, right = big.first()
    assert big.select(collocations._score("l", "r")).first()[0] == 1000000 * a * a // (left * right)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations.mine_collocations(docs).count() == 0
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
