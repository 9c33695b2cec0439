"""The byte-level quality network. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from payback.llm import quality_network, textscan


def _text(seed: int, n: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("aeinorst", k=dice.randrange(1, 9))) + "." * (dice.random() < 0.1) for _ in range(n))


def _spoil(text: str, how: int) -> str:
    words = text.split()
    if how == 0:
        return " ".join(w + "$$$" for w in words)
    if how == 1:
        return " ".join(w.upper() + "!!" for w in words)
    return " ".join(w for w in words for _ in range(6))


@pytest.fixture(scope="module")
def labelled():
    good = [_text(k, 30 + k % 200) for k in range(300)]
    return good + [_spoil(_text(1000 + k, 40), k % 3) for k in range(90)], np.array([1] * 300 + [0] * 90)


@pytest.fixture(scope="module")
def network(labelled):
    return quality_network.train(*labelled, rounds=40)


def _scores(network, texts):
    slices = textscan.text_slices(pa.array(texts, pa.string()))
    return np.concatenate([quality_network.score(network, s) for s in slices])


def test_forms_and_chunks_match_a_plain_network(network):
    """Every chunk of 128 bytes at steps of 64 is read; filters see three bytes, with padding after the end."""
    texts = ["", "a", "ab", "x" * 64, "word " * 13, _text(3, 150), "é" * 70]
    for text, found in zip(texts, _scores(network, texts), strict=True):
        data = text.encode()
        flags = [
            any(24 <= i < len(data) - 24 and data[i : i + 8] == data[i - lag : i - lag + 8] for lag in range(2, 25))
            for i in range(len(data))
        ]
        kinds = [int(quality_network._KIND[b]) + 16 * f for b, f in zip(data, flags, strict=True)] + [0, 0]
        answers = [
            np.maximum(sum(network.filters[p, kinds[i + p]] for p in range(3)) + network.bias, 0) for i in range(len(data))
        ]
        chunks = [np.sum(answers[i : i + 128], 0) / max(len(answers[i : i + 128]), 64) for i in range(0, len(data), 64)]
        peaks = np.max(chunks, 0) if chunks else np.zeros(len(network.bias))
        assert found == pytest.approx(1 / (1 + np.exp(-(peaks @ network.weights + network.offset))), abs=1e-3)


def test_unseen_texts_are_told_apart(network):
    good = _scores(network, [_text(5000 + k, 20 + 3 * k) for k in range(100)])
    poor = _scores(network, [_spoil(_text(7000 + k, 60), k % 3) for k in range(60)])
    assert (good >= quality_network.GOOD).mean() > 0.97
    assert (poor < quality_network.GOOD).mean() > 0.95


def test_a_spoilt_part_counts_in_a_long_text(network):
    long = _text(1, 60_000)
    middle = len(long) // 2
    clean, spoilt = _scores(network, [long, long[:middle] + _spoil(_text(2, 200), 0) + long[middle:]])
    assert spoilt < quality_network.GOOD <= clean


def test_one_class_or_no_labels():
    assert _scores(quality_network.train([], np.array([])), ["a", None]).tolist() == [0.5, 0.5]
    assert _scores(quality_network.train(["a b"], np.array([1])), ["a", None]).min() > 0.99
    assert _scores(quality_network.train(["a b"], np.array([0])), ["a", None]).max() < 0.01


def test_rows_pass_through(spark, labelled):
    texts, good = labelled
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(-1, None, "clash"), (-2, "", None), (0, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(-1, None)], "doc_id bigint, quality int")
    network = quality_network.train_on_sample(docs, labels, documents=200)
    again = quality_network.train_on_sample(docs.repartition(7), labels.repartition(3), documents=200)
    assert np.array_equal(network.filters, again.filters)
    scored = quality_network.score_documents(docs, network)
    assert scored.columns == ["doc_id", "text", "score"]
    found = scored.collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if not r.text}) == 1
    assert len({r.score for r in found if r.doc_id == 0}) == 1
    assert quality_network.score_documents(docs.limit(0), network).count() == 0


def test_held_out_documents_of_the_given_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = quality_network.score_held_out(spark, folder)
    truth = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    counts = {(r.quality, r.predicted): r["count"] for r in truth.groupBy("quality", "predicted").count().collect()}
    assert counts.get((1, 0), 0) <= 0.05 * counts[1, 1]
    assert counts.get((0, 1), 0) <= 0.2 * counts[0, 0]
