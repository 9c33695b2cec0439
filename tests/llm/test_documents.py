"""Operators on documents against plain-Python versions. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from payback.llm import decontamination, lm_scoring, mixing, near_duplicates, quality, repeated_passages, sharding, textscan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, kept string, size int, _bucket int"


def _text(seed: int, n: int, vocabulary: int = 4000) -> str:
    dice = random.Random(seed)
    return " ".join(f"w{dice.randrange(vocabulary)}" + "." * (dice.random() < 0.08) for _ in range(n))


def _rows() -> list[tuple]:
    base = _text(1, 300)
    words = base.split()
    edited = [" ".join(words[:k] + ["new"] + words[k + 1 :]) for k in range(5, 290, 7)]
    many = [" ".join("other" if i % 23 == k % 23 else w for i, w in enumerate(words)) for k in range(12)]
    texts = [None, "", " \n\t ", "one two", "One TWO", "é" * 500, "x y " * 400, _text(2, 30_000), "a\nb c\nb c\n\nb c"]
    texts += [base, base, base.upper(), *edited, *many, *(_text(k, 120) for k in range(20, 50))]
    return [(i, t, [None, "a", "b", "é"][i % 4], "clash", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_traits_match_a_plain_count(docs, rows):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_vote_estimate_recovers_hidden_classes():
    import numpy as np

    dice = np.random.default_rng(3)
    truth = dice.random(20_000) < 0.7
    right = dice.random((20_000, 6)) < [0.95, 0.9, 0.85, 0.8, 0.9, 0.6]
    votes = np.where(dice.random((20_000, 6)) < 0.2, 0, np.where(right == truth[:, None], 1, -1))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, table = quality.estimate_votes(patterns, counts)
    assert abs(share - 0.7) < 0.05
    assert abs(table[1, 0, 2] / (table[1, 0, 2] + table[1, 0, 0]) - 0.95) < 0.03


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("similarity", [80, 85])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, similarity):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    sets = {r[0]: _shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:  # labels travel along the links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = near_duplicates.group_near_duplicates(docs, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs.unionByName(docs.where("doc_id = 3")))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and 9 in ids and 10 not in ids and 0 in ids and 1 in ids


def test_columns_pass_the_whole_corpus_pipeline(spark, tmp_path):
    """Columns named like an operator's own come out as they went in, also from documents that the mix repeats."""
    names = ["_copy", "n_words", "kept", "posterior", "key", "copy", "document", "score", "ticket"]
    rows = [(i, _text(i, 60 + i), "en", f"s{i % 3}", i, *(f"{name} {i}" for name in names)) for i in range(60)]
    types = ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars int, {types}")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [(0, _text(500, 30)), (1, None)]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard", "slot"]
    got = [tuple(r)[:-2] for r in found.collect()]
    assert set(got) <= set(rows) and len(got) > 60


def test_mix_does_not_deal_documents_by_source(spark, docs):
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(key" not in plan


def test_corpus_drops_copies_with_four_fifths_in_common(spark):
    words = _text(3, 300).split()
    edited = ["new" if i % 50 == 20 else w for i, w in enumerate(words)]
    a, b = _shingles(" ".join(words)), _shingles(" ".join(edited))
    assert 0.8 < len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_links_stay_in_proportion_to_a_family(spark):
    """One loosely similar text with the smallest id must not make every pair of 800 near copies a link."""
    base = _text(77, 400).split()
    odd = ["other" if i % 26 == 0 else w for i, w in enumerate(base)]
    copies = [[f"new{k}" if i == 5 + k % 390 else w for i, w in enumerate(base)] for k in range(800)]
    rows = [(i, " ".join(words)) for i, words in enumerate([odd, *copies])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    one_key = spark.createDataFrame([(7, i, len(_shingles(t))) for i, t in rows], "key bigint, doc_id bigint, size bigint")
    links = near_duplicates.similar_links(one_key, docs, 80).collect()
    assert len(links) < 2_000
    reached, more = {1}, True
    while more:
        more = {x for pair in links if reached & set(pair) for x in pair} - reached
        reached |= more
    assert reached == set(range(1, 801))


def test_leaks_are_found_edited_or_not(spark, nothing):
    item = _text(5, 40)
    words = item.split()
    edited = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(words))
    texts = [item, f"{_text(6, 500)} {edited} {_text(7, 20)}", _text(8, 3000), " ".join(words[:6]), None, "", item.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "two words"), (11, _text(9, 30))], "item_id bigint, text string")
    for block_words in (1, 1000):  # in one pass or in several
        found = decontamination.find_leaks(docs, benchmark, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (6, 7)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontamination.find_leaks(nothing, benchmark).count() == 0


def test_repeated_strings_match_a_plain_search(docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 5000)  # the long text is searched in pieces
    data = {r[0]: (r[1] or "").encode() for r in rows}
    count = collections.Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    expected = {}
    for i, b in data.items():
        covered = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        runs = len(re.findall(b"\1+", bytes(covered)))
        kept = bytes(x for x, c in zip(b, covered, strict=True) if not c)
        expected[i] = (len(b), sum(covered), runs, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.remove_repeats(docs).collect()} == expected


def test_scores_prefer_ordered_text(spark):
    pattern = "the cat sat on a mat and looked at the dog by the door".split()
    dice = random.Random(4)
    texts = [" ".join(pattern * 10) for _ in range(150)]
    texts += [" ".join(dice.sample(pattern * 10, len(pattern) * 10)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    assert found[0].per_word > found[150].per_word + 0.3
    assert (found[151].log_likelihood, found[151].per_word, found[152].n_words) == (0.0, None, 0)


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "GROUP_WORDS", 3000)
    dice = random.Random(5)
    texts = [" ".join(dice.choice("abcdefgh") * dice.randint(1, 6) for _ in range(dice.randint(0, 200))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id bigint, text string")
    one, many = (sorted(map(tuple, lm_scoring.score_documents(docs.repartition(n)).collect()), key=str) for n in (1, 16))
    assert [r[:2] for r in one] == [r[:2] for r in many] and len(one) == 301
    assert [r[2] for r in one] == pytest.approx([r[2] for r in many], abs=1e-6)


def test_probabilities_of_all_words_add_up_to_one_in_every_context(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON", 2000)
    dice = random.Random(6)
    texts = [" ".join(f"w{int(dice.paretovariate(0.7))}" for _ in range(100)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    vocabulary, rare = lm_scoring.count_words(docs)
    weights = lm_scoring._unpack(lm_scoring.fit_network(docs, vocabulary), vocabulary.branches.shape[1])
    leaves = np.append(vocabulary.leaves, len(vocabulary.branches) - 1)
    within = np.append(np.exp(vocabulary.within), sum(np.exp(r.within) for r in rare.collect()))
    assert len(vocabulary.words) > 50 and rare.count() > 50
    for leaf in (leaves[0], leaves[-1]):
        context = lm_scoring._contexts(np.full(3, leaf), np.array([0, 3]), vocabulary.branches)[:, 1:2]
        _, p = lm_scoring._forward(weights, np.repeat(context, len(leaves), 1), vocabulary.prior[leaves])
        p = p[lm_scoring._taken(p, vocabulary.branches[leaves])].prod(1)
        assert (p * within).sum() == pytest.approx(1, abs=1e-3)


def test_rare_words_do_not_score_like_common_ones(spark, monkeypatch):
    def hashes(words):
        return textscan.split_words(next(textscan.text_slices(pa.array([" ".join(words)]))), lower=True).hashes

    monkeypatch.setattr(lm_scoring, "COMMON", 100)  # most words are looked up in the table
    names = [f"r{i}" for i in range(500_000)]
    low = np.uint64((1 << 18) - 1)
    alike = next(i for k in range(20) if len(i := np.flatnonzero((hashes(names) ^ hashes([f"the{k}"])) & low == 0)))
    common = next(f"the{k}" for k in range(20) if (hashes([names[alike[0]]]) ^ hashes([f"the{k}"]))[0] & low == 0)
    texts = [common] * 2000 + [names[alike[0]]] * 2 + [f"other{i} other{i}" for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(2)
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs).collect()}
    assert len(found) == len(texts) and found[2000].per_word == found[2001].per_word
    assert found[2000].per_word < found[0].per_word - 3


def test_mix_weighs_sources_by_five_two_and_one(spark):
    """Large sources stay below their limit, so targets are in proportion to the weights in code-point order, null last."""
    sizes = {"b": 900, "a": 900, "é": 900, None: 900}
    rows = [(i, "w w", source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    names = {r[0]: r[2] for r in rows}
    targets = {names[r.doc_id]: r.target for r in mixing.mix_sources(docs, share=0.5).collect()}
    share = 0.5 * 7200 / 13
    assert targets == pytest.approx({"a": 5 * share, "b": 2 * share, "é": share, None: 5 * share})


def test_mix_reaches_its_targets(spark, nothing):
    rows = [(i, "w " * (1 + i % 9), ["a", "b", "c", None][min(3, i % 7)]) for i in range(4000)] + [(4000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix_sources(docs).collect()
    by_source, source = collections.defaultdict(list), {r[0]: r[2] for r in rows}
    for r in found:
        by_source[source[r.doc_id]].append(r)
        assert r.taken <= 2 * r.size
    total = sum(r.size for r in found)
    assert abs(sum(v[0].target for v in by_source.values()) - 1.5 * total) < 1e-3
    for v in by_source.values():
        assert abs(sum(r.taken for r in v) - v[0].target) <= 9
        assert v[0].source_size == sum(r.size for r in v)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found if r.size)
    assert mixing.mix_sources(nothing).count() == 0


def test_shards_are_even_and_keep_links_together(docs, rows, nothing):
    found = sharding.assign_shards(docs.unionByName(docs.where("doc_id < 3")), shards=5).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == len(rows) + 3 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert len({r.shard for r in found if r.doc_id in (9, 10)}) == 1
    assert sharding.sharded_documents(docs).count() == len(rows)
    assert sharding.assign_shards(nothing).count() == 0


def test_a_very_common_text_takes_few_shards_and_cuts_no_other_group(spark):
    texts = ["common"] * 8000 + [f"pair {i // 2}" for i in range(12_000)] + [f"single {i}" for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for r in sharding.assign_shards(docs).collect():
        shards[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += 1
    assert set(sizes.values()) == {1000} and len(sizes) == 24
    assert len(shards.pop("common")) == 8
    assert all(len(s) == 1 for s in shards.values())


@pytest.mark.parametrize(
    "operator",
    [quality.judge_quality, near_duplicates.group_near_duplicates, repeated_passages.remove_repeats, lm_scoring.score_documents],
)
def test_empty_table_gives_empty_result(nothing, operator):
    assert operator(nothing).count() == 0
