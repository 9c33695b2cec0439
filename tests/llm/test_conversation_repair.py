"""Repair of conversations against a plain search over all edits. All chats are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from payback.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")


def _plain(rows):
    """Least (cost, letters) and the repaired rows, by extending every list of edits row by row."""
    ways = {"": (0, "", [])}  # by the roles so far, shortened to what matters for the rest

    def short(roles):
        return "s" if roles == "s" else roles[-1:] and ("u" if roles[-1] == "u" else "a")

    def add(found, way):
        cost, letters, out = way
        roles = "".join(r[:1] or "-" for r, _ in out)
        if not re.fullmatch(r"s?(ua)*u?", roles):
            return
        key = short(roles)
        if key not in found or way[:2] < found[key][:2]:
            found[key] = way

    def inserted(found):
        for _ in range(2):
            for cost, letters, out in list(found.values()):
                for role in ("user", "assistant"):
                    add(found, (cost + 2, letters + "I", [*out, (role, "")]))
        return found

    seen = set()
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        gone = not words or (role, text) in seen
        seen.add((role, text))
        extra = 0 if gone else words[-1] not in ".!?"
        found = {}
        for cost, letters, out in inserted(ways).values():
            add(found, (cost + 3, letters + "D", out))
            if not gone:
                add(found, (cost + extra, letters + "K", [*out, (role, text)]))
                for other in ("user", "assistant"):
                    add(found, (cost + 2 + extra, letters + "R", [*out, (other, text)]))
        ways = found
    return min((w for w in inserted(ways).values() if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in w[2]))), key=lambda w: w[:2])


def _chat(dice, n):
    roles = dice.choice([["user", "assistant"], ["user", "assistant", "system", "", "tool"], ["assistant"]])
    texts = ["", " \n", "Yes.", "no", "Why?\n", "Fine! ", "so é"] + [f"t{k}." for k in range(5)]
    return [(dice.choice(roles), dice.choice(texts)) for _ in range(n)]


@pytest.fixture(scope="module")
def chats():
    dice = random.Random(5)
    return [_chat(dice, n) for n in itertools.chain(range(1, 9), range(1, 12), [40, 90])] + [
        [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello.")]
    ]


@pytest.mark.parametrize("part", [3, 256])
def test_searches_find_the_least_edits(chats, monkeypatch, part):
    monkeypatch.setattr(conversation_repair, "PART", part)
    monkeypatch.setattr(conversation_repair, "JOINED", 2)
    dice = random.Random(1)
    for n in [*range(1, 9)] * 40 + [30]:
        codes = "".join(dice.choice("suaoSUAOx" if n % 2 else "uaUx") for _ in range(n))
        full = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
        rows = [("user", "") if c == "x" else (full[c.lower()], f"{i}" + "." * c.islower()) for i, c in enumerate(codes)]
        assert conversation_repair.cheapest_edits(codes) == _plain(rows)[:2], codes


def test_conversations_match_the_plain_repair(spark, chats):
    dice = random.Random(2)
    rows, expected = [], {}
    for conv_id, chat in enumerate(chats):
        turns = sorted(dice.sample(range(-3, 3 * len(chat)), len(chat)))
        rows += [(conv_id, turn, r or None, t or None, "clash", 1) for turn, (r, t) in zip(turns, chat, strict=True)]
        cost, audit, out = _plain(chat)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        expected[conv_id] = (turns[-1] - turns[0] + 1 - len(turns), cost, audit, digest)
    dice.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string, _row int").repartition(5)
    found = conversation_repair.repair_conversations(table).collect()
    assert {r.conv_id: (r.gaps, r.cost, r.audit, r.repaired_sha256) for r in found} == expected and len(found) == len(expected)


def test_faults_turns_and_ties(spark):
    rows = [
        (1, None, "user", "Late?"),
        (1, 4, "assistant", "Yes."),
        (1, 4, "assistant", "Yes."),
        (1, 7, "user", "and"),
        (1, 7, "user", "\t"),
        (2, None, "user", "Alone."),
        (2, None, "user", "Alone."),
    ]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    one, two = sorted(conversation_repair.repair_conversations(table).collect())
    assert one[:8] == (1, 2, 1, 1, 1, 2, 3 + 3 + 3, "KKDDD")
    assert two[:8] == (2, 0, 0, 1, 0, 1, 3 + 2, "KDI")
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def test_a_very_long_conversation():
    codes = "ua" * 20_000 + "x" + "uU" * 3
    cost, audit = conversation_repair.cheapest_edits(codes)
    assert len(audit.replace("I", "")) == len(codes) and audit.startswith("K" * 39_000)
    assert cost == 3 + 3 * (1 + 2)
