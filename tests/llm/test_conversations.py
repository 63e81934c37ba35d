"""Conversation repair on made-up chats, against a search through all edits."""

import itertools
import random
import re

import pytest

from stationlake.llm import conversations, queries

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def _cheapest(messages, at=0, roles="", cost=0, edits=""):
    """Least (cost, edits) over all edits with at most two insertions in a row."""
    found = []
    for count in range(3):
        for new in itertools.product("ua", repeat=count):
            now, more, done = roles + "".join(new), cost + 5 * count, edits + "I" * count
            if at == len(messages):
                found += [(more, done)] if LEGAL.match(now) else []
                continue
            own, fault = messages[at]
            found.append(_cheapest(messages, at + 1, now, more + 2, done + "D"))
            if fault not in "bd":
                more += 5 * (fault == "t")
                found.append(_cheapest(messages, at + 1, now + own, more, done + "K"))
                found += [_cheapest(messages, at + 1, now + r, more + 1, done + "R") for r in "ua"]
    return min((f for f in found if f), default=None)


@pytest.mark.parametrize("stretch", [1, 2, 256])
def test_edits_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    draw = random.Random(stretch)
    for _ in range(60):
        messages = [draw.choice("suax") + draw.choice("---tbd") for _ in range(draw.randint(0, 3))]
        assert conversations.lightest_edits("".join(messages)) == _cheapest(messages)


def test_long_conversation_is_kept_whole():
    assert conversations.lightest_edits("s-" + "u-a-" * 2000) == (0, "K" * 4001)


# Invented chats with faults of every kind.
CHATS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
         (2, 0, "user", "Rain today?"), (2, 1, "assistant", "  "), (2, 3, "assistant", "Yes."), (2, 3, "assistant", "Yes."),
         (3, None, None, None), (4, 0, "user", "Is this the end"), (None, 0, "user", "Who?"), (None, 1, "user", "Me.")]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, edit string, place int")


def test_report_of_faulty_chats(spark):
    table = _table(spark, CHATS)
    ids = table.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: r for r in queries.repair_report(table, ids).collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 0, 2, 4, "KDKD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 1, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR"), 9: (0, 0, 0, 0, 0, 0, "")}
    assert found[9].repaired_sha256 == found[3].repaired_sha256


def test_repaired_messages(spark):
    steps = conversations.repair(_table(spark, CHATS)).where("conv_id IS NULL").orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in steps] == [("K", "user", "Who?"), ("R", "assistant", "Me.")]


def test_empty_table(spark):
    none = _table(spark, CHATS).limit(0)
    assert conversations.repair(none).count() == 0 and queries.repair_report(none, none).count() == 0
