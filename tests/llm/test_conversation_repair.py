"""Repaired conversations against a search through all sequences of edits."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from wattweather.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def faults(turns: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen
                     else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(turns: list[tuple], inserts: int = 2) -> tuple[int, str, str]:
    """The cheapest repair found by trying each edit of each turn, with up to two turns inserted in each place."""
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        found = [(2, "D", [])]
        if fault in ("", "truncated"):
            extra = 5 * (fault == "truncated")
            found += [(extra, "K", [(role, text)])] + [(extra + 1, "R", [(new, text)]) for new in ("user", "assistant")]
        options.append(found)
    added = [(5 * n, "I" * n, [(role, "") for role in roles]) for n in range(inserts + 1)
             for roles in product(("user", "assistant"), repeat=n)]
    best = None
    for choice in product(*[part for found in options for part in (added, found)], added):
        roles = "".join(role[:1] or "-" for _, _, kept in choice for role, _ in kept)
        if re.fullmatch("(s?(ua)+)?", roles):
            weight = (sum(cost for cost, _, _ in choice), "".join(letter for _, letter, _ in choice))
            if best is None or weight < best[:2]:
                best = (*weight, "\n".join(f"{role}:{text}" for _, _, kept in choice for role, text in kept))
    return best


def invented_conversations() -> dict[int, list[tuple]]:
    """Made-up chats with nulls, gaps, repeats and roles out of place."""
    rng = random.Random(11)
    texts = ["Hello.", "Yes!", "It stops here", "", " \n", "Why?  ", "é."]
    chats = {i: sorted(((turn, rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(texts))
                        for turn in rng.sample(range(9), rng.randrange(1, 4)))) for i in range(60)}
    chats[100] = [(None, "user", "Hi."), (None, "user", "Hi."), (3, "assistant", "Ho.")]
    chats[101] = [(None, "", "")]
    return chats


def test_plans_and_repaired_texts(spark):
    chats = invented_conversations()
    rows = [(conv_id, turn, role or None, text or None, "x") for conv_id, turns in chats.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    plans = repair.plan_repairs(turns)
    found = {row.conv_id: row for row in plans.collect()}
    digests = dict(repair.repaired_digests(turns, plans).collect())
    texts: dict[int, list] = {}
    for row in sorted(repair.repaired_turns(turns, plans).collect()):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert set(found) == set(chats)
    for conv_id, chat in chats.items():
        row, wrong = found[conv_id], faults(chat)
        assert [row.blank, row.duplicate, row.truncated] == [wrong.count(name) for name in ("blank", "duplicate", "truncated")]
        numbers = [turn for turn, _, _ in chat if turn is not None]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [role[:1] for _, role, _ in chat]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, text = every_repair(chat)
        assert (row.cost, row.audit, "\n".join(texts.get(conv_id, []))) == (cost, audit, text)
        assert digests.get(conv_id) == (sha256(text.encode()).hexdigest() if text else None)


def test_blocks_join_to_the_whole():
    rng = random.Random(2)
    for _ in range(200):
        codes = "".join(rng.choice(sorted(repair.CODES)) for _ in range(rng.randrange(30, 60)))
        whole = repair._block(codes)
        assert repair.lightest_repair(codes) == min(whole[repair.START, end] for end in repair.COMPLETE
                                                    if (repair.START, end) in whole)


def test_long_conversation_over_many_tasks(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(5000)] + [(2, 0, "user", "Hi.", None)]
    plans = repair.plan_repairs(spark.createDataFrame(turns, SCHEMA).repartition(8))
    assert {row.conv_id: (row.gaps, row.illegal, row.cost, row.audit) for row in plans.collect()} == {
        1: (0, 0, 0, "K" * 5000), 2: (0, 0, 2, "D")}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = repair.plan_repairs(turns)
    assert plans.count() == 0 and repair.repaired_digests(turns, plans).count() == 0
