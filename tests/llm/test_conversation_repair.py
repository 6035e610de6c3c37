"""Conversation repair against a search through all edits.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from ledgerflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, block string, audit int"
ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Fine.", "Why?", "And then", "Go on!", "", " \n", "No. ", None]


def searched(rows):
    """Report of one conversation: cheapest way over (messages read, roles matched)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = re.sub(r"[ \t\n\x0b\x0c\r]+\Z", "", text)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            break
        for role in ("user", "assistant"):
            if (state, role[0]) in after:
                heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*lines, role + ":")))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, lines))
            if faults[i] in ("", "truncated"):
                for role, edit, price in ((own, "K", 0), ("user", "R", 1), ("assistant", "R", 1)):
                    if (state, role[:1]) in after:
                        heapq.heappush(heap, (cost + price + 5 * bool(faults[i]), audit + edit, i + 1, role[:1],
                                              (*lines, f"{role}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, count):
    return [(rng.choice([None, *range(count)]), rng.choice(ROLES), f"{rng.choice(['', 'a', 'b'])}{text}" if text else text)
            for text in rng.choices(TEXTS, k=count)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_repairs_are_the_cheapest(spark, partitions):
    rng = random.Random(5)
    conversations = {c: made_up(rng, rng.choice([1, 2, 3, 6, 12])) for c in [None, *range(80)]}
    conversations[99] = made_up(rng, 400)  # spread over several tasks
    conversations[100] = [(3, "user", "Again.")] * 300
    rows = [(c, *m, "x", 1) for c, ms in conversations.items() for m in ms]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(conversations)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: searched(ms) for c, ms in conversations.items()}


def test_blocks_of_one_message_give_the_same_edits_as_one_block():
    rng = random.Random(8)
    for _ in range(200):
        faults = [rng.choice(["", "", "truncated", "blank", "duplicate"]) for _ in range(rng.choice([1, 4, 9]))]
        messages = [{"turn": i, "role": rng.choice(["system", "user", "assistant", "tool"]), "text": "Yes.",
                     "fault": fault, "times": 1} for i, fault in enumerate(faults)]
        whole = [repair.parsed_block(1, 0, messages, [repair.START])]
        parts = [repair.parsed_block(1, i, [m], repair.TOPS) for i, m in enumerate(messages)]
        joined = {e["part"]: e for e in repair.chosen_edits(iter(parts))}
        edits = next(repair.chosen_edits(iter(whole)))
        assert "".join(joined[i]["audit"] for i in range(len(parts))) == edits["audit"]
        assert sum(e["cost"] for e in joined.values()) == edits["cost"]


def test_repaired_messages_follow_the_grammar(spark):
    rng = random.Random(6)
    rows = [(c, *m, "x", 1) for c in range(30) for m in made_up(rng, 7)]
    found = repair.repaired_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    roles = {}
    for r in found:
        assert r.position == len(roles.get(r.conv_id, ""))
        assert (r.edit == "I") == (r.text == "")
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert roles and all(re.fullmatch("s?(ua)+", text) for text in roles.values())


def test_no_conversations(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
