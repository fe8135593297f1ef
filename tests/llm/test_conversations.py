"""Transcript repair against a plain search over all edits. All chat turns are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from lakehold.llm import conversations
from lakehold.llm.conversations import KINDS, block_tables

NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and repaired turns, by keeping the best edits for every state and turn.

    ``turns`` holds (has to go, extra cost if kept, role, text).
    """
    wanted, following = {0: "u", 1: "u", 2: "a", 3: "u"}, {0: 2, 1: 2, 2: 3, 3: 2}

    def better(best, state, edit):
        if state not in best or edit[:2] < best[state][:2]:
            best[state] = edit

    def with_inserts(best):
        for _ in range(4):
            for state, (cost, letters, out) in list(best.items()):
                better(best, following[state], (cost + 3, letters + "I", [*out, (NAMES[wanted[state]], "")]))
        return best

    best = with_inserts({0: (0, "", [])})
    for gone, extra, role, text in turns:
        after = {}
        for state, (cost, letters, out) in best.items():
            better(after, state, (cost + 4, letters + "D", out))
            if not gone:
                better(after, following[state], (cost + 3 + extra, letters + "R", [*out, (NAMES[wanted[state]], text)]))
                if role[:1] == wanted[state]:
                    better(after, following[state], (cost + extra, letters + "K", [*out, (role, text)]))
                if role[:1] == "s" and state == 0:
                    better(after, 1, (cost + extra, letters + "K", [*out, (role, text)]))
        best = with_inserts(after)
    return min((best[s] for s in (0, 3) if s in best), key=lambda edit: edit[:2])


def test_block_lookups_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        kinds = [rng.randrange(len(KINDS)) for _ in range(rng.randrange(15))]
        turns = [(KINDS[k] == "x", 3 * KINDS[k].isupper(), KINDS[k].lower(), "t") for k in kinds]
        assert block_tables().repair(np.array(kinds, int)) == cheapest(turns)[:2], kinds


def faults(rows):
    """The turns of one conversation in order with what is wrong with them: b, d, t or nothing."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda v: (v[0] is not None, v[0] or 0, v[1], hashlib.sha256(v[2].encode()).hexdigest()))
    seen, out = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append((role, text, "b" if not ink else "d" if (role, text) in seen else "" if ink[-1] in ".!?" else "t"))
        seen.add((role, text))
    return out


def test_conversations_are_repaired_at_the_least_cost(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Is it?", "well", " \n", "", None, "Done.\n\t", " ", "a. b"]
    rows = []
    for c in [*range(60), None]:
        turns = rng.randrange(1, 12)
        rows += [(c, rng.choice([None, *range(turns)]), rng.choice(["user", "assistant", "assistant", "user", "system", "", None, "tool"]), rng.choice(texts) if rng.random() < 0.6 else f"text {i}.") for i in range(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' as c", "1 as h")
    plans = conversations.plan_repairs(df)
    turns = conversations.repaired_turns(df, plans)
    hashes = {r["conv_id"]: r["sha256"] for r in conversations.transcript_hashes(turns).collect()}
    repaired = {}
    for r in turns.collect():
        repaired.setdefault(r["conv_id"], []).append((r["place"], r["role"], r["text"]))
    found = {r["conv_id"]: r for r in plans.collect()}
    assert len(found) == 61
    for c, r in found.items():
        own = [row for row in rows if row[0] == c]
        marked = faults(own)
        cost, letters, out = cheapest([(f in ("b", "d"), 3 * (f == "t"), role, text) for role, text, f in marked])
        assert (r["cost"], r["audit"]) == (cost, letters)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [sum(f == k for *_, f in marked) for k in "bdt"]
        initials = [role[:1] for role, *_ in marked]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = {t for _, t, *_ in own if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [t[1:] for t in repaired.get(c, [])] == out and [t[0] for t in repaired.get(c, [])] == list(range(1, len(out) + 1))
        assert hashes.get(c) == (hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest() if out else None)


def test_one_conversation_may_span_many_batches(spark):
    n = 30_001
    df = spark.range(n).selectExpr("'one' as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    plan = conversations.plan_repairs(df).collect()
    assert [(r["conv_id"], r["cost"], r["audit"]) for r in plan] == [("one", 3, "K" * n + "I")]
    turns = conversations.repaired_turns(df, conversations.plan_repairs(df))
    whole = "\n".join([*(f"{('user', 'assistant')[i % 2]}:Turn {i}." for i in range(n)), "assistant:"])
    assert [r["sha256"] for r in conversations.transcript_hashes(turns).collect()] == [hashlib.sha256(whole.encode()).hexdigest()]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    plans = conversations.plan_repairs(none)
    assert plans.count() == 0 and conversations.transcript_hashes(conversations.repaired_turns(none, plans)).count() == 0
