"""Conversation repair against all possible edits, on short turns that are made up here."""

import hashlib
import random
from functools import cache

import pytest

from quarry.llm import conversation_repair as repair

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}  # what may follow the last role


def cheapest(turns):
    """(cost, letters, repaired turns) over all sequences of edits, the ASCII-least letters among the cheapest."""
    seen, rows = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    @cache
    def rest(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 2:
            ways += [(3 + c, "I" + x, (f"{r}:",) + y) for r in ("user", "assistant") if r[0] in ALLOWED[last]
                     for c, x, y in [rest(i, r[0], inserted + 1)]]
        if i < len(rows):
            role, text, fault = rows[i]
            ways += [(4 + c, "D" + x, y) for c, x, y in [rest(i + 1, last, 0)]]
            if fault in ("", "truncated"):
                for letter, price, r in [("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")]:
                    if r[:1] and r[0] in ALLOWED[last]:
                        c, x, y = rest(i + 1, r[0], 0)
                        ways.append((price + 3 * (fault == "truncated") + c, letter + x, (f"{r}:{text}",) + y))
        return min(ways, default=(10**9, "", ()))

    pairs = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")] + [pairs], rest(0, "", 0)


def made_up(rng, n):
    role = lambda i: rng.choice(["system", "user", "assistant", "tool", " ", ""]) if rng.random() < 0.3 else ("user", "assistant")[i % 2]
    return [(role(i), rng.choice([f"t{i}.", f"t{i}.", f"t{i}!", f"cut {i}", "same.", " \n", ""])) for i in range(n)]


def test_cheapest_edits():
    rng = random.Random(3)
    for _ in range(1500):
        turns = made_up(rng, rng.randrange(9)) + [("user", f"more{i}.") for i in range(rng.choice([0, 0, 5]))]
        roles, texts = [t[0] for t in turns], [t[1] for t in turns]
        codes = repair.symbols(roles, texts, [t in turns[:i] for i, t in enumerate(turns)])
        cost, letters = repair.plan_repair(codes)
        counts, want = cheapest(turns)
        assert (cost, letters, tuple(repair.apply_repair(roles, texts, letters))) == want, turns
        assert [*repair.faults(codes).values()] == counts


@pytest.mark.parametrize("limits", [{}, {"whole_turns": 3, "part_turns": 2}, {"whole_turns": 8, "part_turns": 3}])
def test_repaired_tables(spark, limits):
    rng = random.Random(4)
    rows = [(conv, None if rng.random() < 0.1 else rng.randrange(20), *turn, "extra") for conv in range(40)
            for turn in made_up(rng, rng.randrange(1, 14))]
    rows += [(None, 1, "user", "no id.", "extra"), (None, 2, None, None, "extra")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    got = {r["conv_id"]: r for r in repair.repair_digests(repair.repair_conversations(frame, **limits)).collect()}
    assert got.keys() == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted([(-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in rows if c == conv])
        counts, (cost, letters, turns) = cheapest([x[1:] for x in own])
        numbers = {x[0] for x in own} - {-1}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert [r[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [gaps, *counts, cost, letters]
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_digests(repair.repair_conversations(frame)).count() == 0
