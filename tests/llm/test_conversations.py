"""Conversation repair against an exhaustive search over turns, one turn at a time."""

import random
from hashlib import md5, sha256

import pytest

TURNS = "conv_id long, turn long, role string, text string, kind string, place string"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def judged(turns):
    """Expected counts, cost, audit and digest of one conversation's (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        filled = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not filled else "duplicate" if (role, text) in seen else
                      "" if filled[-1] in ".!?" else "truncated")
        seen.add((role, text))

    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                for role, after in AFTER[state].items():
                    if role != "s":
                        ways[after] = min(ways.get(after, (10 ** 9, "")), (cost + 5, audit + "I"))
        return ways

    ways = with_insertions({"": (0, "")})
    for (_, role, _), fault in zip(turns, faults):
        options = [(state, cost + 2, audit + "D") for state, (cost, audit) in ways.items()]
        if fault in ("", "truncated"):
            extra = 5 * (fault == "truncated")
            for state, (cost, audit) in ways.items():
                options += [(after, cost + extra, audit + "K") if new == role[:1] else (after, cost + extra + 1, audit + "R")
                            for new, after in AFTER[state].items() if new == role[:1] or new != "s"]
        ways = {}
        for state, *way in options:
            ways[state] = min(ways.get(state, tuple(way)), tuple(way))
        ways = with_insertions(ways)
    cost, audit = min(ways[state] for state in ("", "a") if state in ways)
    rest, last, out = iter(turns), "", []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            out.append(f"{role}:{text}")
    numbers = {turn for turn, _, _ in turns if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("block", [4, 1024])
def test_repair(spark, monkeypatch, block):
    """Made-up chats with missing, equal and null turn numbers, unknown roles, and empty, repeated and open texts."""
    from tidemark.llm import conversations
    monkeypatch.setattr(conversations, "BLOCK", block)
    pick = random.Random(5)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    rows = [(c, pick.choice([None, 1, 2, 3, 4, 7]), pick.choice(roles), pick.choice(["a.", "b", "", " ", None, "c!", "d? ", "e", "f."]))
            for c in [*range(60), None] for _ in range(pick.randint(1, 12))]
    rows += [(100, k, roles[pick.randint(0, 4)], f"{k}." if k % 3 else "same") for k in range(300)]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], TURNS).repartition(5)
    known = spark.createDataFrame([(7,), (200,), (200,)], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in conversations.repair(turns, known).collect()}
    expected = {200: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    for conv_id in {row[0] for row in rows}:
        own = [(turn, role or "", text or "") for c, turn, role, text in rows if c == conv_id]
        expected[conv_id] = judged(sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1], md5(t[2].encode()).hexdigest())))
    assert found == expected
    assert conversations.repair(turns.limit(0)).count() == 0


def test_rules_write_the_runs():
    import numpy as np

    from tidemark.llm.conversations import pair_rules
    runs = np.array([0, 0, 0, 0, 0, 1, -1, 0, 1, 0, 1, 2, -1, -1, 2, 0, 1, -1])
    rules, short = pair_rules(runs.copy(), 3)

    def written(symbol):
        return [symbol] if symbol < 3 else [s for part in rules[symbol - 3] for s in written(part)]
    assert [s for symbol in short.tolist() for s in written(symbol)] == runs.tolist() and len(short) < len(runs)
