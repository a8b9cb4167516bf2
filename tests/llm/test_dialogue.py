"""Repairs cost the least and equal those of a plain search over all edits."""

import functools
import hashlib
import random

import pytest

from tavola.llm import dialogue as D

ROLES = ["user", "assistant", "system", "tool", None, "", "User"]


def plain_report(turns):
    """(gaps, faults, illegal, cost, audit, digest) of one conversation, by trying all edits at every turn."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    seen, faults = set(), []
    for _, role, text in turns:
        words = (text or "").strip(" \t\n\r\f\v")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(at, said, inserted=0):
        """Least (cost, edits, result) of what follows, where ``said`` is the last role's initial."""
        ways = []
        if at == len(turns) and said in ("", "a"):
            ways.append((0, "", ()))
        if inserted < 2:
            new = "a" if said == "u" else "u"
            cost, edits, lines = best(at, new, inserted + 1)
            ways.append((cost + 3, "I" + edits, (f"{D.NAMES[new]}:",) + lines))
        if at < len(turns):
            _, role, text = turns[at]
            cost, edits, lines = best(at + 1, said)
            ways.append((cost + 4, "D" + edits, lines))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[said]
                if role and role[0] in allowed:
                    cost, edits, lines = best(at + 1, role[0])
                    ways.append((cost + more, "K" + edits, (f"{role}:{text}",) + lines))
                cost, edits, lines = best(at + 1, allowed[-1])
                ways.append((cost + more + 3, "R" + edits, (f"{D.NAMES[allowed[-1]]}:{text}",) + lines))
        return min(ways, default=(10 ** 6, "", ()))

    cost, edits, lines = best(0, "")
    numbers = {t[0] for t in turns if t[0] is not None}
    initials = [(t[1] or " ")[0] for t in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in D.FAULTS],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def talks():
    # Turns made up for this test.
    rng = random.Random(6)
    texts = ["Hello.", "Hello.", "Why?", "Because", "", None, " \t", "Right! ", "So ", "Été?", "one. two"]
    talks = {n: [(rng.choice([None, *range(12)]), rng.choices(ROLES, [9, 9, 3, 1, 1, 1, 1])[0], rng.choice(texts) if n % 3 else f"{i}.")
                 for i in range(rng.randrange(1, 14))] for n in range(400)}
    talks[999] = [(1, "user", "Again.")] * 11 + [(1, "user", "More")] * 3
    talks[1000] = [(i, "ua"[i % 2] + "x", f"{i}.") for i in range(3000)]
    return talks


def test_equals_plain_search(spark, talks):
    rows = [(n, *turn, 7) for n, turns in talks.items() for turn in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault int")
    got = {r[0]: tuple(r)[1:] for r in D.repair_report(frame.repartition(5)).collect()}
    assert got.keys() == talks.keys() and got[1000][5:7] == (0, "K" * 3000)
    for n, turns in talks.items():
        if n < 1000:
            assert got[n] == plain_report(turns), turns


def test_repaired_conversations(spark):
    # Turns made up for this test.
    rows = [("x", 1, "system", "Be brief."), ("x", 2, "user", "Hi!"), ("x", 2, "user", "Hi!"), ("x", 4, "user", "Who are you?"),
            ("y", 1, "assistant", "Yes.")]
    found = D.repair(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    kept = sorted((r["conversation"], place, r["new_role"], r["text"]) for place, r in enumerate(found) if r["edit"] != "D")
    assert [(r[0], *r[2:]) for r in kept] == [
        ("x", "system", "Be brief."), ("x", "user", "Hi!"), ("x", "assistant", "Who are you?"), ("y", "user", ""), ("y", "assistant", "Yes.")]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert D.repair_report(frame).count() == 0 and D.repair_report(frame).columns[0] == "conv_id"
