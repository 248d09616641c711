"""Conversation repair against a search over all edits, with made-up and deliberately broken turns."""

import hashlib
import random
from functools import cache

import pytest

from pluvio.llm import conversation_repair
from pluvio.llm.conversation_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int"


def checked(rows):
    """Rows in order with their faults, as ``(role, text, fault)``."""
    seen, out = set(), []
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())):
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows):
    """Least cost, then least audit, by trying every edit at every turn; with the repaired lines."""

    @cache
    def best(i, last, inserted):
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        then = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[then]
        if inserted < 3:
            cost, audit, lines = best(i, then, inserted + 1)
            found.append((cost + 3, "I" + audit, (f"{name}:", *lines)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, audit, lines = best(i + 1, last, 0)
            found.append((cost + 4, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                cost, audit, lines = best(i + 1, then, 0)
                found.append((cost + 3 + extra, "R" + audit, (f"{name}:{text}", *lines)))
                if (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                    cost, audit, lines = best(i + 1, role[:1], 0)
                    found.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows):
    turns = [t for t, _, _ in rows if t is not None]
    rows = checked(rows)
    faults = [f for _, _, f in rows]
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, lines = cheapest(tuple(rows))
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Hi.", "Why?", "é!", "cut off", "", " \t", None, "Yes. \n", "x" * 50 + "."]
    turns = [rng.choice([i, i, i, i + 2, None, 0]) for i in range(length)]
    return [(t, rng.choice(roles), rng.choice(texts)) for t in turns]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    return {i: made_up(rng, rng.randint(1, 9)) for i in range(400)}


def frame(spark, conversations):
    rows = [(c, *r, "x", 1) for c, rows in conversations.items() for r in rows]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("held", [20_000, 2])
def test_report_matches_a_search_over_all_edits(spark, conversations, held):
    # Few turns held at once: the rest passes through the temporary file.
    turns = frame(spark, conversations)

    def run(frames):
        conversation_repair.HELD_TURNS = held
        yield from frames

    turns = turns.mapInPandas(run, turns.schema) if held < 100 else turns
    ids = spark.createDataFrame([(1000,), (1,), (1,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {**{c: expected(rows) for c, rows in conversations.items()}, 1000: nothing}


def test_turns_that_do_not_fit_into_memory_bounds(monkeypatch):
    rng = random.Random(4)
    rows = checked([(i, r, x) for i, (_, r, x) in enumerate(made_up(rng, 300))])
    plain = conversation_repair.Conversation(1)
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", 7)
    spilled = conversation_repair.Conversation(1)
    for row in rows:
        spilled.add(*row)
    assert len(spilled.spilled) > 40
    monkeypatch.undo()
    for row in rows:
        plain.add(*row)
    assert list(plain.edits()) == list(spilled.edits()) and plain.cost == spilled.cost


def test_repaired_turns_are_the_edits_of_the_report(spark, conversations):
    turns = frame(spark, conversations)
    audits, lines = {}, {}
    for r in sorted(repaired_turns(turns).collect()):
        audits[r.conv_id] = audits.get(r.conv_id, "") + r.edit
        if r.role is not None:
            lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repair_report(turns).collect():
        assert audits.get(r.conv_id, "") == r.audit
        assert hashlib.sha256("\n".join(lines.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256


def test_one_shuffle_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == repaired_turns(none).count() == 0
    some = spark.createDataFrame([(None, 1, "user", "a."), (1, 1, "user", "a.")], SCHEMA.split(", fault")[0])
    assert [r.conv_id for r in repair_report(some).collect()] == [1]
    plan = repair_report(some)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
