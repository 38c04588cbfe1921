"""Repairs against a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from cohortlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, pos string, audit long"


def faults(rows: list[tuple]) -> list[str | None]:
    out = []
    for i, (role, text) in enumerate(rows):
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not said else "duplicate" if (role, text) in rows[:i] else "truncated" if said[-1] not in ".!?" else None)
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Try every order of edits, cheapest first, without weights or shared states."""
    kinds, ends = faults(rows), []

    def go(i: int, cost: int, audit: str, out: list[tuple], inserted: int) -> None:
        if not re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in out)) or cost > limit:
            return
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
                ends.append((cost, audit, out))
        else:
            role, text = rows[i]
            go(i + 1, cost + 2, audit + "D", out, 0)
            if kinds[i] in (None, "truncated"):
                late = 5 * (kinds[i] == "truncated")
                go(i + 1, cost + late, audit + "K", [*out, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + late + 1, audit + "R", [*out, (new, text)], 0)
        if inserted < 2:
            for new in ("user", "assistant"):
                go(i, cost + 5, audit + "I", [*out, (new, "")], inserted + 1)

    limit = 2 * len(rows)  # deleting all turns is always possible
    go(0, 0, "", [], 0)
    return min(ends)


def repaired(rows: list[tuple]) -> tuple:
    *turns, (found, audit) = cr.repair((i, *row) for i, row in enumerate(rows))
    return found, audit, turns


def test_repairs_equal_a_full_search():
    rng = random.Random(3)
    for _ in range(600):
        rows = [(rng.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), rng.choice(["a.", "b!", "c?", "d. \n", "e", "f?\x1c", "", " \t", "g.", "h.", "i."])) for _ in range(rng.randint(0, 6))]
        found, audit, turns = repaired(rows)
        assert (found["cost"], audit, turns) == cheapest(rows)
        assert [found[k] for k in ("blank", "duplicate", "truncated")] == [faults(rows).count(k) for k in ("blank", "duplicate", "truncated")]


def test_settled_letters_do_not_change_long_repairs(monkeypatch):
    rng = random.Random(5)
    rows = [(rng.choice(["user", "assistant", "assistant"]), f"{i}{rng.choice('...?,')}") for i in range(3000)]
    rows[0] = ("system", "Answer briefly.")
    short = repaired(rows)
    monkeypatch.setattr(cr, "ROOM", 10_000)
    assert repaired(rows) == short
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in short[2]))


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, 5, "user", "Hi."), (1, 2, "system", "Be kind."), (1, 9, "assistant", "Hello."),  # two and three numbers are missing
        (2, None, None, None), (2, None, "user", "No number."), (3, 1, "user", "Twice."), (3, 1, "user", "Twice."), (None, 1, "user", "x" * 500_000),
    ]
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in cr.repair_digests(turns, ids).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (5, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi.\nassistant:Hello."))
    assert got[2] == (0, 1, 0, 0, 1, 4, "DD", digest(""))
    assert got[3] == (0, 0, 1, 0, 1, 4, "DD", digest(""))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert len(got) == 4
    assert [r.count() for r in cr.repair_conversations(turns.limit(0))] == [0, 0]
