"""Repair the structure of conversations: the cheapest edits that leave turns in a legal order.

A repaired conversation is empty, or a system turn at most and then pairs of a user's and an assistant's turn.
Edits cost: keep 0, give the role user or assistant 1, delete 2, insert an empty turn 5; a truncated turn that stays
adds 5.  Blank and repeated turns must go.  Of equally cheap repairs, the one whose edit letters (D, I, K, R in
order) come first in the alphabet is taken.

A way to repair the turns so far has one integer as its weight: the high digits are its cost, and below them each
edit has an octal digit, first edit first, zeros at the end.  The smaller integer is the better way, so the search
over the last role's initial only ever takes minima.  Where all ways agree on their first letters these are settled:
their turns are returned and the digits cut off, so neither texts nor digits of a long conversation pile up.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import arrow_schema, stored

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = str.maketrans("1234", "DIKR")
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
#: Initials of the role before, by the initial of a role.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
LEGAL = {"su", "ua", "au"}
#: Letters that the weights have room for before settled ones are cut off.
ROOM = 300
SPACE = " \t\n\v\f\r"
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Ways:
    """The best way to repair the turns so far by the initial of the last role: its weight and number of letters."""

    def __init__(self) -> None:
        self.best, self.room = {"": (0, 0)}, ROOM
        self._insert()

    def add(self, initial: str, fault: str | None) -> None:
        """Extend all ways by the edits that the next turn allows."""
        late = TRUNCATED_COST if fault == "truncated" else 0
        new = {last: self._edit(last, DELETE) for last in self.best}
        if fault in (None, "truncated"):
            for role, edit in ((initial, KEEP), ("u", REROLE), ("a", REROLE)):
                for last in BEFORE.get(role, ()):
                    if last in self.best:
                        new[role] = min(self._edit(last, edit, late), new.get(role, (float("inf"), 0)))
        self.best = new
        self._insert()

    def settle(self) -> str:
        """Cut off the letters on which all ways agree and return them; make room for as many as before."""
        low = {last: f"{weight & (1 << 3 * self.room) - 1:0{self.room}o}"[:n] for last, (weight, n) in self.best.items()}
        agreed, old = commonprefix([*low.values()]), self.room
        self.room = ROOM + max(map(len, low.values())) - len(agreed)
        for last, (weight, n) in self.best.items():
            rest = low[last][len(agreed):].ljust(self.room, "0")
            self.best[last] = (weight >> 3 * old << 3 * self.room) + int(rest, 8), n - len(agreed)
        return agreed.translate(LETTERS)

    def finish(self) -> tuple[int, str]:
        """The cost of the best legal way and the letters not yet settled."""
        self.best = {"": min(self.best[last] for last in ("", "a") if last in self.best)}
        return self.best[""][0] >> 3 * self.room, self.settle()

    def full(self) -> bool:
        return max(n for _, n in self.best.values()) + 3 > self.room  # a turn and two inserted ones

    def _edit(self, last: str, edit: int, more: int = 0) -> tuple[int, int]:
        weight, n = self.best[last]
        return weight + (COST[edit] + more << 3 * self.room) + (edit << 3 * (self.room - n - 1)), n + 1

    def _insert(self) -> None:
        for role in "ua":
            ways = [self._edit(last, INSERT) for last in BEFORE[role] if last in self.best]
            self.best[role] = min([*ways, *([self.best[role]] if role in self.best else [])])


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired turns of one conversation as (role, text), and at the end its report: numbers by name, and the audit."""
    ways, waiting, seen, found = Ways(), deque(), set(), Counter()
    before, last, turn, first, audit = None, "", None, None, []

    def apply(letters: str) -> Iterator[tuple]:
        nonlocal last
        audit.append(letters)
        for letter in letters:
            role, text = ("", "") if letter == "I" else waiting.popleft()
            if letter != "D":
                role = role if letter == "K" else "assistant" if last == "u" else "user"
                last = role[0]
                yield role, text

    for number, role, text in turns:
        if number is not None and number != turn:
            first, turn = number if first is None else first, number
            found["turns"] += 1
        said = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if said in seen else "truncated" if end not in ".!?" else None
        seen.add(said)
        found[fault] += 1
        found["illegal"] += before is not None and before + role[:1] not in LEGAL
        before = role[:1]
        waiting.append((role, text))
        ways.add(before, fault)
        if ways.full():
            yield from apply(ways.settle())
    found["cost"], letters = ways.finish()
    yield from apply(letters)
    found["gaps"] = 0 if turn is None else turn - first + 1 - found["turns"]
    yield found, "".join(audit)


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns (conversation, ``pos`` from 1, ``role``, ``text``) and one report per conversation.

    A report has ``gaps`` (numbers missing between the first and last turn), the turns found ``blank``, ``duplicate``
    or ``truncated``, ``illegal`` neighbours, the ``cost`` and the ``audit`` of the edits.  Turns go by number, those
    without one first, then by role and text.  Null roles and texts count as empty; repeated rows are repeated turns.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"), turns[turn_col].cast("long").alias("turn"),
        *(F.coalesce(turns[c], F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))),
    )
    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, pos long, role string, text string, {', '.join(f'{c} long' for c in REPORT)}, audit string"
    fields = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            read = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
            for conv, group in groupby(read, key=lambda row: row[0]):
                for pos, (a, b) in enumerate(repair(row[1:] for row in group), 1):
                    yield (conv, None, None, None, *(a[c] for c in REPORT), b) if isinstance(a, Counter) else (conv, pos, a, b, *[None] * 7)

        out = results()
        while part := list(islice(out, 2000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), fields, strict=True)], schema=fields)

    dealt = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    done = stored(dealt.mapInArrow(run, schema), "repaired-conversations")
    conv = F.col("conv").alias(conv_col)
    return done.where("pos is not null").select(conv, "pos", "role", "text"), done.where("pos is null").select(conv, *REPORT, "audit")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair ``turns`` and report on every id in ``conversations``, with a digest of the repaired ``role:text`` lines.

    Conversations without turns have zeros, an empty audit and the digest of the empty text.  Ids are not null.
    """
    repaired, reports = repair_conversations(turns)
    said = F.sort_array(F.collect_list(F.struct("pos", F.concat("role", F.lit(":"), "text").alias("line"))))
    texts = repaired.groupBy("conv_id").agg(F.array_join(said["line"], "\n").alias("said"))
    out = conversations.select("conv_id").distinct().join(reports, "conv_id", "left").join(texts, "conv_id", "left")
    return out.fillna(0, list(REPORT)).fillna("", ["audit", "said"]).select("conv_id", *REPORT, "audit", F.sha2("said", 256).alias("repaired_sha256"))
