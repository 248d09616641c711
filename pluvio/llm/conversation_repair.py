"""Repairs the structure of conversations with the fewest edits, one pass over each in turn order.

A sound conversation may begin with a system turn; user and assistant turns follow
in pairs.  Turns are kept, deleted, given the other role, or put in empty.  What the
best edits so far cost, for each role that the repaired part may end with, is all
that must be known to go on, so a conversation streams through its task.
"""

from __future__ import annotations

import hashlib
import pickle
from array import array
from functools import lru_cache
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import share_package_with_workers

#: What each edit costs, by its initial: keep, change the role, delete, insert.
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}

#: Added for a turn that stays although its text breaks off.
TRUNCATED_PRICE = 3

#: Initials of two roles that may follow each other, the first one empty at the start.
PAIRS = {"s", "u", "su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

#: The ways to treat a turn: up to two turns are put in before it.
WORDS = ["I" * inserts + edit for inserts in range(3) for edit in "KRD"]

WHITE = " \t\n\x0b\x0c\r"

#: A conversation's turns beyond these bounds wait in a temporary file of the task.
HELD_TURNS, HELD_CHARS = 20_000, 8_000_000

EDITS = "conv_id long, place long, edit string, fault string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def next_role(last: str) -> str:
    """Initial of the user or assistant turn that may follow ``last``."""
    return "a" if last == "u" else "u"


def ways(last: str, initial: str, fault: str | None):
    """Every allowed way to treat a turn after a repaired part that ends with ``last``: word, cost, new end."""
    for word in WORDS:
        end = last
        for _ in word[:-1]:
            end = next_role(end)
        cost = sum(PRICES[edit] for edit in word)
        if word[-1] == "D":
            yield word, cost, end
        elif fault not in ("blank", "duplicate") and (word[-1] == "R" or initial and end + initial in PAIRS):
            yield word, cost + TRUNCATED_PRICE * (fault == "truncated"), next_role(end) if word[-1] == "R" else initial


#: For each numbered step: where each of the new ends comes from, and by which word.
STEPS: list[list[tuple[int, int]]] = []


@lru_cache(None)
def advance(ends: tuple[tuple[str, int], ...], initial: str, fault: str | None):
    """One turn further: ``(ends, cost of the cheapest, number of the step)``.

    ``ends`` are ``(last role, cost above the cheapest)``, ordered by the edits that
    lead there.  Of equally cheap edits to one end, the least in that order stay;
    all edits so far treat the same turns, so none begins with all of another.
    There are few different steps, and each is worked out once.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for source, (last, so_far) in enumerate(ends):
        for word, cost, end in ways(last, initial, fault):
            found = (so_far + cost, source, word)
            best[end] = min(best.get(end, found), found)
    least = min(cost for cost, _, _ in best.values())
    ordered = sorted(best.items(), key=lambda item: item[1][1:])
    STEPS.append([(source, WORDS.index(word)) for _, (_, source, word) in ordered])
    return tuple((end, cost - least) for end, (cost, _, _) in ordered), least, len(STEPS) - 1


class Conversation:
    """One conversation on its way through a task."""

    def __init__(self, conv_id: int):
        self.conv_id, self.ends, self.cost = conv_id, (("", 0),), 0
        self.steps, self.turns, self.chars = array("H"), [], 0
        self.file, self.spilled = None, []

    def add(self, role: str, text: str, fault: str | None) -> None:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        self.ends, cost, step = advance(self.ends, initial, fault)
        self.cost += cost
        self.steps.append(step)
        self.turns.append((role, text, fault))
        self.chars += len(text)
        if len(self.turns) >= HELD_TURNS or self.chars >= HELD_CHARS:
            self.file = self.file or TemporaryFile()
            self.spilled.append((self.file.tell(), len(self.steps)))
            self.steps.tofile(self.file)
            pickle.dump(self.turns, self.file)
            self.steps, self.turns, self.chars = array("H"), [], 0

    def _treated(self):
        """``(word, role, text, fault)`` of every turn, and what is put in at the end."""
        tails = {"": "", "a": "", "u": "I", "s": "II"}
        cost, at, tail = min(
            (cost + PRICES["I"] * len(tails[end]), at, tails[end]) for at, (end, cost) in enumerate(self.ends)
        )
        self.cost += cost
        at = chosen(self.steps, at)
        for place, count in reversed(self.spilled):
            steps = self._spilled_steps(place, count)
            at = chosen(steps, at)
            self.file.seek(place)
            steps.tofile(self.file)
            self.file.flush()
        for place, count in self.spilled:
            steps = self._spilled_steps(place, count)
            for word, turn in zip(steps, pickle.load(self.file)):
                yield WORDS[word], *turn
        for word, turn in zip(self.steps, self.turns):
            yield WORDS[word], *turn
        if tail:
            yield tail, None, None, None

    def _spilled_steps(self, place: int, count: int) -> array:
        self.file.seek(place)
        steps = array("H")
        steps.frombytes(self.file.read(count * steps.itemsize))
        return steps

    def edits(self):
        """``(edit, fault, role, text, role before)`` in order; a deleted turn has no role, one put in no fault."""
        last = ""
        for word, role, text, fault in self._treated():
            for edit in word:
                if edit == "I":
                    last = next_role(last)
                    yield edit, None, ROLES[last], "", None
                elif edit == "D":
                    yield edit, fault, None, text, role
                else:
                    last = role[0] if edit == "K" else next_role(last)
                    yield edit, fault, role if edit == "K" else ROLES[last], text, role


def chosen(steps: array, at: int) -> int:
    """Replace each step by the word taken there, from the last one back; returns the end before the first."""
    for i in range(len(steps) - 1, -1, -1):
        at, steps[i] = STEPS[steps[i]][at]
    return at


def _conversations(frames):
    """The conversations of a task one by one, each complete, with the gaps between its turns."""
    current, gaps = None, 0
    for frame in frames:
        for conv_id, role, text, fault, skipped in zip(*(frame[c].tolist() for c in COLUMNS)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current, gaps
                current, gaps = Conversation(conv_id), 0
            if role is not None:
                current.add(role, text, fault or None)
                gaps += skipped
    if current is not None:
        yield current, gaps


COLUMNS = ["conv_id", "role", "text", "fault", "skipped"]


def _in_order(turns: DataFrame, conversations: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """Every conversation's turns together and in order, with their faults.

    One shuffle by conversation; what follows only sorts within the tasks.
    """
    conv, turn, role, text = columns
    rows = turns.select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    if conversations is not None:
        ids = conversations.select(F.col(conv).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = [F.asc_nulls_first(c) for c in ("turn", "role", "text", "again")]
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy(*order))
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(end == "", "blank").when(F.col("again") > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return (
        rows.where("conv_id IS NOT NULL").repartition("conv_id").withColumn("again", F.row_number().over(same))
        .withColumn("skipped", F.greatest(F.coalesce(F.col("turn") - before - 1, F.lit(0)), F.lit(0)))
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", "role", "text", fault.alias("fault"), "skipped")
    )


def repaired_turns(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every edit that makes the conversations sound, in order: conv_id, place (from 0), edit, fault, role, text.

    Edits are K (kept), R (given the other role), D (deleted) and I (put in, with an
    empty text); the repaired conversation is the rows that have a role, by place.
    The cheapest edits are taken, of equally cheap ones the alphabetically least.

    A turn's fault is blank (nothing but white space), duplicate (role and text
    stood earlier) or truncated (no ``.``, ``!`` or ``?`` at the end); blank and
    duplicate turns are always deleted.  Turns are ordered by number, null first,
    then by role and text.  A null role or text counts as a space; a role that begins
    with none of s, u and a cannot stay.  Rows without a conversation take no part.
    """
    share_package_with_workers(turns.sparkSession)

    def run(frames):
        rows = []
        for conversation, _ in _conversations(frames):
            for place, (edit, fault, role, text, _) in enumerate(conversation.edits()):
                rows.append((conversation.conv_id, place, edit, fault, role, text))
                if len(rows) >= HELD_TURNS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in EDITS.split(", ")]
    return _in_order(turns, None, (conv_col, turn_col, role_col, text_col)).mapInPandas(run, EDITS)


def repair_report(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation on what was wrong and what ``repaired_turns`` does about it.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count faults; illegal counts neighbouring turns whose
    roles may not follow each other; cost and audit give the edits.
    repaired_sha256 identifies the repaired conversation: its ``role:text`` lines.
    Conversations that only ``conversations`` names are reported as empty.
    """
    share_package_with_workers(turns.sparkSession)

    def summary(conversation: Conversation, gaps: int) -> tuple:
        faults, illegal, before, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None, bytearray()
        digest, between = hashlib.sha256(), b""
        for edit, fault, role, text, old_role in conversation.edits():
            audit += edit.encode()
            if fault:
                faults[fault] += 1
            if old_role is not None:
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        return conversation.conv_id, gaps, *faults.values(), illegal, conversation.cost, audit.decode(), digest.hexdigest()

    def run(frames):
        rows = []
        for conversation, gaps in _conversations(frames):
            rows.append(summary(conversation, gaps))
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = [c.split()[0] for c in REPORT.split(", ")]
    return _in_order(turns, conversations, (conv_col, turn_col, role_col, text_col)).mapInPandas(run, REPORT)
