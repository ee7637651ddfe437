"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs
of a user's and an assistant's turn.  Turns can be kept (K), given the role
that is due (R) or deleted (D), and empty turns with the role that is due can
be inserted (I).  The lattice of these edits has a node for every place
between turns and every role that can come before it.  Dijkstra's search runs
over it from both ends; once the two heaps have met, it goes on until every
crossing of least cost is known.  Of all cheapest series of edits, the one
whose letters come first in the alphabet is taken.

Turns stream through the tasks in order.  A task holds one letter and a few
numbers for each turn of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from array import array
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotfeed.llm.common import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; a truncated turn that stays adds the last
START, SYSTEM, USER, ASSISTANT = range(4)  # the role before a place
DUE = (USER, USER, ASSISTANT, USER)  # the role that comes after each
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND = ("su", "ua", "au")  # initials of turns that may follow each other
BLANK, DUPLICATE, CUT = 1, 2, 3  # faults; turns with the first two must go
FAR = 2**62


def edits(turns: str, i: int, before: int):
    """(letter, cost, next place, role before it) of the edits possible at place ``i``.

    ``turns`` has two characters a turn: initial of its role, and its fault (0 for none).
    """
    yield "I", INSERT, i, DUE[before]
    if 2 * i < len(turns):
        role, fault = turns[2 * i], int(turns[2 * i + 1])
        yield "D", DELETE, i + 1, before
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault else 0
            yield "R", REROLE + extra, i + 1, DUE[before]
            if role == ROLES[DUE[before]][0]:
                yield "K", KEEP + extra, i + 1, DUE[before]
            elif role == "s" and before == START:
                yield "K", KEEP + extra, i + 1, SYSTEM


def edits_before(turns: str, i: int, after: int):
    """(cost, place, role before it) of the edits that lead to place ``i`` with role ``after`` before it."""
    for place in (i, i - 1):
        if place >= 0:
            for before in range(4):
                for _, cost, j, role in edits(turns, place, before):
                    if j == i and role == after:
                        yield cost, place, before


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost of making the turns sound, and the first in the alphabet of the edits that cost as much."""
    n = len(turns) // 2
    ahead, back = (array("q", [FAR]) * (4 * n + 4) for _ in range(2))  # least costs from the start and to the end
    ahead[START] = back[4 * n + START] = back[4 * n + ASSISTANT] = 0
    # Edits that cost nothing lead on by one turn, so places in order settle nodes of equal cost in order.
    forward, reverse = [(0, 0, START)], [(0, -n, START), (0, -n, ASSISTANT)]
    best = FAR
    while forward and reverse and forward[0][0] + reverse[0][0] <= best:
        if forward[0][0] <= reverse[0][0]:
            cost, i, role = heappop(forward)
            if cost == ahead[4 * i + role]:
                best = min(best, cost + back[4 * i + role])
                for _, more, j, after in edits(turns, i, role):
                    if cost + more < ahead[4 * j + after]:
                        ahead[4 * j + after] = cost + more
                        heappush(forward, (cost + more, j, after))
        else:
            cost, i, role = heappop(reverse)
            if cost == back[4 * -i + role]:
                best = min(best, cost + ahead[4 * -i + role])
                for more, j, before in edits_before(turns, -i, role):
                    if cost + more < back[4 * j + before]:
                        back[4 * j + before] = cost + more
                        heappush(reverse, (cost + more, -j, before))
    # Nodes that lie on a cheapest path, from the crossings back to the start.
    crossing = [x for x in range(4 * n + 4) if ahead[x] + back[x] == best]
    useful = bytearray(4 * n + 4)
    for x in crossing:
        useful[x] = 1
    while crossing:
        x = crossing.pop()
        for more, j, before in edits_before(turns, x >> 2, x & 3):
            y = 4 * j + before
            if not useful[y] and ahead[y] + more == ahead[x]:
                useful[y] = 1
                crossing.append(y)
    audit, i, role, spent = [], 0, START, 0
    while i < n or role not in (START, ASSISTANT):
        letter, more, i, role = min(e for e in edits(turns, i, role) if spent + e[1] + back[4 * e[2] + e[3]] == best
                                    or useful[4 * e[2] + e[3]] and spent + e[1] == ahead[4 * e[2] + e[3]])
        audit.append(letter)
        spent += more
    return best, "".join(audit)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text), each with its first fault: blank, duplicate (role and text as in an
    earlier turn), truncated (does not end a sentence), or 0.

    Null roles and texts count as empty.
    """
    t = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    content = F.sha2(F.concat(F.sha2(F.col("role").cast("binary"), 256), "text").cast("binary"), 256)
    again = F.row_number().over(Window.partitionBy("conv_id", content).orderBy(F.asc_nulls_first("turn"))) > 1
    return t.withColumn("again", again).withColumn("fault", (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("again"), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT).otherwise(0)))


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one task, its turns by number; those with equal numbers by role and text, nulls first."""
    columns = [c for c in ("conv_id", "is_turn", "turn", "role", "text", "again") if c in turns.columns]
    return turns.repartition("conv_id").sortWithinPartitions(*(F.asc_nulls_first(c) for c in columns))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in the output of :func:`with_faults`.

    Columns: conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated (turns with each fault), illegal
    (neighbours whose roles may not follow each other), cost, and audit (the
    letters of the edits, in order).  A null conv_id is a conversation of its own.
    """
    def plan(frames):
        conv, codes, numbers = None, None, [0, 0, 0]  # numbers: first turn, last turn, distinct turns

        def done():
            roles, faults = codes[::2], codes[1::2]
            illegal = sum(a + b not in SOUND for a, b in zip(roles, roles[1:]))
            cost, audit = cheapest_edits("".join(codes))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
            return conv[0], gaps, *(faults.count(str(f)) for f in (BLANK, DUPLICATE, CUT)), illegal, cost, audit

        for frame in frames:
            out = []
            for batch_conv, turn, initial, fault in zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in frame)):
                if conv != (batch_conv,):
                    if conv:
                        out.append(done())
                    conv, codes, numbers = (batch_conv,), [], [0, 0, 0]
                codes += initial or " ", str(fault)
                if turn is not None and (not numbers[2] or turn != numbers[1]):
                    numbers = [numbers[0] if numbers[2] else int(turn), int(turn), numbers[2] + 1]
            yield pd.DataFrame(out, columns=COLUMNS)
        if conv:
            yield pd.DataFrame([done()], columns=COLUMNS)

    COLUMNS = [c.split()[0] for c in PLAN.split(", ")]
    return in_order(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault").mapInPandas(plan, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that :func:`repair_plans` leaves: conv_id, place (from 0), role, text.

    A conversation's turns stand together and in order.
    """
    def edit(frames):
        conv, audit, at, before, place = None, "", 0, START, 0

        def inserted():
            nonlocal at, before, place
            while at < len(audit) and audit[at] == "I":
                at, before, place = at + 1, DUE[before], place + 1
                yield conv, place - 1, ROLES[before], ""

        for frame in frames:
            out = []
            for batch_conv, is_turn, role, text, plan in zip(*(frame[c].astype(object).where(frame[c].notna(), None) for c in frame)):
                if not is_turn:
                    out += inserted()
                    conv, audit, at, before, place = batch_conv, plan, 0, START, 0
                    continue
                out += inserted()
                letter, at = audit[at], at + 1
                if letter == "D":
                    continue
                if letter == "K" and role[0] == "s":
                    before = SYSTEM
                else:
                    before = DUE[before]
                    role = role if letter == "K" else ROLES[before]
                out.append((conv, place, role, text))
                place += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])
        yield pd.DataFrame([*inserted()], columns=["conv_id", "place", "role", "text"])

    both = turns.withColumn("is_turn", F.lit(True)).unionByName(
        plans.select("conv_id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return in_order(both).select("conv_id", "is_turn", "role", "text", "audit") \
                         .mapInPandas(edit, "conv_id long, place long, role string, text string")


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation that :func:`repaired_turns` returns, written as lines ``role:text``."""
    def digest(frames):
        conv, sha = None, None
        for frame in frames:
            out = []
            for batch_conv, place, role, text in zip(frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None), frame["place"], frame["role"], frame["text"]):
                if place == 0:
                    if sha:
                        out.append((conv, sha.hexdigest()))
                    conv, sha = batch_conv, hashlib.sha256()
                sha.update(("\n" * (place > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
        if sha:
            yield pd.DataFrame([(conv, sha.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.mapInPandas(digest, "conv_id long, repaired_sha256 string")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored and
    an empty table gives none.  Repeated rows are duplicates of the first.
    """
    turns = stored(with_faults(turns), "turns")
    plans = stored(repair_plans(turns), "repairs")
    digests = turn_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "conv")
    return plans.join(digests, F.equal_null("conv_id", "conv"), "left").drop("conv") \
                .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
