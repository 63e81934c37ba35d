"""Repair of chat conversations as a search for the lightest derivation.

A conversation is well formed if its roles read: perhaps a system message, then user and assistant
in turn, the assistant last; or nothing at all. What an edited beginning can look like is an item:
how many messages it took in and the role it ends with. A deduction takes one item to the next by
keeping, rerolling, deleting or inserting a message. Its weight is (cost, edits), compared in that
order, and never falls, so Knuth's agenda can finalise items lightest first, as Dijkstra's
algorithm does with places, until a goal item is final.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches
from stationlake.session import materialize

#: Roles that may follow each role; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The role that a new or rerolled message takes after each role.
TURN = {"": "user", "s": "user", "a": "user", "u": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Messages in one stretch of a conversation; edits are compared within a stretch.
STRETCH = 256

SPACE = r"[\x20\x09-\x0D]"


def finalise(messages: str, entries: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """Lightest (cost, edits) of each role that a stretch of ``messages`` can end with.

    Two characters stand for each message: its role's initial and its fault's. ``entries`` has the
    weights of the items before the stretch. With ``last``, messages may be inserted after the
    stretch as well, and the result is the lightest well-formed ending alone.
    """
    agenda = [(cost, edits, 0, role, False) for role, (cost, edits) in entries.items()]
    heapify(agenda)
    final, ends = set(), {}
    while agenda:
        cost, edits, at, role, inserted = heappop(agenda)
        if (at, role, inserted) in final:
            continue
        final.add((at, role, inserted))
        turn = TURN[role][0]
        if at < len(messages):
            own, fault = messages[at:at + 2]
            heappush(agenda, (cost + DELETE, edits + "D", at + 2, role, False))
            if fault not in "bd":
                more = cost + (TRUNCATED if fault == "t" else 0)
                heappush(agenda, (more + REROLE, edits + "R", at + 2, turn, False))
                if own in FOLLOWS[role]:
                    heappush(agenda, (more + KEEP, edits + "K", at + 2, own, False))
        elif not last:
            if not inserted:
                ends[role] = cost, edits
            continue
        elif role in ("", "a"):
            return {role: (cost, edits)}
        heappush(agenda, (cost + INSERT, edits + "I", at, turn, True))
    return ends


def lightest_edits(messages: str) -> tuple[int, str]:
    """Least cost of making a conversation well formed, and its edits: K, R, D or I each, ties alphabetically first.

    Long conversations are taken a stretch at a time. Between stretches no item's edits are the
    beginning of another's, so a digit for their order can stand for them from there on.
    """
    entries, stretches = {"": (0, "")}, []
    starts = range(0, max(1, len(messages)), 2 * STRETCH)
    for start in starts:
        ends = finalise(messages[start:start + 2 * STRETCH], entries, start == starts[-1])
        stretches.append(sorted(edits for _, edits in ends.values()))
        entries = {role: (cost, str(stretches[-1].index(edits))) for role, (cost, edits) in ends.items()}
    parts, place = [], 0
    for before, ends in zip([*reversed(stretches[:-1]), None], reversed(stretches)):
        edits = ends[place]
        if before:
            place, edits = int(edits[0]), edits[1:]
        parts.append(edits)
    return next(iter(entries.values()))[0], "".join(reversed(parts))


def _edits(conv_id: int | None, messages: str):
    """Rows (conv_id, step, edit, place, new role, cost) of one conversation."""
    cost, edits = lightest_edits(messages)
    role, place = "", 0
    for step, edit in enumerate(edits):
        new = TURN[role] if edit in "IR" else None
        place += edit != "I"
        if edit != "D":
            role = new[0] if new else messages[2 * place - 2]
        yield conv_id, step, edit, None if edit == "I" else place, new, 0 if step else cost


def _steps(batches):
    """Edits of each conversation. Its messages come in order, and two characters of each are held."""
    def rows():
        conv_id, held = None, []
        for b in batches:
            for own_id, mark in zip(b.column("conv_id").to_pylist(), b.column("mark").to_pylist()):
                if held and own_id != conv_id:
                    yield from _edits(conv_id, "".join(held))
                    held = []
                conv_id = own_id
                held.append(mark)
        if held:
            yield from _edits(conv_id, "".join(held))

    names, kinds = zip(*STEP)
    for some in batched(rows(), 50_000):
        yield batch(**{n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*some))})


STEP = (("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("place", pa.int64()),
        ("new_role", pa.string()), ("cost", pa.int64()))


def faults(conversations: DataFrame) -> DataFrame:
    """Every message with its place in the conversation and its first fault.

    Returns conv_id, turn, role, text, place (from 1, by turn; null turns first, ties by role and
    text), fault (blank: no character but white space; duplicate: role and text stood earlier;
    truncated: does not end in . ! or ?; else empty) and illegal (whether its role may not follow
    the one before). Null roles and texts count as one space.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = rows.withColumn("place", F.row_number().over(order).cast("long"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place"))
    return (numbered.withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
                                .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated").otherwise(""))
            .withColumn("illegal", F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False))))


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well formed.

    ``conversations`` has (conv_id, turn, role, text). Blank and duplicate messages have to be
    deleted. Deleting costs 2, a new role 1, an inserted empty message 5, and a truncated message
    that stays 5; the edits of least total cost are taken, of equal ones those that come first in
    the alphabet. Returns one row per edit: conv_id, step (from 0), edit (K keep, R new role, D
    delete, I insert), cost (of the whole conversation, at its first step), and of the message
    after the edit role and text, of the one before it turn, place, fault and illegal, as
    ``faults`` gives them. Inserted messages have an empty text and nulls before the edit. Other
    columns are left behind; a null conv_id is a conversation like any other, repeated messages
    are duplicates, and an empty table gives an empty result.
    """
    rows = materialize(faults(conversations))
    mark = F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), F.rpad(F.substring("fault", 1, 1), 1, "-")).alias("mark")
    ordered = (rows.select("conv_id", "place", mark)
               .repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place"))
    steps = map_batches(ordered, _steps, "conv_id long, step long, edit string, place long, new_role string, cost long")
    own = rows.withColumnsRenamed({"conv_id": "_conv_id", "place": "_place"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place"))
    return (steps.join(own, same, "left")
            .select("conv_id", "step", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), "turn", "place", "fault", "illegal"))
