"""Repair of the turn structure of conversations with the cheapest edits.

Roles must read: at most one system turn, then user and assistant in turn,
ending with the assistant; or nothing at all. Each turn is kept (K), given
another role (R) or deleted (D), and empty turns may be inserted (I).

What the rest of a conversation costs at least depends on the role that may
come next, which gives a short vector of costs. Less its smallest entry, only a
few vectors exist. So for every block of ``BLOCK`` turns a table holds which
vector before the block belongs to which one after it. Conversations are worked
through from the end by looking blocks up, and the edits are then read off from
the start, where only the vectors inside a block have to be found again.

Tables of longer runs come from those of shorter ones in the same way. This lets
the parts of a very long conversation be summed up in different tasks.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatix.llm.storage import stored

BLOCK = 4
PART_BITS = 15
SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
AT_END = (0, 2 * INSERT, INSERT, 0)
PART = "conv_id long, part long, edits string, turns array<struct<role: string, text: string>>, blank long, duplicate long, truncated long, illegal long, cost long"


def plan_turn(rest: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], list[tuple[str, int]]]:
    """The costs before a turn of ``kind``, given those after it, and the edits and next state for each state.

    Among equally cheap edits the first in the alphabet wins.
    """
    role, extra = kind // 2, UNFINISHED * (kind % 2)

    def options(state: int) -> list[tuple[str, int, int]]:
        kept = (role == AFTER[state]) or (role == SYSTEM and state == START)
        return [("D", DELETE, state), *([("K", extra, role)] if kept else []), ("R", REROLE + extra, AFTER[state])]

    costs = [min(cost + rest[to] for _, cost, to in options(state)) for state in range(4)]
    for _ in range(4):
        costs = [min(cost, INSERT + costs[AFTER[state]]) for state, cost in enumerate(costs)]
    ways = []
    for state in range(4):
        edits = ""
        while True:
            best = [(name, to) for name, cost, to in options(state) if cost + rest[to] == costs[state]]
            if INSERT + costs[AFTER[state]] == costs[state]:
                best.append(("I", AFTER[state]))
            name, state = min(best)
            edits += name
            if name != "I":
                break
        ways.append((edits, state))
    return tuple(costs), ways


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list]:
    """For single turns and for blocks: the vector before, by kinds and vector
    after; and the state after, by kinds, vector after and state before. Then the
    edits of single turns. Vector 0 is that of the end."""
    known, before, ways = {AT_END: 0}, [], []
    for rest in iter_growing(known):
        planned = [plan_turn(rest, kind) for kind in range(8)]
        before.append([known.setdefault(tuple(c - min(costs) for c in costs), len(known)) for costs, _ in planned])
        ways.append([way for _, way in planned])
    single = np.array(before).T
    states = np.array([[[to for _, to in way] for way in of] for of in ways]).swapaxes(0, 1)
    block, ends = single, states
    size = 1
    while size < BLOCK:
        joined = block[:, block]
        ends = np.take_along_axis(ends[None], ends[:, block], axis=3).reshape(-1, len(known), 4)
        block, size = joined.reshape(-1, len(known)), 2 * size
    return single, states, block, ends, ways


def iter_growing(known: dict):
    """The keys of ``known`` in order, those included that are added on the way."""
    done = 0
    while done < len(known):
        yield list(known)[done]
        done += 1


def blocks_of(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The turns before the first whole block, and the number of each block."""
    odd = len(kinds) % BLOCK
    return kinds[:odd], kinds[odd:].reshape(-1, BLOCK) @ (8 ** np.arange(BLOCK - 1, -1, -1))


def summary(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table of a whole run of turns: vectors before, and states after."""
    single, states, block, ends, _ = tables()
    odd, blocks = blocks_of(kinds)
    vector = np.arange(single.shape[1])
    state = np.tile(np.arange(4), (len(vector), 1))
    for before, after, run in ((block, ends, blocks), (single, states, odd)):
        for kind in run[::-1]:
            state = np.take_along_axis(state, after[kind, vector], axis=1)
            vector = before[kind, vector]
    return vector, state


def edits_of(kinds: np.ndarray, vector: int, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a run, given the vector after it and the state before it; and the state after it."""
    single, _, block, _, ways = tables()
    odd, blocks = blocks_of(kinds)
    after = [vector]
    for number in blocks[::-1]:
        after.append(int(block[number, after[-1]]))
    found = []
    for turns, vector in zip([odd, *kinds[len(odd) :].reshape(-1, BLOCK)], after[::-1], strict=True):
        inner = [vector]
        for kind in turns[:0:-1]:
            inner.append(int(single[kind, inner[-1]]))
        for kind, vector in zip(turns, inner[::-1]):
            edits, state = ways[vector][kind][state]
            found.append(edits)
    return found, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The different turns of each conversation with their number of copies, fault and place in order."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), filled("role"), filled("text"))
    counted = own.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    placed = stored(counted.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "conversations")
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    shown = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (
        F.when(shown == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return placed.join(first, "place", "left").withColumn("fault", fault)


def kind_of(turn: Column) -> Column:
    """The number of a turn's role initial and of whether it is cut off."""
    role = F.left(turn["role"], F.lit(1))
    return F.when(role == "s", 2 * SYSTEM).when(role == "u", 2 * USER).when(role == "a", 2 * ASSISTANT).otherwise(0) + (turn["fault"] == "truncated").cast("int")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs the conversations of ``turns`` (conv_id, turn, role, text) with the cheapest edits.

    Turns go by number, those without one first, then by role and text. A turn is
    blank without anything but white space, else duplicate if role and text came
    before, else truncated unless it ends in ``.``, ``!`` or ``?``. Blank and
    duplicate turns are deleted. A deletion costs 2, another role 1, an inserted
    turn 5, and a truncated turn that stays another 5. Equal costs go by the
    alphabet of the edits. A role counts by its first letter.

    Returns conv_id, part, edits (a letter each), turns (role and text, repaired)
    and the numbers of faults, of neighbours whose roles do not follow each other
    (illegal), and the cost. Most conversations have one part; long ones have
    several, to be read in order of part. A null role or text counts as one
    space; rows without conv_id are one conversation. Other columns are ignored.
    """
    listed = F.array_sort(F.collect_list(F.struct("place", "copies", "fault", "role", "text")))
    parts = ordered_turns(turns).groupBy("conv_id", F.shiftright("place", PART_BITS).alias("piece")).agg(listed.alias("rows"))
    parts = stored(parts.select("conv_id", F.col("rows")[0]["place"].alias("part"), "rows"), "conversations")
    open_turns = F.filter("rows", lambda turn: turn["fault"].isin("", "truncated"))
    last = F.left(F.element_at("rows", -1)["role"], F.lit(1)).alias("last")
    short = parts.select("conv_id", "part", F.transform(open_turns, kind_of).alias("kinds"), last)

    def sum_up(batches):
        for batch in batches:
            sums = [summary(np.array(kinds, np.int64)) for kinds in batch["kinds"].to_pylist()]
            packed = [pa.array([s[i].astype(np.uint8).tobytes() for s in sums], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], batch["last"], *packed], ["conv_id", "part", "last", "vectors", "states"])

    summed = short.mapInArrow(sum_up, "conv_id long, part long, last string, vectors binary, states binary")
    whole = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "last", "vectors", "states"))).alias("parts"))

    def connect(batches):
        for batch in batches:
            rows = []
            for found in batch["parts"].to_pylist():
                vectors = [0]
                for part in found[:0:-1]:
                    vectors.append(part["vectors"][vectors[-1]])
                state, before = START, None
                for part, vector in zip(found, vectors[::-1], strict=True):
                    rows.append((part["part"], vector, state, before, part is found[-1]))
                    state, before = part["states"][4 * vector + state], part["last"]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.bool_()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "vector", "state", "before", "ends"])

    places = whole.select("parts").mapInArrow(connect, "part long, vector int, state int, before string, ends boolean")
    return parts.withColumn("kinds", F.transform(open_turns, kind_of)).join(places, "part").mapInArrow(repaired_parts, PART)


def repaired_parts(batches):
    """The repaired form of each part, whose surroundings are known."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            edits, _ = edits_of(np.array(r["kinds"], np.int64), r["vector"], r["state"])
            state, before, planned = r["state"], r["before"], iter(edits)
            letters, turns, faults, illegal, cost = [], [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}, 0, 0
            for turn in r["rows"]:
                own, copies, initial = turn["fault"], turn["copies"], turn["role"][:1]
                more = copies - 1 if own in ("", "truncated") else copies
                illegal += copies - 1 + (before is not None and before + initial not in LEGAL)
                before = initial
                faults[own] += copies - more
                faults["blank" if own == "blank" else "duplicate"] += more
                for edit in next(planned) if more < copies else "":
                    letters.append(edit)
                    if edit == "D":
                        cost += DELETE
                        continue
                    state = SYSTEM if edit == "K" and initial == "s" else AFTER[state]
                    role = turn["role"] if edit == "K" else NAMES[state]
                    turns.append({"role": role, "text": "" if edit == "I" else turn["text"]})
                    cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + UNFINISHED * (own == "truncated" and edit != "I")
                letters.append("D" * more)
                cost += DELETE * more
            while r["ends"] and state in (SYSTEM, USER):
                state = AFTER[state]
                letters.append("I")
                turns.append({"role": NAMES[state], "text": ""})
                cost += INSERT
            rows.append({**r, "edits": "".join(letters), "turns": turns, **faults, "illegal": illegal, "cost": cost})
        schema = pa.schema([
            ("conv_id", pa.int64()), ("part", pa.int64()), ("edits", pa.string()),
            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
            *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        ])
        yield pa.RecordBatch.from_pylist([{c: row[c] for c in schema.names} for row in rows], schema)


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: missing turn numbers (gaps),
    the counts and cost of ``repair_conversations``, its edits (audit) and a
    digest of the repaired turns, written as ``role:text`` lines.

    A digest needs a conversation's parts in order, so they pass through one
    task, a part at a time.
    """
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def digests(batches):
        place, first, audit, total, digest = None, True, [], [0] * 5, None

        def row():
            return [place, *total, "".join(audit), digest.hexdigest()]

        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if digest is None or r["conv_id"] != place:
                    if digest is not None:
                        rows.append(row())
                    place, first, audit, total, digest = r["conv_id"], True, [], [0] * 5, hashlib.sha256()
                for turn in r["turns"]:
                    digest.update(f"{'' if first else chr(10)}{turn['role']}:{turn['text']}".encode())
                    first = False
                audit.append(r["edits"])
                total = [a + r[c] for a, c in zip(total, counts, strict=True)]
            yield reported(rows)
        if digest is not None:
            yield reported([row()])

    def reported(rows: list[list]) -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["conv_id", *counts, "audit", "repaired_sha256"])

    parts = repair_conversations(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    reports = parts.mapInArrow(digests, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    turn = F.col("turn").cast("long")
    gap = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps")
    gaps = turns.groupBy(F.col("conv_id").cast("long").alias("_conv")).agg(gap)
    return reports.join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", *counts, "audit", "repaired_sha256")
