"""Repair of conversations against trying all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from volatix.llm import conversations


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The cost, edits and repaired lines of (role, text, fault) rows, by a search over all edits in order of cost and alphabet."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(lines)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        needed = "a" if roles.endswith("u") else "u"
        name = {"u": "user", "a": "assistant"}[needed]
        heapq.heappush(heap, (cost + 5, edits + "I", at, roles + needed, (*lines, f"{name}:")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, lines))
        if fault in ("", "truncated"):
            extra = 5 if fault else 0
            if role[:1] == needed or (role[:1] == "s" and not roles):
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role[:1], (*lines, f"{role}:{text}")))
            heapq.heappush(heap, (cost + 1 + extra, edits + "R", at + 1, roles + needed, (*lines, f"{name}:{text}")))


def plain_report(turns: list[tuple]) -> tuple:
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    judged, seen = [], set()
    for _, _, role, text in rows:
        shown = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, edits, lines = cheapest(judged)
    return gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made(rng: random.Random, n: int) -> list[tuple]:
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "", None, "tool", "User"])
    text = lambda: rng.choice(["Yes.", "No!", "Why?", "cut off", f"{rng.random()}.", f"{rng.random()} and. \n", "", " \t", None])
    turns = [(rng.choice([i, i, i, i, i + 1, None]), role(), text()) for i in range(n)]
    return turns + [rng.choice(turns) for _ in range(n // 4)] if turns else turns


@pytest.mark.parametrize("bits", [15, 1])
def test_reports_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "PART_BITS", bits)
    rng = random.Random(bits)
    talks = {i: made(rng, rng.randrange(1, 14)) for i in range(150)} | {None: made(rng, 9), 900: made(rng, 400)}
    talks[901] = [(0, "system", "Be kind."), (1, "user", "Hi. " * 50_000)]
    talks[902] = [(3, "user", "Hi.")] * 40
    rows = [(c, *t, "own", 1) for c, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string, cost long").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_reports(table).collect()}
    assert found == {c: plain_report(turns) for c, turns in talks.items()}


def test_no_turns(spark):
    assert conversations.conversation_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
