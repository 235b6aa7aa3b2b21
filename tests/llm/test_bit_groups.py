"""Fingerprints and their groups against brute force, on texts and numbers made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from volatix.llm import bit_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if a < b and group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    base = [f"W{rng.randrange(900)}é" for _ in range(400)]
    made = [" ".join(base), " ".join(base), None, "", " \t\n", "one", "One", "a b c", "x\x1cy z 　w q"]
    for _ in range(60):
        near = list(base)
        for _ in range(rng.randrange(1, 9)):
            near[rng.randrange(400)] = "other"
        made.append(" ".join(near))
    made.append("long text " * 70_000)
    rows = [(i, t, "own", 1) for i, t in enumerate(made)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "x", "own", 1)], "doc_id long, text string, print string, component long")
    found = bit_groups.fingerprint_groups(docs, width=4, distance=4).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(made[:-1])}
    groups = plain_groups(prints, 4)
    assert len(found) == len(made) + 1
    for r in found:
        if r.doc_id in prints:
            assert (r.print % (1 << 64), r.component_id) == (prints[r.doc_id], groups[r.doc_id])
    assert len(set(groups.values())) > 4
    assert bit_groups.fingerprint_groups(docs.limit(0)).count() == 0


def test_tree_finds_every_link(monkeypatch):
    monkeypatch.setattr(bit_groups, "PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 12, np.uint64)
    prints = centres[rng.integers(0, 12, 500)]
    for _ in range(7):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)) * rng.integers(0, 2, 500).astype(np.uint64)
    group = rng.integers(0, 2, 500)
    one, two = bit_groups.near_prints(group, prints, 4)
    assert (group[one] == group[two]).all()
    label = np.arange(500)
    for a, b in zip(one, two, strict=True):
        label[label == label[a]] = label[b]
    close = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (group[:, None] == group)
    want = np.arange(500)
    for a, b in np.argwhere(close):
        want[want == want[a]] = want[b]
    assert ((label[:, None] == label) == (want[:, None] == want)).all()


def test_busy_keys_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(bit_groups, "TILE", 20)
    prints = {i: (i * 0x9E3779B9 & 0xFFFF) << 40 for i in range(300)}
    table = spark.createDataFrame(list(prints.items()), "id long, print long")
    links = bit_groups.near_links(table, 2).collect()
    group = {k: k for k in prints}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {k: low if v == high else v for k, v in group.items()}
    assert group == plain_groups(prints, 2)
