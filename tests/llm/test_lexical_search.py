"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from volatix.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(key, Counter(plain_terms(text))) for key, text in docs]
    counts = [(key, c) for key, c in counts if c]
    number, length = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for key, own in counts:
            m = 75 + 25 * own.total() * number // length
            score = 0
            for t in plain_terms(text):
                if own[t]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
                    score += weight * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m))
            if score > 0:
                scores.append((-score, key))
        rows += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("shard", [7, 100, 1 << 14])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 1000 if shard == 100 else 1 << 20)
    rng = random.Random(shard)
    word = lambda: f"{rng.choice(['W', 'w', 'É'])}{int(rng.paretovariate(0.6)) % 400}"
    text = lambda n: rng.choice([" ", "-", "\n"]).join(word() for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[5][1]) for i in range(30)] + [(400, None), (401, ""), (402, "... !"), (403, text(60_000))]
    items = [(i, text(rng.randrange(1, 25))) for i in range(20)] + [(50, None), (51, "?"), (52, "nowhere"), (53, docs[5][1] + " w1 w1 w1")]
    table = spark.createDataFrame([(*d, 1, 2) for d in [*docs, (None, "w1")]], "doc_id long, text string, n long, score long")
    found = lexical_search.ranked_documents(table, spark.createDataFrame([*items, items[3], (None, "w1")], "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == plain_ranks(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
