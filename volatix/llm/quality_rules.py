"""Readable quality rules, learned from labelled documents by sequential covering.

Every document gets a few counts. Learning collects the counts of a bounded
sample of labelled documents and covers the bad ones by rules, each a
conjunction of thresholds such as ``symbols > 0.4 and mean_word <= 9``. The
ordered rules become one conditional column, so judging a corpus is a scan with
built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.session import table_path

WORD = r"[^\x20\x09-\x0D]+"
FEATURES = ("mean_word", "symbols", "dup_lines", "repeats", "capitals", "exclamations", "distinct_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts and the learned rules' features to ``docs`` (text).

    Words are runs of other characters than ASCII white space. ``word_chars``
    are their code points, ``n_symbols`` the characters of ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that the text has more
    than once. A null text counts as empty; all its counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    out = docs.withColumns({"_text": text, "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "_lines": lines})
    out = out.withColumn("n_words", F.size("_words").cast("long"))
    word = lambda i: F.get("_words", i)
    windows = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("at")),
    )
    out = out.withColumn("_windows", F.when(F.col("n_words") >= 3, F.sort_array(windows)))
    same = lambda x, i: (x["h"] == F.get("_windows", i + 1)["h"]) | (x["h"] == F.get("_windows", i - 1)["h"])
    starts = F.array_sort(F.transform(F.filter("_windows", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda state, at: F.struct((state["n"] + F.least(F.lit(3), at - state["last"])).alias("n"), at.alias("last")),
        lambda state: state["n"],
    )
    out = out.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "_capitals": F.regexp_count("_text", F.lit("[A-Z]")),
        "_exclamations": F.regexp_count("_text", F.lit("!")),
        "_distinct": F.size(F.array_distinct("_words")),
    })
    share = lambda name, of="n_words": F.col(name) / F.greatest(F.col(of), F.lit(1))
    features = {
        "mean_word": share("word_chars"), "symbols": share("n_symbols"), "dup_lines": share("n_dup_lines"), "repeats": share("n_repeat_words"),
        "capitals": share("_capitals", "word_chars"), "exclamations": share("_exclamations"), "distinct_words": share("_distinct"),
    }
    own = ("_text", "_words", "_lines", "_windows", "_capitals", "_exclamations", "_distinct")
    return out.withColumn("_features", F.struct(*[c.alias(name) for name, c in features.items()])).drop(*own)


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, FEATURES.index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col("_features")[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def covers(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def grown(rows: np.ndarray, bad: np.ndarray, longest: int) -> list[Condition]:
    """Adds the condition with the highest information gain until only bad rows are covered.

    Each threshold then moves half way to the nearest value on the other side.
    """
    candidates = [
        Condition(name, above, float(value))
        for i, name in enumerate(FEATURES)
        for value in np.unique(np.quantile(rows[:, i], np.linspace(0.02, 0.98, 49)))
        for above in (True, False)
    ]
    held = np.array([c.holds(rows) for c in candidates])
    rule, inside = [], np.ones(len(rows), bool)
    while len(rule) < longest and (inside & ~bad).any():
        hits, errors = (held & inside & bad).sum(axis=1), (held & inside & ~bad).sum(axis=1)
        before = np.log2((inside & bad).sum() / inside.sum())
        gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / np.maximum(hits + errors, 1)) - before), -np.inf)
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        chosen, values = candidates[best], rows[:, FEATURES.index(candidates[best].feature)]
        within, outside = values[inside & held[best]], values[inside & ~held[best]]
        if len(outside):
            nearest = (within.min() + outside.max()) if chosen.above else (within.max() + outside.min())
            chosen = replace(chosen, threshold=float(nearest / 2))
        rule.append(chosen)
        inside = inside & held[best]
    return rule


def learn_rules(rows: np.ndarray, bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, longest: int = 4) -> list[list[Condition]]:
    """An ordered list of rules that cover the ``bad`` rows.

    Two of three rows grow a rule; on the others it loses its last conditions
    while that improves it, and it must reach ``precision`` there. Learning
    stops at the first rule that does not, or when too few bad rows are left.
    """
    rules: list[list[Condition]] = []
    prune = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while len(rules) < most_rules and (left & bad & ~prune).sum() >= 5:
        rule = grown(rows[left & ~prune], bad[left & ~prune], longest)
        test, truth = rows[left & prune], bad[left & prune]

        def worth(part: list[Condition]) -> tuple[float, int]:
            inside = covers(part, test)
            return ((inside & truth).sum() - (inside & ~truth).sum()) / max(1, inside.sum()), -len(part)

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        inside = covers(rule, test)
        if not rule or (inside & truth).sum() < max(1, precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~covers(rule, rows)
    return rules


def accepted(rules: list[list[Condition]]) -> Column:
    """The rules as one ordered conditional: false at the first that fits, else true."""
    verdict = F
    for rule in rules:
        fits = rule[0].column()
        for condition in rule[1:]:
            fits = fits & condition.column()
        verdict = verdict.when(fits, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def rules_from_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 6000) -> list[list[Condition]]:
    """Learns from the labelled documents (quality 0 is bad), at most
    ``most_rows`` of them, chosen by a hash of doc_id. Without labels, or
    without bad ones, there are no rules and every document is accepted."""
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 0).alias("_bad"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_bad").limit(most_rows)
    counted = with_counts(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    found = counted.select("doc_id", "_features.*", "_bad").orderBy(F.xxhash64("doc_id"), "doc_id", "_bad").collect()
    if not found:
        return []
    return learn_rules(np.array([row[1:-1] for row in found], float), np.array([row[-1] for row in found]))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the counts, ``base_failed`` and ``kept``.

    A document fails at the base with under 50 words, or when over half of
    its words lie in repeated three-word windows; the learned rules judge the
    others. Repeated rows and null ids are judged as they are.
    """
    rules = rules_from_labels(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = with_counts(docs).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & accepted(rules)).drop("_features")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return judge_documents(docs.select("doc_id", "text"), labels).drop("text")
