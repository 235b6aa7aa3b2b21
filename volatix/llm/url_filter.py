"""Allow and block rules for web addresses, kept as a sorted array of digests.

The rules lie in one file: their 64-bit digests in ascending order, then the
verdicts and the full texts. Tasks map the file into memory, find digests by
binary search for a whole batch at once, and compare the stored text, so a
digest that two texts share decides nothing.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatix.session import table_path

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_rules(rules: Iterable[tuple[str, str, str]], file: str) -> None:
    """Writes (host, path, verdict) rules as a digest file; of equal rules the first counts."""
    entries: dict[str, tuple[int, str]] = {}
    for host, path, verdict in rules:
        entries.setdefault(host + path, (len(host), verdict))
    texts = [text.encode() for text in entries]
    digests = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
    order = np.argsort(digests, kind="stable")
    ends = np.cumsum([0] + [len(texts[i]) for i in order])
    blocks = np.array([entries[texts[i].decode()][1] == "block" for i in order], np.int64)
    with open(file, "wb") as out:
        for part in (np.array([len(texts)], np.int64), digests[order], blocks, ends.astype(np.int64)):
            out.write(part.tobytes())
        out.write(b"".join(texts[i] for i in order))


class RuleFile:
    """A digest file mapped into memory."""

    def __init__(self, file: str):
        data = np.memmap(file, np.uint8, "r")
        n = int(data[:8].view(np.int64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.blocks = data[8 + 8 * n : 8 + 16 * n].view(np.int64)
        self.ends = data[8 + 16 * n : 16 + 24 * n].view(np.int64)
        self.text = data[16 + 24 * n :]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The position of each text among the rules, or -1."""
        found = np.full(len(texts), -1)
        if not len(self.digests) or not texts:
            return found
        wanted = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted):
            for k in range(at[i], len(self.digests)):
                if self.digests[k] != wanted[i]:
                    break
                if self.text[self.ends[k] : self.ends[k + 1]].tobytes() == texts[i]:
                    found[i] = k
                    break
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Judges ``pages`` (page_id, url) by rules on a host and the start of a path.

    A rule fits its host and all subdomains. The longest fitting rule decides,
    the one with the longer host among equals; with none the verdict is
    ``otherwise``. A null url, or one without ``://``, has an empty host and
    path and fits no rule. Repeated rows and null ids are judged as they are.
    """
    spark, rules = pages.sparkSession, list(rules)
    folder = os.path.realpath(tempfile.mkdtemp(prefix="url-rules-"))
    name = f"{os.path.basename(folder)}.bin"
    write_rules(rules, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    lengths = sorted({len(path) for _, path, _ in rules})

    def judge(batches):
        listed = RuleFile(SparkFiles.get(name))
        for batch in batches:
            texts, rows, hosts = [], [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                starts = [path[:n] for n in lengths if n <= len(path)]
                while host and starts:
                    texts += [(host + start).encode() for start in starts]
                    rows += [row] * len(starts)
                    hosts += [len(host)] * len(starts)
                    host = host.partition(".")[2]
            best: dict[int, tuple[int, int, int]] = {}
            found = listed.find(texts)
            for i in np.flatnonzero(found >= 0):
                best[rows[i]] = max(best.get(rows[i], (0, 0, 0)), (len(texts[i]), hosts[i], int(i)))
            rule = [texts[best[r][2]].decode() if r in best else None for r in range(batch.num_rows)]
            said = [("allow", "block")[listed.blocks[found[best[r][2]]]] if r in best else otherwise for r in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(said, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        F.col("page_id").cast("long"),
        F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )
    return parsed.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the rule that fits it and the verdict."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), RULES)
