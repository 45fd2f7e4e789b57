"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule is a host and the start of a path, and fits the host's subdomains. All
rules lie in three flat files: 64-bit digests in ascending order, offsets, and the rules
as written. Executors fetch them once and map them into memory, so worker
processes share one copy. Every URL is reduced to the few rules that could fit it, whose
digests are found by binary search; the stored rule then confirms each hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import repeat
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.config import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")


def split_url(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host in lower case and path of a URL; both empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def write_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> str:
    """Write (verdict, "host/path") rules to the shared folder and send them to all executors.

    Returns the name that the new files share. Of rules given twice the last counts. The list passes through the driver: it is
    configuration, not data.
    """
    verdicts = {}
    for verdict, rule in rules:
        if verdict not in VERDICTS or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        host, slash, path = rule.partition("/")
        verdicts[host.lower() + slash + path] = verdict
    texts = [rule.encode() for rule in verdicts]
    digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), "<u8", len(texts))
    order = np.argsort(digests, kind="stable")
    stored = [bytes([VERDICTS.index(verdicts[texts[i].decode()])]) + texts[i] for i in order]
    lengths = sorted({len(t.decode().partition("/")[2]) + 1 for t in texts})
    files = {"digests": digests[order].tobytes(), "texts": b"".join(stored) + b"\n",
             "offsets": np.cumsum([0, *map(len, stored)], dtype="<i8").tobytes(),
             "path_lengths": np.array(lengths or [1], "<i8").tobytes()}
    folder, shared = checkpoint_root(spark), f"url-rules-{uuid4().hex}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name, data in files.items():
        path = hadoop(f"{folder}/{shared}.{name}")
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        try:
            out.write(data)
        finally:
            out.close()
        spark.sparkContext.addFile(path.toString())
    return shared


class RuleIndex:
    """The files of ``write_rules``, mapped into memory."""

    def __init__(self, shared: str):
        read = lambda name, kind: np.memmap(SparkFiles.get(f"{shared}.{name}"), kind, "r")
        self._offsets, self._texts = read("offsets", "<i8"), read("texts", np.uint8)
        self._digests = read("digests", "<u8") if len(self._offsets) > 1 else np.empty(0, "<u8")
        self._lengths = read("path_lengths", "<i8").tolist()
        self._longest = int(np.diff(self._offsets).max(initial=0))

    def _candidates(self, host: str, path: str) -> list[str]:
        """Every rule that would fit, the longest first; of equal lengths the longer host."""
        if len(host) > self._longest:  # only its end can be the host of a rule
            host = host[-self._longest - 1:].partition(".")[2]
            if not host:
                return []
        labels = host.split(".")
        hosts = [".".join(labels[i:]) for i in range(len(labels))]
        starts = [path[:n] for n in self._lengths if n <= len(path)]
        return sorted((h + s for h in hosts for s in starts), key=lambda c: (-len(c), -c.index("/")))

    def longest(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """(rule, verdict) of the longest rule that fits each URL, or nulls."""
        candidates = [self._candidates(*url) if url[1] else [] for url in zip(hosts, paths)]
        owner = np.repeat(np.arange(len(hosts)), [len(c) for c in candidates])
        texts = [c.encode() for found in candidates for c in found]
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), "<u8", len(texts))
        found: list = list(repeat((None, None), len(hosts)))
        at = np.searchsorted(self._digests, digests)
        last = np.searchsorted(self._digests, digests, side="right")
        for i in np.flatnonzero(at < last).tolist():
            if found[owner[i]][0] is None:
                for k in range(at[i], last[i]):  # more than one only if digests collide
                    stored = self._texts[self._offsets[k]:self._offsets[k + 1]].tobytes()
                    if stored[1:] == texts[i]:
                        found[owner[i]] = texts[i].decode(), VERDICTS[stored[0]]
        return found


@lru_cache(maxsize=2)
def worker_index(shared: str) -> RuleIndex:
    """The index of that name, opened once in a worker process."""
    return RuleIndex(shared)


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    The longest rule that fits decides; without one ``rule`` is null and the verdict
    ``default``. A URL that is null or has no "://" has neither host nor path and
    fits no rule.
    """
    name = write_rules(df.sparkSession, rules)
    host, path = split_url("url")
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = worker_index(name)
        for batch in batches:
            found = index.longest(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict or default for _, verdict in found], pa.string())],
                names=["key", "host", "path", "rule", "verdict"])

    return (df.select(F.col(key).alias("key"), F.col(url).alias("url"))
            .select("key", host.alias("host"), path.alias("path"))
            .mapInArrow(run, f"key {kind}, host string, path string, rule string, verdict string")
            .withColumnRenamed("key", key))
