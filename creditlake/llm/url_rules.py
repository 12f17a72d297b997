"""URL allow and block rules behind a memory-mapped array of sorted digests.

A rule is a host followed by a path prefix, such as ``example.net/en/``. It fits
its host and every subdomain when the url's path starts with the rule's path;
the longest fitting rule decides. The rules are stored as one sorted array of
64-bit xxhash keys plus the rule strings; each task maps the arrays into memory,
probes them with a vectorised binary search and compares the full strings, so a
digest collision never decides.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.session import ship_package

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Host of a url: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_rule_index(rules: Iterable[tuple[str, str]], folder: str) -> list[str]:
    """Write the sorted index of ``(rule, verdict)`` pairs; returns its files.

    A rule listed twice keeps its last verdict. Files: ``keys`` (sorted uint64
    digests), ``ends`` (end of each rule's bytes), ``strings`` (rules in key
    order), ``verdicts`` (1 = block), ``lengths`` (distinct path lengths). The
    rule list is held once on the machine that builds the index, about 100 bytes
    a rule.
    """
    verdicts = dict(rules)
    names = [name.encode() for name in verdicts]
    keys = np.fromiter((xxhash.xxh64_intdigest(name) for name in names), np.uint64, len(names))
    order = np.argsort(keys, kind="stable")
    blocked = np.fromiter((v == "block" for v in verdicts.values()), np.uint8, len(names))
    arrays = {
        "keys": keys[order],
        "ends": np.cumsum([len(names[i]) for i in order], dtype=np.int64),
        "strings": np.frombuffer(b"".join(names[i] for i in order), np.uint8),
        "verdicts": blocked[order],
        "lengths": np.unique([len(name) - name.find("/") if "/" in name else 0 for name in verdicts]).astype(np.int64),
    }
    tag, files = uuid.uuid4().hex, []
    for part, values in arrays.items():
        files.append(os.path.join(folder, f"url-rules-{tag}-{part}.npy"))
        np.save(files[-1], values)
    return files


class RuleIndex:
    """The arrays of ``build_rule_index`` mapped into this process."""

    def __init__(self, files: list[str]):
        arrays = {name.rsplit("-", 1)[1][:-4]: np.load(name, mmap_mode="r" if os.path.getsize(name) > 128 else None)
                  for name in files}
        self.keys, self.ends, self.strings = arrays["keys"], arrays["ends"], arrays["strings"]
        self.verdicts, self.lengths = arrays["verdicts"], arrays["lengths"]

    def find(self, names: list[str]) -> np.ndarray:
        """Position of each name among the rules, or -1."""
        found = np.full(len(names), -1, np.int64)
        if not len(self.keys) or not names:
            return found
        raw = [name.encode() for name in names]
        digests = np.fromiter((xxhash.xxh64_intdigest(name) for name in raw), np.uint64, len(raw))
        left = np.searchsorted(self.keys, digests, "left")
        right = np.searchsorted(self.keys, digests, "right")
        for i in np.flatnonzero(right > left):
            for at in range(left[i], right[i]):
                start = int(self.ends[at - 1]) if at else 0
                if self.strings[start:int(self.ends[at])].tobytes() == raw[i]:
                    found[i] = at
        return found


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule string that could fit a url, over parent domains and path prefixes."""
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    return [domain + path[:size] for domain in domains for size in lengths if size <= len(path)]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url",
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A url that is null or has no ``://`` has an empty host and path and gets the
    default verdict with a null rule, as does any url that no rule fits. Rows
    are neither dropped nor merged. Columns of ``pages`` that carry one of the
    four result names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    files = build_rule_index(rules, tempfile.mkdtemp(prefix="url-rules-"))
    for name in files:
        spark.sparkContext.addFile(name)
    names = [os.path.basename(name) for name in files]

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = RuleIndex([SparkFiles.get(name) for name in names])
        lengths = [int(x) for x in index.lengths]
        for hosts, paths in batches:
            wanted = [_candidates(host, path, lengths) for host, path in zip(hosts, paths, strict=True)]
            flat = [name for group in wanted for name in group]
            distinct = {name: i for i, name in enumerate(dict.fromkeys(flat))}
            at = index.find(list(distinct))
            rule, verdict = [], []
            for group in wanted:
                fits = [name for name in group if at[distinct[name]] >= 0]
                best = max(fits, key=len, default=None)
                rule.append(best)
                verdict.append(default if best is None else "block" if index.verdicts[at[distinct[best]]] else "allow")
            yield pd.DataFrame({"rule": rule, "verdict": verdict}, dtype=object)

    url = F.col(url_col)
    kept = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    return (parts.withColumn("_judged", judge("host", "path"))
            .select(*kept, "host", "path", "_judged.rule", "_judged.verdict"))


#: The rules of the pages job.
PAGE_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every page's url under ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
