"""Allow and block rules for web addresses, by a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.org`` is ``org.example.www.``),
so a rule's host and all its subdomains are one interval of keys. Addresses are sorted
by key and swept together with the sorted rules. A stack keeps the rules whose
intervals are open, which are nested, and each address is judged by those alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakehold.llm.text import ascii_lower, unused

#: Rules that a task holds at a time; longer lists take further sweeps.
RULES_AT_ONCE = 100_000


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def _sweep(rules: list[UrlRule], own: str):
    by_host: dict[str, dict[str, UrlRule]] = defaultdict(dict)
    for r in rules:
        by_host[_key(r.host)].setdefault(r.path, r)
    # Per host: its paths, and their lengths from long to short.
    sorted_hosts = [(k, by_host[k], sorted({len(p) for p in by_host[k]}, reverse=True)) for k in sorted(by_host)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, active = 0, []
        for batch in batches:
            names, verdicts = batch["rule"].to_pylist(), batch["verdict"].to_pylist()
            for i, (key, path) in enumerate(zip(batch[own].to_pylist(), batch["path"].to_pylist(), strict=True)):
                while following < len(sorted_hosts) and sorted_hosts[following][0] <= key:
                    while active and not sorted_hosts[following][0].startswith(active[-1][0]):
                        active.pop()
                    active.append(sorted_hosts[following])
                    following += 1
                while active and not key.startswith(active[-1][0]):
                    active.pop()
                best = names[i] or ""
                for _, paths, lengths in reversed(active):
                    rule = next((paths[path[:n]] for n in lengths if path[:n] in paths), None)
                    if rule and len(rule.host) + len(rule.path) > len(best):
                        best = names[i] = rule.host + rule.path
                        verdicts[i] = rule.verdict
            columns = [*(batch[c] for c in batch.schema.names if c not in ("rule", "verdict")), pa.array(names, pa.string()), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*(c for c in batch.schema.names if c not in ("rule", "verdict")), "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every address by the longest rule that fits.

    A rule fits its host and all subdomains if the address's path starts with the rule's. Adds
    ``host``, ``path``, ``rule`` (host and path of the longest rule that fits, else null) and
    ``verdict`` (the rule's, else ``otherwise``), replacing input columns of these names. Of equal
    rules the first counts, and of rules of equal length the one with the longer host. Null
    addresses and those without ``://`` have an empty host and path, and no rule.

    All columns of ``pages`` are sorted along, so leave out page bodies.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    own, spread = unused(pages, "host_key", "spread")
    df = pages.select(*kept, F.coalesce(host_of(F.col(url)), F.lit("")).alias("host"), path_of(F.col(url)).alias("path"))
    df = df.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise), own: F.when(F.col("host") == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))})
    # The second key lets the range partitions divide a frequent host.
    df = df.withColumn(spread, F.xxhash64(url)).repartitionByRange(own, spread).sortWithinPartitions(own).drop(spread)
    columns = [c for c in df.columns if c not in ("rule", "verdict")] + ["rule", "verdict"]
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in columns])
    ordered = sorted(rules, key=lambda r: _key(r.host))
    for start in range(0, len(ordered), RULES_AT_ONCE):
        df = df.mapInArrow(_sweep(ordered[start : start + RULES_AT_ONCE], own), schema)
    return df.select(*kept, "host", "path", "rule", "verdict")
