"""Allow and block rules for URLs, matched by a sorted sweep.

A host is keyed by its labels in reverse (``www.example.com`` is ``com.example.www.``), so a rule's
host and all its subdomains form one interval of keys. Each task sorts its URLs by key and merges
them with the sorted rules, keeping a stack of the rules whose interval holds the current URL.
Intervals nest, so a rule leaves the stack for good once the sweep has passed it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.sources.topics import read_table

# Rules that one sweep holds in memory; longer lists take several sweeps.
RULES_PER_SWEEP = 200_000


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


WEB_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def host_key(host: str) -> str:
    """Labels in reverse, each closed by a dot, so that a subdomain's key extends its parent's."""
    return ".".join(reversed(host.split("."))) + "."


def sweep(urls: Iterator[tuple[str, str]], rules: Sequence[Rule]) -> Iterator[Rule | None]:
    """The longest rule that fits each (key, path); both sides go up by key."""
    opened = [(key, list(own)) for key, own in groupby(sorted(rules, key=lambda r: host_key(r.host)), lambda r: host_key(r.host))]
    stack: list[tuple[str, dict[str, Rule], list[int]]] = []
    following = 0
    for key, path in urls:
        while following < len(opened) and opened[following][0] <= key:
            start, own = opened[following]
            while stack and not start.startswith(stack[-1][0]):
                stack.pop()
            stack.append((start, {r.path: r for r in own}, sorted({len(r.path) for r in own}, reverse=True)))
            following += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        fitting = []
        for _, by_path, lengths in stack:
            fitting += [by_path[path[:n]] for n in lengths if path[:n] in by_path][:1]
        yield max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    A URL that no rule fits, a null one included, has a null rule and the verdict ``default``. If
    rules repeat a host and path, the last one holds. Every row is judged, repeated rows each.
    Tasks sort their own URLs, so nothing is shuffled and a host with many pages needs no one task.
    """
    host, path = url_parts(F.col("url"))
    labels = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", labels)
    rows = rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    def judge(batches: Iterator[pa.RecordBatch], own: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
        kept = []

        def urls() -> Iterator[tuple[str, str]]:
            for batch in batches:
                kept.append(batch)
                yield from zip(batch.column("key").to_pylist(), batch.column("path").to_pylist())

        found = sweep(urls(), own)
        for rule in found:
            batch = kept.pop()
            chosen = [rule, *(next(found) for _ in range(batch.num_rows - 1))]
            names, verdicts = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
            for i, rule in enumerate(chosen):
                if rule and len(rule.host + rule.path) > len(names[i] or ""):
                    names[i], verdicts[i] = rule.host + rule.path, rule.verdict
            columns = [batch.column(c) for c in ("page_id", "host", "path", "key")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], batch.schema.names)

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, host string, path string, key string, rule string, verdict string"
    ordered = rows.sortWithinPartitions("key")
    for start in range(0, len(rules), RULES_PER_SWEEP):
        own = rules[start : start + RULES_PER_SWEEP]
        ordered = ordered.mapInArrow(lambda batches, own=own: judge(batches, own), schema)
    return ordered.drop("key")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL under the web rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), WEB_RULES)
