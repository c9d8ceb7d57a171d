"""Allow or block URLs by host and path, using longest-match lookup in a broadcast trie of rules."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from ratewright.llm.frames import broadcast_object, unique_column_name

ALLOW, BLOCK = "allow", "block"
# Limits the broadcast size to about 400,000 rules of typical length.
MAX_RULE_CHARACTERS = 8_000_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True, slots=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"A rule needs a verdict, a host, and a path that is empty or starts with /: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that ranks rules by total length, then host length, then block over allow."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """Trie node. Edges are host labels, then path segments, whose trailing slash prevents collisions with labels."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)
    longest_ending: int = 0

    def walk(self, edges: Iterable[str]) -> Iterator[_TrieNode]:
        node = self
        for edge in edges:
            if (node := node.children.get(edge)) is None:
                return
            yield node


class RuleTrie:
    """Trie over reversed host labels and complete path segments. Each node keys its rules by the remaining path."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._root = _TrieNode()
        total_characters = 0
        for rule in rules:
            total_characters += len(rule.name)
            if total_characters > MAX_RULE_CHARACTERS:
                raise ValueError(
                    f"The rules exceed {MAX_RULE_CHARACTERS} characters and are too large to broadcast"
                )
            *segments, last_segment = rule.path.split("/")
            node = self._root
            for edge in [
                *reversed(rule.host.translate(_ASCII_LOWER).split(".")),
                *(f"{name}/" for name in segments),
            ]:
                node = node.children.setdefault(edge, _TrieNode())
            node.rules[last_segment] = max(
                rule, node.rules.get(last_segment, rule), key=UrlRule.precedence
            )
            node.longest_ending = max(node.longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence matching rule, or None. Lookup time depends on the URL, not the rule count."""
        segments = path.split("/")
        matches = (
            node.rules.get(segment[:length])
            for host_node in self._root.walk(reversed(host.split(".")))
            for node, segment in zip(
                [host_node, *host_node.walk(f"{name}/" for name in segments[:-1])],
                segments,
            )
            for length in range(min(len(segment), node.longest_ending) + 1)
        )
        return max(filter(None, matches), key=UrlRule.precedence, default=None)


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to every row, without a shuffle.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased and
    any port preserved. The path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate rows are
    evaluated independently, and existing columns with the same names are overwritten.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    trie = broadcast_object(pages.sparkSession, RuleTrie(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        decisions = [
            (rule.name, rule.verdict) if rule else (None, default) for rule in matches
        ]
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url_text = coalesce(make_valid_utf8(col(url).cast("string")), lit(""))
    host = translate(
        regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 2)}
    )
    decision_col = unique_column_name(parsed_df, "decision")
    decisions_df = parsed_df.withColumn(
        decision_col,
        arrow_udf(match_rules, "rule string, verdict string")("host", "path"),
    )
    return decisions_df.withColumns(
        {name: col(decision_col)[name] for name in ("rule", "verdict")}
    ).drop(decision_col)
