"""Detect licenses using prioritized signature rules.

A single-pass keyword prefilter selects the rules to run on each text. A match is then suppressed if it overlaps a
higher-priority match or is contained in a match of equal priority.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import apply_text_udf
from spokeflow.llm.license_rules import BASE_CONFIDENCE, BASE_PHRASES, TIERS

NO_LABEL = "-"
_SHORTHANDS = str.maketrans({"V": "(version |ver |v ?)?", "G": r"(\S+ ){0,4}"})
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    value if value > 0x7F or chr(value).isalnum() else 0x20 for value in range(256)
).lower()

_DETECTIONS_TYPE = (
    "array<struct<start: long, end: long, label: string, confidence: double>>"
)
_DETECTIONS = pa.list_(
    pa.struct(
        {"start": "int64", "end": "int64", "label": "string", "confidence": "double"}
    )
)
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "base": _DETECTIONS, "detections": _DETECTIONS}
)


class Rule(NamedTuple):
    """A compiled signature rule. Lower tiers take priority; the rule index `place` breaks ties on tier and length."""

    tier: int
    place: int
    label: str
    confidence: float
    gates: tuple[frozenset[bytes], ...]
    pattern: re.Pattern


class RuleMatch(NamedTuple):
    """A rule match spanning word offsets `start` (inclusive) to `end` (exclusive)."""

    start: int
    end: int
    rule: Rule


def _compile_whole_word_pattern(pattern: str) -> re.Pattern:
    return re.compile(f" (?:{pattern})(?= )".encode())


@cache
def signature_rules() -> tuple[Rule, ...]:
    """Return all rules in priority order, compiled once per process."""
    rules = []
    for tier, (rule_table, confidence) in enumerate(TIERS):
        for label, keywords, pattern in (
            line.split(maxsplit=2) for line in rule_table.strip().splitlines()
        ):
            keyword_groups = tuple(
                frozenset(group.split(b"+")) for group in keywords.encode().split(b"|")
            )
            rules.append(
                Rule(
                    tier,
                    len(rules),
                    label,
                    confidence,
                    keyword_groups,
                    _compile_whole_word_pattern(pattern.translate(_SHORTHANDS)),
                )
            )
    return tuple(rules)


@cache
def _build_keyword_index() -> dict[bytes, list[tuple[frozenset[bytes], Rule]]]:
    index = defaultdict(list)
    for rule in signature_rules():
        for group in rule.gates:
            for keyword in group:
                index[keyword].append((group, rule))
    return dict(index)


def get_candidate_rules(words: Iterable[bytes]) -> list[Rule]:
    """Return the rules with at least one keyword group fully contained in `words`."""
    index = _build_keyword_index()
    keywords = index.keys() & words
    return list(
        {
            rule.place: rule
            for word in keywords
            for group, rule in index[word]
            if group <= keywords
        }.values()
    )


def _places(pattern: re.Pattern, padded_text: bytes) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) word offsets of each match. Every word must have a single space on both sides."""
    byte_offset = start = 0
    for match in pattern.finditer(padded_text):
        start = start + padded_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield start, start + match[0].count(b" ")


def suppress_overlaps(matches: Iterable[RuleMatch]) -> list[RuleMatch]:
    """Return unsuppressed matches sorted by start, tracking the best tier and maximum end offset for each word."""
    retained, tiers, max_ends = [], {}, {}
    for match in sorted(
        matches, key=lambda m: (m.rule.tier, m.start - m.end, m.rule.place, m.start)
    ):
        positions, tier = range(match.start, match.end), match.rule.tier
        if max_ends.get(match.start, 0) < match.end and all(
            tiers.get(pos, tier) == tier for pos in positions
        ):
            retained.append(match)
            for pos in positions:
                tiers[pos], max_ends[pos] = tier, max(match.end, max_ends.get(pos, 0))
    return sorted(retained, key=lambda m: m.start)


def scan_text(text: bytes) -> tuple[int, list[tuple], list[tuple]]:
    """Return the word count, base phrase matches and rule detections. Each match is (start, end, label, confidence)."""
    words = text.translate(_WORD_BYTES).split()
    padded_text = b" ".join([b"", *words, b""])
    base_matches = [
        (*span, label, BASE_CONFIDENCE)
        for phrase, label in BASE_PHRASES.items()
        if phrase.encode() in padded_text
        for span in _places(_compile_whole_word_pattern(phrase), padded_text)
    ]
    if b"licenc" in padded_text:
        padded_text = padded_text.replace(b"licenc", b"licens")
        words = padded_text.split()
    matches = suppress_overlaps(
        RuleMatch(*span, rule)
        for rule in get_candidate_rules(words)
        for span in _places(rule.pattern, padded_text)
    )
    detections = [
        (start, end, rule.label, rule.confidence)
        for start, end, rule in matches
        if rule.label != NO_LABEL
    ]
    return len(words), sorted(base_matches), detections


def _scan_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [scan_text(text) for text in texts.cast(pa.binary()).to_pylist()],
        _SCAN_ARROW_TYPE,
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add or replace `n_words`, `base`, `detections`, `labels` and `score`, without a shuffle.

    `base` lists every base phrase occurrence and `detections` lists the rule matches, both with zero-based word
    offsets. `labels` contains the sorted distinct labels from both, and `score` is their maximum confidence. Null or
    empty text has no words, no labels and a score of 0. Long texts are not truncated, and duplicate rows are preserved.
    """
    scan = apply_text_udf(
        docs,
        _scan_batch,
        f"n_words long, base {_DETECTIONS_TYPE}, detections {_DETECTIONS_TYPE}",
    )
    matches = F.concat(scan["base"], scan["detections"])
    summary = {
        "labels": F.sort_array(F.array_distinct(matches["label"])),
        "score": F.coalesce(F.array_max(matches["confidence"]), F.lit(0.0)),
    }
    return docs.withColumns(
        {name: scan[name] for name in _SCAN_ARROW_TYPE.names} | summary
    )
