"""Rule-based quality filtering: text metrics are computed once, and later steps read only metrics and bitmasks.

`add_quality_metrics` adds each document's metrics and a bitmask with one bit per failed rule. A versioned `Policy`
decides from that mask whether to keep the document, and `compute_rule_ablations` reports how much data each rule
removes. Neither reads the text again.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import apply_text_udf
from spokeflow.llm.words import Words, split_on_whitespace

REPEAT_WINDOW = 5

METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a five-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose cased letters are all capitals",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_broken_chars": "control and replacement characters",
}

# Rule name -> failure condition. Append only: a rule's position determines its bit in persisted metrics tables.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 60 * n_words",
    "one_word_dominates": "top_word_count >= 10 AND 100 * top_word_count > 30 * n_words",
    "broken_encoding": "100 * n_broken_chars > 2 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "trailing_ellipses": "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "poor_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "very_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerance` of the `advisory` rules."""

    version: int
    fatal: int
    advisory: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether this policy accepts a document with the given bitmask of failed rules."""
        n_warnings = F.bit_count(failure_bits.bitwiseAND(self.advisory))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            n_warnings <= self.tolerance
        )


_BASE_RULES_MASK = build_rule_mask(["too_short", "repeated_passages"])
_JUNK_RULES_MASK = build_rule_mask(
    ["many_symbols", "few_letters", "shouting", "one_word_dominates", "broken_encoding"]
)

BASE_POLICY = Policy(version=1, fatal=_BASE_RULES_MASK)
STANDARD_POLICY = Policy(
    version=2,
    fatal=_BASE_RULES_MASK | _JUNK_RULES_MASK,
    advisory=build_rule_mask(RULES) & ~(_BASE_RULES_MASK | _JUNK_RULES_MASK),
    tolerance=1,
)
STRICT_POLICY = Policy(version=3, fatal=build_rule_mask(RULES))


def _count_repeated_words(words: Words) -> np.ndarray:
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.rows[:-last_offset] == words.rows[last_offset:])
    windows = np.empty((len(starts), REPEAT_WINDOW + 1), np.int32)
    windows[:, -1] = words.rows[starts]
    for offset in range(REPEAT_WINDOW):
        windows[:, offset] = words.codes[starts + offset]
    keys = pa.Array.from_buffers(
        pa.binary(4 * windows.shape[1]),
        len(starts),
        [None, pa.py_buffer(windows.ravel())],
    )
    ngram_ids = pc.dictionary_encode(keys).indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.rows[is_repeated], minlength=words.n_texts)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_on_whitespace(texts)
    lines = Words.from_lists(
        pc.split_pattern(texts, "\n"),
        lambda values: pc.match_substring_regex(values, r"[^ \t-\r]"),
    )
    trimmed_lines = pc.ascii_trim_whitespace(lines.vocabulary)
    n_lines = np.diff(lines.bounds)
    doc_indices, _, word_counts = words.tally()
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, doc_indices, word_counts)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": n_lines - np.bincount(lines.tally()[0], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_bullet_lines": lines.total(
            pc.match_substring_regex(trimmed_lines, "^[-*•‣▪◦]")
        ),
        "n_ellipsis_lines": lines.total(
            pc.or_(pc.ends_with(trimmed_lines, "..."), pc.ends_with(trimmed_lines, "…"))
        ),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_distinct_words": np.bincount(doc_indices, minlength=len(texts)),
        "top_word_count": top_counts,
        "n_broken_chars": words.total(
            pc.count_substring_regex(words.vocabulary, r"[\p{Cc}\x{FFFD}]")
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name].astype(np.int64) for name in METRICS], list(METRICS)
    )


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` columns and `failure_bits` in the scan stage, without a shuffle.

    A null or empty text gets 0 for every metric and fails only `too_short`. Long texts are not truncated. Duplicate
    rows are preserved, empty input gives empty output, and existing columns with the same names are overwritten.
    """
    metrics = apply_text_udf(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    failure_bits = F.expr(
        " + ".join(
            f"IF({condition}, {RULE_BITS[name]}L, 0L)"
            for name, condition in RULES.items()
        )
    )
    return docs.withColumns({name: metrics[name] for name in METRICS}).withColumn(
        "failure_bits", failure_bits
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the quality metrics, without the text, to a new Parquet table and return that table."""
    add_quality_metrics(docs).select("doc_id", *METRICS, "failure_bits").write.parquet(
        path
    )
    return docs.sparkSession.read.parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it. A metric exactly at a threshold passes."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the extra documents and words `policy` would keep without it.

    `always_with` is the bitmask of the rules failed by every document that fails this rule, or null if none fails it.
    The metrics are first aggregated to one row per distinct mask. Empty input returns no rows.
    """
    mask_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    failure_bits = F.col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(F.col("bit")) != 0
    is_regained = ~policy.keeps(failure_bits) & policy.keeps(
        failure_bits.bitwiseAND(F.bitwise_not("bit"))
    )
    return (
        mask_counts_df.select("*", F.inline(F.array(rules)))
        .groupBy("rule", "bit")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_regained, F.col("docs")).otherwise(0)).alias(
                "docs_regained"
            ),
            F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails_rule, failure_bits)).alias("always_with"),
        )
    )
