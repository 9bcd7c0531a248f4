"""Detect PII by bootstrapping (after Brin 1998, and Pantel and Pennacchiotti 2006), using only DataFrame functions.

Addresses, numbers and keys that can be identified by format serve as seeds. The words around each identifier-like
token form its context patterns. A pattern is accepted if most of the distinct tokens it matches are classified as PII,
and a token inherits the confidence of its best accepted pattern. Iterating both steps finds formats no rule covers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.joins import prepare_lookup
from spokeflow.llm.columns import digest, bind_once, text_or_empty
from spokeflow.llm.spans import find_matches, max_preceding_end, replace_spans
from spokeflow.sources.scratch import checkpointed


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class _Recognizer(NamedTuple):
    kind: str
    marker: str
    pattern: str
    accepts: Callable[[Column], Column]


# Lookbehinds and possessive quantifiers avoid quadratic backtracking on long runs without changing the matches.
SEED_RECOGNIZERS = (
    _Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    _Recognizer(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    _Recognizer("card", "", r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    _Recognizer(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
_ACCESS_KEY = r"A[KS]IA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{35}"
_GROUPED_PHONE = r"(?:\+\d{1,3} )?\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)"
_SECRET_NAME = r"(?<!\p{L})(?i:password|passwd|secret|token|(?:api|access).?key|ssn|passport|iban)\W{0,3}[:=]"
SECRET_ASSIGNMENT_PATTERN = rf"{_SECRET_NAME}\W{{0,3}}$"
# An assigned secret extends to the next whitespace or quote, excluding surrounding punctuation.
# The first lookbehind is only an optimization.
_SECRET_VALUE = (
    rf"(?<=[:=]\W{{0,3}})(?<={_SECRET_NAME}\W{{0,3}})"
    r"""(?![:=<>(\[{,;])[^\s"'`]*[^\s"'`.,;:>)\]}]"""
)
# An assigned secret is a candidate regardless of its format. Any other token of six or more characters containing a
# digit or an @ is a potential identifier, except for dates and decimals.
CANDIDATE_RECOGNIZER = _Recognizer(
    "identifier",
    "",
    rf"(?<!\w)(?!{_GROUPED_PHONE}){_SECRET_VALUE}|"
    rf"(?<![\p{{L}}\w.@/+-])(?:{_GROUPED_PHONE}|(?=[A-Za-z_./+-]*+[0-9@]|{_ACCESS_KEY})[\w.@/+-]{{5,}}[A-Za-z0-9])",
    lambda value: ~value.rlike(
        r"^(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|[12]\d{3}-[12]\d{3}|[+-]?\d+\.\d+)$"
    ),
)
RECOGNIZERS = (*SEED_RECOGNIZERS, CANDIDATE_RECOGNIZER)
SEED_KINDS = tuple(recognizer.kind for recognizer in SEED_RECOGNIZERS)
SLOT = "_"
NUMBERS_PER_SPAN = 8


class BootstrapModel(NamedTuple):
    """The learned `patterns` (pattern, support, confidence) and `instances` (instance hash, confidence)."""

    patterns: DataFrame
    instances: DataFrame


def _find_valid_matches(recognizers: tuple[_Recognizer, ...]) -> Column:
    """Return valid matches in `text`, sorted by start and recognizer order, or null if the text fails the prefilter."""

    def apply_recognizer(text: Column, rank: int, recognizer: _Recognizer) -> Column:
        def build_mention(match: Column, previous_match: Column) -> Column:
            fields = (
                match[name].alias(name) for name in ("end", "value", "before", "after")
            )
            kind = F.lit(recognizer.kind).alias("kind")
            # The secret assignment may begin in the previous match, as in `s3_secret: ...`.
            prefix = F.concat_ws("", previous_match["value"], match["before"])
            is_assigned_secret = (
                prefix.rlike(SECRET_ASSIGNMENT_PATTERN)
                if recognizer is CANDIDATE_RECOGNIZER
                else F.lit(False)
            ).alias("declared")
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                kind,
                *fields,
                is_assigned_secret,
            )

        def validate_matches(matches: Column) -> Column:
            mentions = F.transform(
                matches,
                lambda match, index: build_mention(match, F.get(matches, index - 1)),
            )
            return F.filter(
                mentions,
                lambda mention: mention["declared"]
                | recognizer.accepts(mention["value"]),
            )

        return bind_once(
            find_matches(
                F.when(text.contains(recognizer.marker), text).otherwise(""),
                recognizer.pattern,
            ),
            validate_matches,
        )

    def apply_all_recognizers(text: Column) -> Column:
        return F.sort_array(
            F.concat(
                *(
                    apply_recognizer(text, rank, recognizer)
                    for rank, recognizer in enumerate(recognizers)
                )
            )
        )

    prefilter = (
        f"[0-9@]|{_ACCESS_KEY}|[:=](?<={_SECRET_NAME})"
        if CANDIDATE_RECOGNIZER in recognizers
        else "[0-9@]"
    )
    return F.when(
        F.col("text").rlike(prefilter),
        bind_once(text_or_empty(), apply_all_recognizers),
    )


def _is_seed_candidate(candidate: Column, is_assigned_secret: Column) -> Column:
    """Check whether a candidate is also a seed: an assigned secret, as in `password: ...`, or a known PII format.

    Card and phone numbers appear as candidates when an adjacent trailing number makes their seed recognizer fail.
    """
    has_known_format = candidate.rlike(
        f"^(?:{_ACCESS_KEY}|{_GROUPED_PHONE})$"
    ) | _is_ipv4_address(candidate)
    return (
        is_assigned_secret
        | has_known_format
        | (candidate.rlike("^[0-9-]+$") & _is_card_number(candidate))
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build context patterns from one or two words on either side and one word on both sides, keeping punctuation."""

    def normalize(context: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(F.lower(context), r"\s+", " "), "[0-9]+", "0"
        )

    def extract_context(context: Column, pattern: str) -> Column:
        return F.regexp_substr(normalize(context), F.lit(pattern))

    slot = F.lit(SLOT)
    left, left_bigram = (
        extract_context(before, rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}*+){{{n}}}$")
        for n in (1, 2)
    )
    right, right_bigram = (
        extract_context(after, rf"^(?:\P{{L}}*+\p{{L}}++){{{n}}}") for n in (1, 2)
    )
    templates = (
        (left, slot),
        (slot, right),
        (left, slot, right),
        (left_bigram, slot),
        (slot, right_bigram),
    )
    return F.array_compact(F.array([F.concat(*template) for template in templates]))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that overlaps no seed. Values are stored only as the hash `instance`.

    An assigned secret is dropped only if a seed fully covers it, so that no part of the secret is left unredacted.
    """

    def drop_overlapping_candidates(matches: Column, max_ends: Column) -> Column:
        def should_keep(mention: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(matches, index + 1)["start"], mention["end"])
            is_disjoint = (max_ends[index] <= mention["start"]) & (
                next_start >= mention["end"]
            )
            is_uncovered_secret = mention["declared"] & (
                max_ends[index] < mention["end"]
            )
            return (
                (mention["kind"] != CANDIDATE_RECOGNIZER.kind)
                | is_disjoint
                | is_uncovered_secret
            )

        return F.filter(matches, should_keep)

    def resolve_overlaps(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                max_preceding_end(matches),
                lambda max_ends: drop_overlapping_candidates(matches, max_ends),
            ),
        )

    doc_mentions = docs.select(
        digest(F.col("text")).alias("digest"),
        bind_once(_find_valid_matches(RECOGNIZERS), resolve_overlaps).alias("mentions"),
    )
    is_candidate = F.col("kind") == CANDIDATE_RECOGNIZER.kind
    # Use an outer explode; otherwise Spark infers a filter that scans every text a second time.
    return (
        doc_mentions.select("digest", F.inline_outer("mentions"))
        .filter(F.col("start").isNotNull())
        .select(
            *("digest", "start", "end", "kind"),
            F.xxhash64("value").alias("instance"),
            (
                ~is_candidate | _is_seed_candidate(F.col("value"), F.col("declared"))
            ).alias("is_seed"),
            _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )


def bootstrap(
    mentions: DataFrame,
    known: DataFrame | None = None,
    min_support: int = 5,
    min_confidence: float = 0.6,
) -> BootstrapModel:
    """Alternate between scoring patterns and instances until no new instances are added.

    `known` can supply additional seeds in a `value` column. A pattern's support is the number of distinct accepted
    instances it matches, so duplicate texts have no effect. Its confidence is the sum of their confidences divided by
    n + 1, where n counts all of its distinct instances. Confidence decays with each hop from the seeds, so
    `min_confidence` limits semantic drift.
    """
    edges = checkpointed(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.filter("is_seed").select("instance")
    if known is not None:
        seeds = seeds.union(known.select(F.xxhash64(F.col("value").cast("string"))))
    instances = checkpointed(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    n_instances = instances.count()
    while True:
        pattern_confidence = F.round(F.sum("confidence") / (F.count("*") + 1), 9)
        patterns = (
            edges.join(instances, "instance", "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                pattern_confidence.alias("confidence"),
            )
            .filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )
        matched_instances = edges.join(patterns.hint("rebalance"), "pattern").select(
            "instance", "confidence"
        )
        instances = (
            instances.union(matched_instances)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        instances = checkpointed(instances)
        n_previous = n_instances
        if (n_instances := instances.count()) == n_previous:
            return BootstrapModel(patterns, instances)


def find_personal_data(
    docs: DataFrame, fit_model: Callable[[DataFrame], BootstrapModel] = bootstrap
) -> DataFrame:
    """Add or replace PII `spans` (`kind`, `start`, `end` in code points), sorted by start and then `RECOGNIZERS` order.

    All seeds are included, even if they overlap. An accepted candidate is labeled `identifier` at every occurrence,
    but a token that qualifies only through a secret assignment, such as a plain word, is labeled only where assigned.
    Null or empty text has no spans, and long texts are not truncated. Document ids are not used, so rows with null ids
    and duplicate rows get the spans for their text. `fit_model` is `bootstrap`, optionally with different settings.
    Texts are shuffled only if the identifier lookup is too large to broadcast.
    """
    mentions = checkpointed(find_mentions(docs))
    candidates = mentions.filter(F.col("kind") == CANDIDATE_RECOGNIZER.kind)
    learned_spans = checkpointed(
        candidates.join(fit_model(mentions).instances, "instance", "left_semi")
        .groupBy("digest")
        .agg(
            F.collect_set(
                F.struct(
                    "start", F.lit(len(SEED_RECOGNIZERS)).alias("rank"), "kind", "end"
                )
            ).alias("found")
        )
        .select(F.struct("digest", "found").alias("spans"))
    )
    n_spans = learned_spans.agg(F.sum(F.size("spans.found"))).first()[0] or 0
    join_condition = digest(F.col("text")) == F.col("spans.digest")
    joined = docs.drop("spans").join(
        prepare_lookup(learned_spans, n_spans * NUMBERS_PER_SPAN),
        join_condition,
        "left",
    )

    def select_fields(*names: str) -> Callable[[Column], Column]:
        return lambda span: F.struct(*(span[name].alias(name) for name in names))

    seed_spans = F.transform(
        _find_valid_matches(SEED_RECOGNIZERS),
        select_fields("start", "rank", "kind", "end"),
    )
    all_spans = F.sort_array(
        F.flatten(F.array_compact(F.array(seed_spans, F.col("spans.found"))))
    )
    return joined.withColumn(
        "spans", F.transform(all_spans, select_fields("kind", "start", "end"))
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace `spans` in `text` with placeholders such as [EMAIL]. Null text and text without spans are unchanged."""
    redacted = F.when(
        F.size("spans") > 0, replace_spans(text_or_empty(), F.col("spans"))
    ).otherwise(F.col("text"))
    return docs.withColumn("text", redacted)
