"""Select the toxicity model's cue terms (words and stems indicative of toxic text) and count their occurrences."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches, apply_text_udf, slice_texts
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.words import Words, extract_letter_words, word_hashes
from spokeflow.sources.scratch import checkpointed

# A stem such as "idiot*" matches every longer word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(3, 9)
CUE_ODDS_RATIO = 100
MIN_ODDS_RATIO = 10
# Longer patterns could overflow the regex engine's cache, so above this limit all texts are tokenized unfiltered.
PATTERN_LETTERS = 8_000
COUNTS_TYPE = "terms array<int>, counts array<int>, n_other long"


def _labelled_words(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    for chunk in (
        batch[span] for batch in batches for span in slice_texts(batch["text"])
    ):
        yield extract_letter_words(chunk["text"]), chunk["toxic"].to_numpy()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the clean and toxic texts that contain each word."""
    for words, labels in _labelled_words(batches):
        rows, codes, _ = words.tally()
        doc_counts = (
            np.bincount(2 * codes + labels[rows], minlength=2 * len(words.vocabulary))
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            [words.vocabulary, *doc_counts], ["word", "clean_texts", "toxic_texts"]
        )


def _count_contexts(texts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count distinct (previous word, next word) contexts per label for each word that matches one of `terms`."""

    def extract_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, labels in _labelled_words(batches):
            hashes = word_hashes(words.vocabulary)[words.codes]
            prev_hashes = np.roll(hashes, 1)
            next_hashes = np.roll(hashes, -1)
            prev_hashes[np.diff(words.rows, prepend=-1) != 0] = next_hashes[
                np.diff(words.rows, append=-1) != 0
            ] = 0
            is_match = (_first_match_indices(words.vocabulary, terms) < len(terms))[
                words.codes
            ]
            context_keys = (
                prev_hashes[is_match].astype(np.int64) << 32 | next_hashes[is_match]
            )
            columns = [
                words.vocabulary.take(words.codes[is_match]),
                labels[words.rows[is_match]] == 1,
                context_keys,
            ]
            yield pa.record_batch(columns, ["word", "toxic", "neighbours"])

    return (
        map_batches(
            texts, extract_contexts, "word string, toxic boolean, neighbours long"
        )
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if(~F.col("toxic")).alias("clean_contexts"),
            F.count_if("toxic").alias("toxic_contexts"),
        )
    )


def _aggregate_by_term(word_counts: DataFrame) -> DataFrame:
    """Expand each `word` into itself and its stems as `term`, then sum the other columns by term."""
    word = F.col("word")
    stems = [
        F.when(F.length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    return (
        word_counts.withColumn("term", F.explode(F.array(word, *stems)))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            *(F.sum(name).alias(name) for name in word_counts.columns if name != "word")
        )
    )


def _prune_redundant_stems(evidence: dict[str, float], margin: float) -> list[str]:
    """Prune terms in order, keeping a stem instead of the terms it matches only if it outscores each by `margin`.

    Without the margin, "trash" would also select "tra*", which matches harmless words like "train" and "tradition"
    that happen to be missing from the training data.
    """

    def get_stems(term: str) -> set[str]:
        return {
            term[:length] + STEM_MARK
            for length in STEM_LENGTHS
            if length < len(term.removesuffix(STEM_MARK))
        }

    redundant_stems = {
        stem
        for term, score in evidence.items()
        for stem in get_stems(term)
        if evidence.get(stem, 0) < score + margin
    }
    remaining_terms = evidence.keys() - redundant_stems
    return [
        term
        for term in evidence
        if term in remaining_terms and remaining_terms.isdisjoint(get_stems(term))
    ]


def select_cues(examples: DataFrame, min_evidence: float) -> list[str]:
    """Return the terms indicative of toxic `examples` (`toxic` is 1 rather than 0), by descending evidence.

    A term's evidence is the log-likelihood ratio of it occurring in toxic text at 100 times the baseline odds versus
    at the baseline odds. Occurrences are deduplicated by their neighbouring words, so duplicate toxic texts or shared
    passages cannot turn harmless words into cues.
    """
    texts = examples.select("toxic", text_or_empty().alias("text"))
    partial_counts = map_batches(
        texts,
        _count_document_frequencies,
        "word string, clean_texts long, toxic_texts long",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean_texts", "toxic_texts")]
    doc_counts = checkpointed(partial_counts.groupBy("word").agg(*sum_exprs))
    n_clean, n_toxic = doc_counts.agg(*sum_exprs).first()
    if not n_clean or not n_toxic:
        return []

    baseline_odds = n_toxic / n_clean
    clean_weight = math.log((1 + baseline_odds) / (1 + CUE_ODDS_RATIO * baseline_odds))
    toxic_weight = math.log(CUE_ODDS_RATIO) + clean_weight
    # Document frequency is an upper bound on a term's use count, so filter on it first to shuffle fewer contexts.
    candidates = checkpointed(
        _aggregate_by_term(doc_counts)
        .filter(F.col("toxic_texts") * toxic_weight >= min_evidence)
        .filter(
            F.col("toxic_texts")
            >= MIN_ODDS_RATIO * baseline_odds * F.col("clean_texts")
        )
        .select("term")
    )
    context_counts = _count_contexts(texts, [row.term for row in candidates.collect()])
    uses = (
        F.least(f"{label}_texts", f"{label}_contexts").alias(f"{label}_uses")
        for label in ("clean", "toxic")
    )
    evidence = F.col("toxic_uses") * toxic_weight + F.col("clean_uses") * clean_weight
    cues = (
        _aggregate_by_term(
            doc_counts.join(context_counts, "word").select("word", *uses)
        )
        .join(candidates, "term", "left_semi")
        .filter(evidence >= min_evidence)
        .select("term", evidence.alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
    )
    return _prune_redundant_stems(dict(cues.collect()), margin=min_evidence / 2)


def _first_match_indices(vocabulary: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index of the first matching term for each word, or `len(terms)` if none matches."""
    # Compute stems only for the few words that share a prefix with a term.
    prefix_length = min(
        (len(term) - 1 for term in terms if term.endswith(STEM_MARK)),
        default=STEM_LENGTHS[-1],
    )
    prefixes = pa.array([term[:prefix_length] for term in terms], pa.string())
    candidate_indices = np.flatnonzero(
        pc.is_in(pc.utf8_slice_codeunits(vocabulary, 0, prefix_length), prefixes)
    )
    words = vocabulary.take(candidate_indices)
    term_array = pa.array(terms, pa.string())
    indices = pc.index_in(words, term_array).fill_null(len(terms)).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    for length in {len(term) - 1 for term in terms if term.endswith(STEM_MARK)}:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words, 0, length), length + 1, STEM_MARK
        )
        stem_indices = pc.index_in(stems, term_array).fill_null(len(terms)).to_numpy()
        indices = np.where(lengths > length, np.minimum(indices, stem_indices), indices)
    match_indices = np.full(len(vocabulary), len(terms), np.int32)
    match_indices[candidate_indices] = indices
    return match_indices


def count_cues(texts: pa.Array | Words, cues: Sequence[str]) -> pa.StructArray:
    """Return the matched cue indices, their counts, and the number of unmatched words for each text.

    Each word counts towards the first cue it matches.
    """
    words = texts if isinstance(texts, Words) else extract_letter_words(texts)
    cue_indices = _first_match_indices(words.vocabulary, cues)[words.codes]
    is_cue = cue_indices < len(cues)
    pairs, counts = np.unique(
        words.rows[is_cue] << 32 | cue_indices[is_cue], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(words.n_texts + 1))
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (pairs & 0xFFFFFFFF, counts)
    ]
    n_other = np.bincount(words.rows[~is_cue], minlength=words.n_texts)
    return pa.StructArray.from_arrays([*lists, n_other], ["terms", "counts", "n_other"])


def _prefilter_texts(texts: pa.Array, cues: Sequence[str]) -> pa.Array:
    """Replace texts that cannot contain a cue with empty strings. A regex search is cheaper than tokenizing."""
    if sum(map(len, cues)) > PATTERN_LETTERS:
        return texts
    pattern = "|".join(
        cue[:-1] if cue.endswith(STEM_MARK) else f"{cue}(?:[^a-z]|$)"
        for cue in sorted(cues)
    )
    return pc.if_else(
        pc.match_substring_regex(pc.utf8_lower(texts), f"(?:^|[^a-z])(?:{pattern})"),
        texts,
        "",
    )


def cue_counts(docs: DataFrame, cues: Sequence[str]) -> Column:
    """Return a column that applies `count_cues` to `docs`. Texts without cues may report an `n_other` of 0."""
    return apply_text_udf(
        docs, lambda texts: count_cues(_prefilter_texts(texts, cues), cues), COUNTS_TYPE
    )
