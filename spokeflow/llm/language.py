"""Word-based language identification with character n-gram backoff, based on HeLI (Jauhiainen et al. 2016).

A word seen in any language is scored by its negative log frequency in each language. An out-of-vocabulary word backs
off to the mean cost of its longest n-grams seen in any language. The language with the lowest total cost is predicted.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.joins import prepare_lookup
from spokeflow.llm.batches import (
    map_batches,
    apply_text_udf,
    concat_ranges,
    slice_texts,
)
from spokeflow.llm.columns import digest, text_or_empty
from spokeflow.llm.words import Words, count_words, extract_letter_words
from spokeflow.sources.scratch import checkpointed, materialize_lookup

UNDETERMINED = "und"
WHOLE_WORD = 0
LONGEST_COMMON_WORD = 48
UNKNOWN_FEATURE_RARITY = 10
# With this evidence margin over every other language, the score rounds to exactly 1.0.
FULL_CONFIDENCE_MARGIN = 50
PREDICTION_SCHEMA = "lang_pred string, score double"
VALUES_PER_PREDICTION = 4


@dataclass
class FeatureTable:
    """A sparse (CSR) table of sorted words or same-length n-grams. Feature i has entries `bounds[i]:bounds[i + 1]`.

    Each entry holds a language and a gain: the feature's cost reduction in that language relative to an unknown one.
    """

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> "FeatureTable":
        order = np.lexsort([languages, features])
        starts = np.flatnonzero(
            np.r_[True, features[order][1:] != features[order][:-1]]
        )[: len(order)]
        return cls(
            features[order[starts]],
            np.r_[starts, len(order)],
            languages[order],
            gains[order],
        )

    def add_gains(
        self, totals: np.ndarray, columns: np.ndarray, feature_indices: np.ndarray
    ) -> None:
        """Add the gains for `feature_indices` in place to the given `columns` of `totals` (one row per language)."""
        counts = self.bounds[feature_indices + 1] - self.bounds[feature_indices]
        entries = concat_ranges(self.bounds[feature_indices], counts)
        np.add.at(
            totals,
            (self.languages[entries], np.repeat(columns, counts)),
            self.gains[entries],
        )


@dataclass
class LanguageModel:
    """A fitted model holding the sorted languages, their common words, and all their n-grams keyed by length.

    All other words are stored in the `rare_words` DataFrame (word, language, gain), with gains up to `max_rare_gain`.
    """

    languages: list[str]
    words: FeatureTable
    ngrams: dict[int, FeatureTable]
    rare_words: DataFrame | None = None
    max_rare_gain: float = 0.0

    @cached_property
    def _word_index(self) -> pd.Index:
        return pd.Index(self.words.features)

    def word_gains(
        self, words: np.ndarray, rare_table: FeatureTable | None = None
    ) -> np.ndarray:
        """Return the gain of each word (columns) in each language (rows), looking up rare words in `rare_table`."""
        gains = np.zeros((len(self.languages), len(words)))
        indices = self._word_index.get_indexer(words)
        self.words.add_gains(gains, np.flatnonzero(indices >= 0), indices[indices >= 0])
        unmatched = np.flatnonzero(indices < 0)
        if rare_table is not None:
            indices = pd.Index(rare_table.features).get_indexer(words[unmatched])
            rare_table.add_gains(gains, unmatched[indices >= 0], indices[indices >= 0])
            unmatched = unmatched[indices < 0]
        for length, table in sorted(self.ngrams.items(), reverse=True):
            padded = [f" {word} " for word in words[unmatched]]
            sizes = np.fromiter(map(len, padded), np.int64, len(padded))
            counts = np.maximum(sizes - length + 1, 0)
            if not counts.any():
                continue
            windows = sliding_window_view(
                np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), length
            )
            ngrams = (
                windows[concat_ranges(np.cumsum(sizes) - sizes, counts)]
                .view(f"<U{length}")
                .ravel()
            )
            indices = np.minimum(
                np.searchsorted(table.features, ngrams), len(table.features) - 1
            )
            is_known = table.features[indices] == ngrams
            word_indices = np.repeat(np.arange(len(unmatched)), counts)[is_known]
            table.add_gains(gains, unmatched[word_indices], indices[is_known])
            n_known = np.bincount(word_indices, minlength=len(unmatched))
            gains[:, unmatched] /= np.maximum(n_known, 1)
            unmatched = unmatched[n_known == 0]
        return gains

    def _evidence(self, words: Words, gains: np.ndarray) -> np.ndarray:
        # Words in a text are not independent, so evidence is scaled to grow with the square root of the word count.
        totals = np.array([words.total(row) for row in gains]).reshape(
            len(gains), words.n_texts
        )
        return totals / np.sqrt(np.maximum(np.diff(words.bounds), 1))

    def _verdicts(self, words: Words, evidence: np.ndarray) -> list:
        n_words = np.diff(words.bounds)
        best_index = np.full(words.n_texts, len(self.languages))
        score = np.zeros(words.n_texts)
        if self.languages:
            best_index = np.where(n_words > 0, evidence.argmax(axis=0), best_index)
            score = np.where(
                n_words > 0,
                1 / np.exp(evidence - evidence.max(axis=0)).sum(axis=0),
                score,
            )
        return [pa.array([*self.languages, UNDETERMINED]).take(best_index), score]

    def predict(
        self, texts: pa.Array, rare_table: FeatureTable | None = None
    ) -> pa.Array:
        """Return the predicted language and confidence for each text, looking up rare words in `rare_table`."""
        words = extract_letter_words(texts)
        evidence = self._evidence(
            words,
            self.word_gains(
                words.vocabulary.to_numpy(zero_copy_only=False), rare_table
            ),
        )
        return pa.StructArray.from_arrays(
            self._verdicts(words, evidence), ["lang_pred", "score"]
        )

    def screen(self, texts: pa.Array) -> pa.Array:
        """Predict from common words only, listing a text's other words in `wanted` if they could change its result."""
        words = extract_letter_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        is_common = self._word_index.get_indexer(vocabulary) >= 0
        gains = np.zeros((len(self.languages), len(vocabulary)))
        gains[:, is_common] = self.word_gains(vocabulary[is_common])
        evidence = self._evidence(words, gains)

        # Any other word gains between 0 and `max_gain` per language, whether scored as a rare word or by its n-grams.
        max_gain = max(
            [self.max_rare_gain, *(table.gains.max() for table in self.ngrams.values())]
        )
        upper_bounds = evidence + self._evidence(words, max_gain * ~is_common[None])
        is_uncertain = (
            upper_bounds > evidence.max(axis=0) - FULL_CONFIDENCE_MARGIN
        ).sum(axis=0) > 1
        needs_lookup = is_uncertain[words.rows] & ~is_common[words.codes]
        rows, codes, _ = replace(
            words, rows=words.rows[needs_lookup], codes=words.codes[needs_lookup]
        ).tally()
        lookups = pa.ListArray.from_arrays(
            np.searchsorted(rows, range(len(texts) + 1)), words.vocabulary.take(codes)
        )
        return pa.StructArray.from_arrays(
            [*self._verdicts(words, evidence), lookups],
            ["lang_pred", "score", "wanted"],
        )


def _ngrams(word: Column, max_length: int) -> Column:
    """Return the n-grams of the space-padded word, up to `max_length`. No n-gram starts inside a surrogate pair."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    ngrams = [
        F.regexp_extract_all(padded, F.lit(rf"(?=(\P{{Cs}}{{{n}}}))."), 1)
        for n in range(1, max_length + 1)
    ]
    return F.concat(*ngrams)


def fit_languages(
    docs: DataFrame,
    max_ngram: int = 4,
    min_frequency: float = 2e-6,
    max_entries: int = 1_000_000,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of texts with a non-null `lang`. Rows are not deduplicated.

    Every observed feature is retained. `min_frequency` and `max_entries` do not affect predictions: they select the
    common words, which are broadcast with the n-grams, while the rest are looked up with a join. An unknown feature
    is assigned one tenth of the lowest frequency observed for its kind.
    """
    word_counts = checkpointed(
        count_words(docs.where(F.col("lang").isNotNull()), "lang")
    )
    ngram_counts = (
        word_counts.select(
            "lang", "n", F.explode(_ngrams(F.col("word"), max_ngram)).alias("feature")
        )
        .where(F.col("feature") != " ")
        .groupBy("lang", F.length("feature").alias("kind"), "feature")
        .agg(F.sum("n").alias("n"))
    )
    counts = checkpointed(ngram_counts).union(
        word_counts.select("lang", F.lit(WHOLE_WORD), "word", "n")
    )
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    frequencies = counts.join(materialize_lookup(totals), ["lang", "kind"]).select(
        "lang", "kind", "feature", (F.col("n") / F.col("total")).alias("frequency")
    )
    min_frequencies = (
        frequencies.groupBy("lang", "kind")
        .agg(F.min("frequency").alias("frequency"))
        .collect()
    )
    languages = sorted({row.lang for row in min_frequencies})
    min_by_kind = {
        row.kind: row.frequency
        for row in sorted(min_frequencies, key=lambda row: -row.frequency)
    }
    frequency_floors = F.lit(
        [min_by_kind.get(kind, 1.0) for kind in range(max_ngram + 1)]
    )
    entries = frequencies.withColumns(
        {
            "language": F.array_position(
                F.lit(languages).cast("array<string>"), F.col("lang")
            )
            - 1,
            "gain": F.log(
                UNKNOWN_FEATURE_RARITY
                * F.col("frequency")
                / frequency_floors[F.col("kind")]
            ),
        }
    )

    word_entries = entries.where(F.col("kind") == WHOLE_WORD)
    common = materialize_lookup(
        word_entries.where(
            (F.col("frequency") >= min_frequency)
            & (F.length("feature") <= LONGEST_COMMON_WORD)
        )
        .orderBy(F.desc("frequency"), "feature")
        .limit(max_entries)
        .select("feature")
    )
    broadcast_entries = (
        word_entries.join(common, "feature", "left_semi")
        .unionByName(entries.where(F.col("kind") != WHOLE_WORD))
        .select("kind", "feature", "language", "gain")
        .toArrow()
    )
    rare = word_entries.join(common, "feature", "left_anti").select(
        F.col("feature").alias("word"), "language", "gain"
    )
    (max_rare_gain,) = rare.agg(F.max("gain")).first()

    def build_table(kind: int) -> FeatureTable:
        kind_entries = broadcast_entries.filter(pc.field("kind") == kind)
        features = (
            kind_entries["feature"]
            .to_numpy()
            .astype(object if kind == WHOLE_WORD else f"<U{kind}")
        )
        return FeatureTable.of(
            features,
            kind_entries["language"].to_numpy(),
            kind_entries["gain"].to_numpy(),
        )

    model = LanguageModel(
        languages,
        build_table(WHOLE_WORD),
        {n: build_table(n) for n in min_by_kind.keys() - {WHOLE_WORD}},
    )
    return (
        model
        if max_rare_gain is None
        else replace(model, rare_words=rare, max_rare_gain=max_rare_gain)
    )


def _build_rare_word_table(entries: pa.Array) -> FeatureTable:
    """Flatten and deduplicate lists of (word, language, gain) entries into a feature table."""
    names = ["word", "language", "gain"]
    distinct = (
        pa.table(entries.flatten().flatten(), names)
        .group_by(names, use_threads=False)
        .aggregate([])
    )
    return FeatureTable.of(*(distinct[name].to_numpy() for name in names))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), based only on each document's full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model is empty. Ties,
    such as for a script not seen in training, resolve to the first language in sorted order. Duplicate rows are
    preserved. Only texts whose result a rare word could change are shuffled for the rare-word join.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(replace(model, rare_words=None))
    if model.rare_words is None:
        result = apply_text_udf(
            docs, lambda texts: bc_model.value.predict(texts), PREDICTION_SCHEMA
        )
        return docs.withColumns(
            {"lang_pred": result["lang_pred"], "score": result["score"]}
        )

    def predict_with_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span] for batch in batches for span in slice_texts(batch["text"])
        ):
            preds = bc_model.value.predict(
                rows["text"], _build_rare_word_table(rows["entries"])
            )
            yield pa.record_batch(
                [*rows["digest"].flatten(), *preds.flatten()],
                ["high", "low", "lang_pred", "score"],
            )

    first_pass = apply_text_udf(
        docs,
        lambda texts: bc_model.value.screen(texts),
        f"{PREDICTION_SCHEMA}, wanted array<string>",
    )
    is_uncertain = F.size("wanted") > 0
    screened = checkpointed(
        docs.select(
            digest(text_or_empty()).alias("digest"),
            text_or_empty().alias("text"),
            first_pass.alias("first"),
        )
        .select("digest", "text", "first.*")
        .withColumn("text", F.when(is_uncertain, F.col("text")))
    )
    uncertain_docs = screened.where(is_uncertain).dropDuplicates(["digest"])
    rare_entries = (
        uncertain_docs.select("digest", F.explode("wanted").alias("word"))
        .join(model.rare_words.hint("rebalance"), "word")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("word", "language", "gain")).alias("entries"))
    )
    enriched_docs = uncertain_docs.select("digest", "text").join(
        rare_entries, "digest", "left"
    )
    predictions = checkpointed(
        map_batches(
            enriched_docs,
            predict_with_rare_words,
            f"high long, low long, {PREDICTION_SCHEMA}",
        )
        .union(
            screened.where(~is_uncertain)
            .select("digest.*", "lang_pred", "score")
            .distinct()
        )
        .select(
            F.struct(
                F.struct("high", "low").alias("digest"), "lang_pred", "score"
            ).alias("score")
        )
    )
    lookup = prepare_lookup(predictions, predictions.count() * VALUES_PER_PREDICTION)
    result = F.col("score")
    joined = docs.drop("score").join(
        lookup, digest(text_or_empty()) == result["digest"], "left"
    )
    return joined.withColumns(
        {"lang_pred": result["lang_pred"], "score": result["score"]}
    )
