"""k-nearest-neighbour toxicity classification using exact cosine similarity between TF-IDF vectors.

Insults make up only a few percent of a text's words, so full-vocabulary neighbours would merely share its topic.
The vectors therefore have one TF-IDF dimension per cue term, plus one dimension for all other words combined. The
extra dimension distinguishes a long text with an isolated cue from a text with a high cue density.
These features carry no signal for texts without cues, which fall back to a search over the full vocabulary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.batches import map_batches, apply_text_udf, slice_texts
from spokeflow.llm.block_max import BlockMaxIndex, Vector
from spokeflow.llm.columns import text_or_empty
from spokeflow.llm.cue_terms import count_cues, cue_counts, select_cues
from spokeflow.llm.word_index import WordIndex, narrowed
from spokeflow.llm.words import Words, extract_letter_words, find_vocabulary_indices
from spokeflow.sources.scratch import checkpointed, materialize_lookup

DISTANCE_FLOOR = 1e-3
EVIDENCE_EXAMPLES = 3
PREDICTION_SCHEMA = "score double, cues array<string>, evidence array<struct<doc_id: long, similarity: double, toxic_share: double>>"
_EVIDENCE_ARROW_TYPE = pa.struct(
    {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic_share": pa.float64()}
)
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "cues": pa.list_(pa.string()),
        "evidence": pa.list_(_EVIDENCE_ARROW_TYPE),
    }
)
_NEAREST_ARROW_TYPE = pa.struct(
    {"places": pa.list_(pa.int32()), "similarities": pa.list_(pa.float64())}
)


def _digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(text).digest() for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _has_no_cues(cue_features: pa.StructArray) -> np.ndarray:
    return cue_features.field("terms").value_lengths().to_numpy() == 0


def tfidf_vector(
    idf: np.ndarray, terms: Sequence[int], counts: Sequence[int], n_other: int
) -> Vector:
    """Return a text's L2-normalised TF-IDF vector. Each non-cue word counts as a distinct term of weight 1."""
    weights = np.append(idf[list(terms)] * counts, np.sqrt(n_other + 1))
    return np.array([*terms, len(idf)]), weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class WordModel:
    """Full-vocabulary kNN model over all examples.

    Examples with the same bag of words are deduplicated into one entry, identified by their smallest id.
    `searched` caches the `digest` and `nearest` entries of each text already queried during calibration.
    """

    index: WordIndex
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0
    searched: pa.Table | None = None

    def _nearest(self, texts: pa.Array, words: Words) -> Iterator[Iterable[np.ndarray]]:
        cache_rows = find_vocabulary_indices(self.searched["digest"], _digests(texts))
        uncached_results = self.index.nearest(
            words.filter(cache_rows == len(self.searched)), self.neighbours
        )
        for row in cache_rows:
            if row == len(self.searched):
                yield next(uncached_results)
            else:
                yield (
                    field.values.to_numpy()
                    for field in self.searched["nearest"][row].values()
                )

    def verdicts(self, texts: pa.Array, words: Words) -> Iterator[tuple]:
        """Yield a prediction per text, averaging its calibrated vote with the labels of exact bag-of-words matches."""
        for indices, similarities in self._nearest(texts, words):
            toxic_shares = self.n_toxic[indices] / self.n_examples[indices]
            exact_matches = indices[similarities >= 1]
            probability = _sigmoid(
                self.slope * _weighted_vote(similarities, toxic_shares) + self.intercept
            )
            score = (self.n_toxic[exact_matches].sum() + probability) / (
                self.n_examples[exact_matches].sum() + 1
            )
            yield score, [], list(
                zip(
                    self.doc_ids[indices[:EVIDENCE_EXAMPLES]],
                    similarities,
                    toxic_shares,
                )
            )

    def votes_of_others(
        self, nearest: Iterable[Vector], labels: Sequence[int]
    ) -> Iterator[float]:
        """Yield each example's leave-one-out vote. Its own entry must come first in its `nearest` result."""
        for label, (indices, similarities) in zip(labels, nearest):
            is_self = np.arange(len(indices)) == 0
            n_examples = self.n_examples[indices] - is_self
            n_toxic = self.n_toxic[indices] - label * is_self
            remaining = np.flatnonzero(n_examples)[: self.neighbours]
            yield _weighted_vote(
                similarities[remaining], n_toxic[remaining] / n_examples[remaining]
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Cue-term kNN model. Examples with equal vectors share one index entry, identified by their smallest id."""

    cues: list[str]
    idf: np.ndarray
    index: BlockMaxIndex | None
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0
    by_words: WordModel | None = None

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the score, cues and nearest examples for each text."""
        if self.index is None:
            return pa.array([(0.0, [], [])] * len(texts), _PREDICTION_ARROW_TYPE)
        words = extract_letter_words(texts)
        cue_features = count_cues(words, self.cues)
        no_cues = _has_no_cues(cue_features)
        fallbacks = self.by_words.verdicts(texts.filter(no_cues), words.filter(no_cues))
        predictions = [
            self._verdict(**row) if row["terms"] else next(fallbacks)
            for row in cue_features.to_pylist()
        ]
        return pa.array(predictions, _PREDICTION_ARROW_TYPE)

    def _verdict(self, terms: list[int], counts: list[int], n_other: int) -> tuple:
        indices, similarities = self.index.nearest(
            tfidf_vector(self.idf, terms, counts, n_other), self.neighbours
        )
        toxic_shares = self.n_toxic[indices] / self.n_examples[indices]
        score = _sigmoid(
            self.slope * _weighted_vote(similarities, toxic_shares) + self.intercept
        )
        evidence = list(
            zip(self.doc_ids[indices[:EVIDENCE_EXAMPLES]], similarities, toxic_shares)
        )
        return score, [self.cues[term] for term in terms], evidence

    def votes_of_others(
        self, entry_idx: int, vector: Vector
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (leave-one-out vote, label, example count) for each label present in an entry."""
        indices, similarities = self.index.nearest(vector, self.neighbours + 1)
        n_examples = self.n_examples[indices] - (indices == entry_idx)
        remaining = np.flatnonzero(n_examples)[: self.neighbours]
        for label, count in enumerate(
            [
                self.n_examples[entry_idx] - self.n_toxic[entry_idx],
                self.n_toxic[entry_idx],
            ]
        ):
            if count:
                n_toxic = self.n_toxic[indices] - label * (indices == entry_idx)
                yield _weighted_vote(
                    similarities[remaining], n_toxic[remaining] / n_examples[remaining]
                ), label, count


def _weighted_vote(similarities: np.ndarray, toxic_shares: np.ndarray) -> float:
    """Return the mean of the neighbours' labels, weighted by inverse squared cosine distance."""
    weights = (1 + DISTANCE_FLOOR - similarities) ** -2
    return weights @ toxic_shares / weights.sum() if len(weights) else 0.0


def fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map votes to probabilities, using damped Newton steps."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    step = np.ones(2)

    def log_loss(trial_coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, inputs @ trial_coefs) - targets * (inputs @ trial_coefs)
        )

    while np.abs(step).max() > 1e-6:
        probabilities = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (counts * probabilities * (1 - probabilities)) @ inputs
        step = np.linalg.lstsq(
            hessian, inputs.T @ (counts * (targets - probabilities))
        )[0]
        while step.any() and log_loss(coefs + step) >= log_loss(coefs):
            step /= 2
        coefs += step
    # Uninformative votes can produce a negative slope by chance; falling back to the toxic base rate is safer.
    return (
        tuple(coefs) if coefs[0] > 0 else (0.0, np.log((n_toxic + 1) / (n_clean + 1)))
    )


def _calibrate_model(
    model: ToxicityModel, vectors: list[Vector], docs: DataFrame
) -> ToxicityModel:
    broadcast = docs.sparkSession.sparkContext.broadcast((model, vectors))

    def leave_one_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        knn, entry_vectors = broadcast.value
        for batch in filter(len, batches):
            votes = [
                vote
                for idx in batch["id"].to_pylist()
                for vote in knn.votes_of_others(idx, entry_vectors[idx])
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*votes)], ["vote", "label", "n"]
            )

    votes = map_batches(
        docs.sparkSession.range(len(vectors)),
        leave_one_out,
        "vote double, label long, n long",
    ).toArrow()
    slope, intercept = fit_sigmoid(*(column.to_numpy() for column in votes.columns))
    return replace(model, slope=slope, intercept=intercept)


def _pack_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice of examples, containing its vocabulary and its word counts as packed integers."""
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
    ):
        words = extract_letter_words(rows["text"])
        row_indices, codes, counts = words.tally()
        packed = {
            "doc_ids": rows["doc_id"].to_numpy().astype(np.int64).tobytes(),
            "labels": rows["toxic"].to_numpy().astype(np.uint8).tobytes(),
            "words": " ".join(words.vocabulary.to_pylist()),
            "bounds": np.searchsorted(row_indices, range(len(rows) + 1))
            .astype(np.int64)
            .tobytes(),
            "tally": np.array([codes, counts], np.int32).tobytes(),
        }
        yield pa.RecordBatch.from_pylist([packed])


def _pack_bag_of_words(
    terms: np.ndarray, counts: np.ndarray
) -> tuple[bytes, bytes, str]:
    """Serialise a text's word counts into a compact key that is identical for equal bags of words."""
    order = np.argsort(terms)
    counts = narrowed(counts)
    return terms[order].tobytes(), counts[order].tobytes(), counts.dtype.char


def _unpack_bag_of_words(terms: bytes, counts: bytes, count_dtype: str) -> Vector:
    return np.frombuffer(terms, np.int32), np.frombuffer(counts, count_dtype)


def _index_words(examples: DataFrame, neighbours: int) -> WordModel:
    schema = "doc_ids binary, labels binary, words string, bounds binary, tally binary"
    vocabulary, groups = pa.array([], pa.string()), {}
    for row in checkpointed(
        map_batches(examples, _pack_word_counts, schema)
    ).toLocalIterator():
        words = pa.array(row.words.split(" "), pa.string())
        terms = find_vocabulary_indices(vocabulary, words).astype(np.int32)
        unseen = np.flatnonzero(terms == len(vocabulary))
        terms[unseen] += np.arange(len(unseen))
        vocabulary = pa.concat_arrays([vocabulary, words.take(unseen)])
        codes, counts = np.frombuffer(row.tally, np.int32).reshape(2, -1)
        term_counts = np.array([terms[codes], counts])
        offsets = np.frombuffer(row.bounds, np.int64)
        for doc_id, label, (lo, hi) in zip(
            np.frombuffer(row.doc_ids, np.int64).tolist(), row.labels, pairwise(offsets)
        ):
            groups.setdefault(_pack_bag_of_words(*term_counts[:, lo:hi]), []).append(
                (doc_id, label)
            )
    pa.default_memory_pool().release_unused()
    entries = sorted(
        (min(group)[0], len(group), sum(label for _, label in group), bag)
        for bag, group in groups.items()
    )
    *columns, bags = zip(*entries)
    index = WordIndex(vocabulary, [_unpack_bag_of_words(*bag) for bag in bags])
    return WordModel(index, *map(np.array, columns), neighbours)


def _fit_word_model(
    examples: DataFrame, cues: Sequence[str], neighbours: int
) -> WordModel:
    """Index all examples and calibrate on those without cues, since this model only scores such texts."""
    examples = examples.select("doc_id", "toxic", text_or_empty().alias("text"))
    model = _index_words(examples, neighbours)
    broadcast = examples.sparkSession.sparkContext.broadcast(model)

    def leave_one_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_texts(batch["text"])
        ):
            words = extract_letter_words(rows["text"])
            no_cues = _has_no_cues(count_cues(words, cues))
            rows, hits = rows.filter(no_cues), list(
                broadcast.value.index.nearest(words.filter(no_cues), neighbours + 1)
            )
            votes = pa.array(
                list(broadcast.value.votes_of_others(hits, rows["toxic"].to_pylist())),
                pa.float64(),
            )
            nearest = pa.array(
                [
                    (indices[:neighbours], cosines[:neighbours])
                    for indices, cosines in hits
                ],
                _NEAREST_ARROW_TYPE,
            )
            columns = [votes, rows["toxic"], _digests(rows["text"]), nearest]
            yield pa.record_batch(columns, ["vote", "label", "digest", "nearest"])

    schema = "vote double, label int, digest binary, nearest struct<places: array<int>, similarities: array<double>>"
    calibration = map_batches(examples, leave_one_out, schema).toArrow()
    broadcast.destroy()
    votes, labels = calibration["vote"].to_numpy(), calibration["label"].to_numpy()
    # If every example has a cue, there are no votes to calibrate on, so fit on the label counts alone.
    counts = (
        np.ones(len(votes))
        if len(votes)
        else np.r_[model.n_examples - model.n_toxic, model.n_toxic]
    )
    if not len(votes):
        votes, labels = np.zeros(len(counts)), np.repeat([0, 1], len(model.doc_ids))
    slope, intercept = fit_sigmoid(votes, labels, counts)
    return replace(
        model,
        slope=slope,
        intercept=intercept,
        searched=calibration.select(["digest", "nearest"]),
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_evidence: float = 10.0,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on the labelled rows of `docs`. Cue document frequencies are computed over all of `docs`.

    `labels` has `doc_id` and `toxic` columns. Rows with a null are ignored, and an id is toxic if any of its rows is.
    The model holds at most `max_examples` examples, sampled by a hash of the id, and keeps all their cues and words.
    """
    sampled_labels = materialize_lookup(
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    cues = select_cues(examples, min_evidence)

    # Every document has the non-cue dimension, so its frequency is the total document count.
    dimensions = F.explode(F.array_append(cue_counts(docs, cues)["terms"], len(cues)))
    doc_freqs = np.zeros(len(cues) + 1)
    for term, n_docs in (
        docs.select(dimensions.alias("term")).groupBy("term").count().collect()
    ):
        doc_freqs[term] = n_docs
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))

    entries = (
        examples.select("doc_id", "toxic", cue_counts(examples, cues).alias("counted"))
        .select("doc_id", "toxic", "counted.*")
        .groupBy(
            "terms",
            "counts",
            F.when(F.size("terms") > 0, F.col("n_other")).otherwise(0).alias("n_other"),
        )
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_examples"),
            F.sum("toxic").alias("n_toxic"),
        )
        # Limit again, since duplicate ids could otherwise produce more than `max_examples` entries.
        .orderBy(F.xxhash64("doc_id"), "terms", "counts", "n_other")
        .limit(max_examples)
        .collect()
    )
    # Sort similar vectors together to keep the block-max bounds tight.
    entries.sort(key=lambda entry: (entry.terms, entry.counts, entry.n_other))
    vectors = [
        tfidf_vector(idf, entry.terms, entry.counts, entry.n_other) for entry in entries
    ]
    columns = (
        np.array([entry[name] for entry in entries])
        for name in ("doc_id", "n_examples", "n_toxic")
    )
    model = ToxicityModel(
        cues,
        idf,
        BlockMaxIndex(vectors, len(cues) + 1) if vectors else None,
        *columns,
        neighbours,
    )
    if not vectors:
        return model
    return replace(
        _calibrate_model(model, vectors, docs),
        by_words=_fit_word_model(examples, cues, neighbours),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1), `predicted` (1 if score >= 0.5), `cues` and `evidence` (nearest examples).

    Each score depends only on the row's full text, and no shuffle is needed. Null or empty texts have no neighbours
    and hence no vote; a model without examples scores 0. Ties are broken by index order. Duplicate rows are kept.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    result = apply_text_udf(
        docs, lambda texts: broadcast.value.judge(texts), PREDICTION_SCHEMA
    )
    predicted = (result["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "cues": result["cues"],
            "evidence": result["evidence"],
        }
    )
