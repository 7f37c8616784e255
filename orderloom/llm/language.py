"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample with follow-the-regularised-leader (FTRL; McMahan et al., 2013), and probabilities are
calibrated by temperature scaling on a held-out part of that sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import normalize_text, ngram_hashes
from orderloom.llm.tasks import (
    SAMPLE_HASH_RANGE,
    Columns,
    map_partitions,
    map_slices,
    ensure_parallelism,
    slices,
    text_sample_hash,
    make_text_udf,
    sanitize_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Augment each sampled document with excerpts of these lengths so the model handles short texts.
EXCERPT_CHARS = (12, 24, 48, 120)
CALIBRATION_FOLDS = 5


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-gram features of a text and their counts.

    N-grams cover letters and word boundaries. Both arrays are empty if the text has no letters.
    """
    codes, _ = normalize_text(f" {text} ", keep_digits=False)
    if len(codes) < 3:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    hashes = np.concatenate(list(ngram_hashes(codes, MAX_NGRAM_LENGTH)))
    features = (hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)
    # Map each feature to one representative occurrence to count duplicates without sorting.
    representative_idx = np.empty(NUM_FEATURES, np.int32)
    representative_idx[features] = np.arange(len(features), dtype=np.int32)
    counts = np.bincount(representative_idx.take(features))
    unique_idx = np.flatnonzero(counts > 0)
    return features.take(unique_idx).astype(np.int32), counts.take(unique_idx).astype(
        np.int32
    )


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return values / max(np.linalg.norm(values), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier whose size depends only on the number of features and languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tf_idf(features, counts, self.idf) @ self.weights.take(features, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        features, counts = gram_counts(text)
        if not (len(features) and self.languages):
            return UNDETERMINED, 0.0
        probs = _softmax(self.logits(features, counts) / self.temperature)
        return self.languages[probs.argmax()], float(probs.max())


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with an elastic-net penalty: ``l1`` zeroes weights and ``l2`` shrinks them."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[tuple[np.ndarray, np.ndarray, int]], classes: int
    ) -> np.ndarray:
        """Fit a feature-by-class weight matrix on (features, values, label) examples."""
        linear_accum, squared_accum = np.zeros((2, NUM_FEATURES, classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for idx in rng.permutation(len(examples)):
                features, values, label = examples[idx]
                old_linear = linear_accum.take(features, axis=0)
                old_squared = squared_accum.take(features, axis=0)
                weights = self._leader(old_linear, old_squared)
                error = _softmax(values @ weights).astype(np.float32)
                error[label] -= 1
                gradient = np.outer(values, error)
                new_squared = old_squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.rate
                linear_accum[features] = old_linear + gradient - sigma * weights
                squared_accum[features] = new_squared
        return self._leader(linear_accum, squared_accum)

    def _leader(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Compute the weights that minimise the regularised FTRL objective so far."""
        quadratic_coef = (self.smoothing + np.sqrt(squared_accum)) / self.rate + self.l2
        return (
            np.clip(linear_accum, -self.l1, self.l1) - linear_accum
        ) / quadratic_coef


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Targets are smoothed as in Platt scaling, so the optimum is finite even if every prediction is
    correct.
    """
    num_examples, classes = logits.shape
    targets = np.full(logits.shape, 1 / (num_examples + classes))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (
        num_examples + classes
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))


def fit_language_classifier(
    labelled_docs: DataFrame, max_examples: int = 2_000, optimizer: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with a null ``lang``.

    ``max_examples`` caps the number of documents used to fit the weights. The cap is split evenly
    across languages, and texts are deduplicated. With no training examples, the model has no
    languages and always predicts ``und``.
    """
    labelled_docs = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    labelled_docs = ensure_parallelism(labelled_docs).select("lang", sanitize_text())
    idf = _compute_idf(labelled_docs)
    sample = _sample_training_examples(labelled_docs, max_examples).toArrow()
    sample = sample.sort_by([(key, "ascending") for key in ("draw", "lang", "excerpt")])
    languages = sorted(set(sample["lang"].to_pylist()))
    labels = np.array(
        [languages.index(lang) for lang in sample["lang"].to_pylist()], int
    )
    ngrams = [
        (features.values.to_numpy(), counts.values.to_numpy())
        for features, counts in zip(sample["features"], sample["counts"])
    ]

    is_holdout = sample["draw"].to_numpy() % CALIBRATION_FOLDS == 0
    is_holdout &= np.isin(labels, labels[~is_holdout])
    examples = [
        (ngrams[row][0], tf_idf(*ngrams[row], idf), labels[row])
        for row in np.flatnonzero(~is_holdout)
    ]
    model = LanguageClassifier(languages, idf, optimizer.fit(examples, len(languages)))
    if not is_holdout.any():
        return model
    logits = np.array(
        [model.logits(*ngrams[row]) for row in np.flatnonzero(is_holdout)]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def _compute_idf(labelled_docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature, using 0 for unseen features."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in slices(batches):
            doc_freqs[NUM_FEATURES] += len(batch)
            for text in batch["text"].to_pylist():
                doc_freqs[gram_counts(text)[0]] += 1
        seen_features = np.flatnonzero(doc_freqs)
        yield {"feature": seen_features, "documents": doc_freqs[seen_features]}

    partial_counts = map_partitions(
        labelled_docs.select("text"), count_doc_freqs, "feature int, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    idf = 1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    return np.where(doc_freqs[:NUM_FEATURES] > 0, idf, 0).astype(np.float32)


def _sample_training_examples(labelled_docs: DataFrame, max_examples: int) -> DataFrame:
    """Return n-gram counts for a deterministic, stratified sample of texts and their excerpts."""
    candidates = labelled_docs.withColumn("draw", text_sample_hash())
    text_count = F.approx_count_distinct("draw").alias("texts")
    lang_stats = candidates.groupBy("lang").agg(
        text_count, F.min("draw").alias("lowest")
    )
    lang_stats = lang_stats.limit(max_examples + 1).toArrow()
    if len(lang_stats) > max_examples:
        raise ValueError("There are more languages than max_examples")
    # Estimate each text's rank within its language, ordered by sample hash, without sorting.
    candidates = candidates.join(
        F.broadcast(labelled_docs.sparkSession.createDataFrame(lang_stats)), "lang"
    )
    candidates = candidates.selectExpr(
        "lang",
        "text",
        "draw",
        f"(draw - lowest) / {SAMPLE_HASH_RANGE} * texts AS place",
    )
    candidates = candidates.filter(
        F.col("place") < max_examples / max(1, len(lang_stats))
    )

    def extract_features(batch: pa.RecordBatch) -> Columns:
        column_names = ("lang", "draw", "place", "excerpt", "features", "counts")
        rows = []
        for doc in batch.to_pylist():
            text, sample_hash = doc["text"], doc["draw"]
            starts = {
                size: sample_hash % (len(text) - size)
                for size in EXCERPT_CHARS
                if size < len(text)
            }
            excerpts = [text[start : start + size] for size, start in starts.items()]
            for excerpt_idx, (features, counts) in enumerate(
                map(gram_counts, [text, *excerpts])
            ):
                if len(features):
                    rows.append(
                        (
                            doc["lang"],
                            sample_hash,
                            doc["place"],
                            excerpt_idx,
                            features,
                            counts,
                        )
                    )
        return {
            name: [row[idx] for row in rows] for idx, name in enumerate(column_names)
        }

    schema = (
        "lang string, draw bigint, place double, excerpt int, "
        "features array<int>, counts array<int>"
    )
    examples = map_slices(candidates.distinct(), extract_features, schema)
    return examples.orderBy("place", "lang", "excerpt").limit(
        max_examples * (1 + len(EXCERPT_CHARS))
    )


def _prediction_column(docs: DataFrame, classifier: LanguageClassifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict(texts: pa.Array) -> list[tuple[str, float]]:
        return [broadcast_model.value.predict(text) for text in texts.to_pylist()]

    return_type = "struct<lang_pred: string, score: double>"
    return make_text_udf(docs.sparkSession, predict, return_type)(sanitize_text())


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return each row's ``doc_id``, language ``lang_pred`` and calibrated probability ``score``.

    Rows are classified independently on their full text, regardless of ``doc_id``. Null texts and
    texts without letters get ``und`` with a score of 0. Ties go to the language that sorts first.
    """
    predictions = ensure_parallelism(docs).select(
        "doc_id", _prediction_column(docs, classifier).alias("best")
    )
    return predictions.select("doc_id", "best.*")


def filter_by_language(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the classifier's languages. Rows are returned unchanged.
    """
    prediction = _prediction_column(docs, classifier)
    allowed_languages = list(classifier.languages if languages is None else languages)
    return ensure_parallelism(docs).filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
