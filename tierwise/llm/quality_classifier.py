"""A weakly supervised quality classifier that needs no manual labels.

The label model's posteriors are the soft targets of a logistic regression on hashed words and word
shapes. It uses more features than the heuristics do, and can score texts on which they all abstain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from tierwise.llm import arrays
from tierwise.llm.frames import Columns, split_batches, with_computed_columns
from tierwise.llm.texts import Texts
from tierwise.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    fit_label_model,
)
from tierwise.operators.tasks import Groups, assign_groups
from tierwise.operators.totals import top_rows

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SHARD_DOCUMENTS = 1000
_STEPS = 60
_LEARNING_RATE = 4.0
_MOMENTUM = 0.9
_DECAY = 1e-4
# Word shape features replace each character with the symbol for its character class.
_CHAR_CLASSES = {"a": r"[a-z\x80-\xFF]", "A": "[A-Z]", "0": "[0-9]"}


@dataclass(frozen=True)
class Features:
    """L2-normalised sparse feature vectors; text ``i`` has ``counts[i]`` buckets and values."""

    counts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Features":
        """Hash word, shape and repetition features; values are square roots of frequencies."""
        texts = Texts.of(column)
        words = texts.lowered().words()
        hashes, doc_indices = words.hashes(), words.owners
        char_classes = texts.data.copy()
        for symbol, pattern in _CHAR_CLASSES.items():
            char_classes[texts.matches(pattern)] = ord(symbol)
        shapes = (
            char_classes[words.starts].astype(np.uint64) << 8
            | char_classes[words.ends - 1]
        )
        repeat_lags = np.zeros(len(hashes), np.uint64)
        for lag in (2, 1):
            repeat_lags[lag:][
                (hashes[lag:] == hashes[:-lag])
                & (doc_indices[lag:] == doc_indices[:-lag])
            ] = lag
        word_lengths = np.minimum(words.ends - words.starts, 12).astype(np.uint64)
        raw_features = np.array(
            [hashes, shapes << 8, repeat_lags, shapes << 32 | word_lengths]
        )
        buckets = (arrays.mix64(raw_features) >> (64 - _BUCKET_BITS)).view(np.int64)
        flat_indices, counts = np.unique(
            doc_indices << _BUCKET_BITS | buckets, return_counts=True
        )
        rows = flat_indices >> _BUCKET_BITS
        values = np.sqrt(counts / (len(raw_features) * words.counts[rows])).astype(
            np.float32
        )
        return cls(
            np.bincount(rows, minlength=len(column)), flat_indices % _BUCKETS, values
        )

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum, or 0 for a text with no words."""
        logits = arrays.row_sums(
            weights[self.buckets] * self.values, arrays.counts_to_offsets(self.counts)
        )
        return np.where(self.counts > 0, (1 + np.tanh(logits / 2)) / 2, 0)


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the logistic regression weights for the hashed features."""

    label_model: LabelModel
    weights: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_documents: int = 12_000,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on at most ``max_documents``.

    Full texts are sampled by hash and deduplicated. A model is fitted on each shard of the sample,
    and the weights are averaged. If there are no texts, all weights are 0.
    """
    label_model = fit_label_model(documents, labellers)
    num_docs = documents.count()
    num_shards = max(-(-min(num_docs, max_documents) // _SHARD_DOCUMENTS), 1)
    candidates = (
        documents.select("text", xxhash64("text").alias("lot"))
        .filter(
            isnotnull("text") & (pmod("lot", lit(num_docs // max_documents + 1)) == 0)
        )
        .distinct()
    )
    sharded = assign_groups(candidates, "shard", num_shards, xxhash64("lot"))
    sample = top_rows(sharded, ["lot"], max_documents // num_shards, ["shard"])

    def fit_shard(shard: pa.Table) -> pa.Table:
        columns = [
            batch["text"] for batch in split_batches(shard.sort_by("lot").to_batches())
        ]
        targets = [
            label_model.posterior(apply_labellers(column, labellers))
            for column in columns
        ]
        batch_features = (vars(Features.of(column)).values() for column in columns)
        weights = _descend(
            Features(*map(np.concatenate, zip(*batch_features))),
            np.concatenate(targets),
        )
        return pa.table({"shard": shard["shard"][:1], "weights": [weights.tobytes()]})

    shard_weights = Groups(["shard"], num_shards, col("shard")).apply(
        sample, fit_shard, "shard int, weights binary"
    )
    _, weights = arrays.from_binary_column(
        shard_weights.toArrow().sort_by("shard")["weights"], float
    )
    weights = weights.reshape(-1, _BUCKETS)
    return QualityModel(label_model, weights.sum(axis=0) / max(len(weights), 1))


def classify_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and a ``kept`` flag.

    ``kept`` is true when the score is at least ``threshold``. A null or blank text scores 0. Only
    the text is read, so ids may be null and duplicate rows get the same score. Empty input gives an
    empty result.
    """
    weights = model.weights

    def score_batch(column: pa.Array) -> Columns:
        probabilities = Features.of(column).chances(weights)
        return {"score": probabilities, "kept": probabilities >= threshold}

    return with_computed_columns(documents, score_batch, "score double, kept boolean")


def _descend(features: Features, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy against soft targets using gradient descent with momentum."""
    weights = np.zeros(_BUCKETS)
    velocity = np.zeros(_BUCKETS)
    for _ in range(_STEPS):
        errors = np.repeat(features.chances(weights) - targets, features.counts)
        gradient = np.bincount(
            features.buckets, errors * features.values, _BUCKETS
        ) / len(targets)
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (gradient + _DECAY * weights)
        weights += velocity
    return weights
