"""Weak supervision for text quality: heuristic labellers and a model of their accuracy.

There are no ground-truth labels. The labellers overlap, and expectation-maximisation infers their
accuracies from their agreement (Dawid and Skene, 1979). It needs only the document count for each
vote pattern, so one small aggregate covers the whole corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierwise.llm import arrays
from tierwise.llm.frames import Columns, with_computed_columns
from tierwise.llm.text_measures import count_marked_bytes, measure, find_repeats_per_row
from tierwise.llm.texts import ALPHABETIC, Texts

ABSTAIN, BAD, GOOD = 0, 1, 2
# Caps the number of distinct vote patterns at 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12

_EMPTY_RANGE = (1.0, 0.0)
_SHORT_WORD_BYTES = 4
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes by the range ``signal`` falls in, or else abstains."""

    signal: str
    bad: tuple[float, float] = _EMPTY_RANGE
    good: tuple[float, float] = _EMPTY_RANGE
    min_words: int = 5

    def vote(self, signals: Columns) -> np.ndarray:
        """Return a vote for each text, abstaining on texts shorter than ``min_words``."""
        values = signals[self.signal]
        eligible = signals["words"] >= self.min_words
        in_range = [
            (low <= values) & (values <= high) for low, high in (self.bad, self.good)
        ]
        return np.select([~eligible, *in_range], [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("symbols_per_word", bad=(0.1, np.inf)),
    Labeller("capital_share", bad=(0.4, 1.0)),
    Labeller("letter_share", bad=(0.0, 0.85)),
    Labeller("repeated_run_share", bad=(0.5, 1.0)),
    Labeller("top_word_share", bad=(0.3, 1.0), good=(0.0, 0.15), min_words=20),
    Labeller("distinct_word_share", bad=(0.0, 0.2), min_words=20),
    Labeller("short_word_share", bad=(0.0, 0.1), good=(0.25, 0.7), min_words=20),
    Labeller("prose_word_share", bad=(0.0, 0.6), good=(0.8, 1.0), min_words=0),
)


def compute_signals(column: pa.Array) -> Columns:
    """Compute the quality signals used by the labellers. All are 0 for a text without words.

    A prose word starts with a letter, ends in a lowercase letter optionally followed by a
    punctuation mark, and differs from the previous word. Short words, which are mostly function
    words, are counted only if they are also prose words.
    """
    texts, counts = Texts.of(column), measure(column)
    words = texts.words()
    hashes = words.hashes()
    row_indices = words.owners
    lengths = words.ends - words.starts
    is_letter = texts.matches(ALPHABETIC)
    is_upper = texts.matches("[A-Z]")
    last = words.ends - 1 - texts.matches("[.,;:?!]")[words.ends - 1]
    is_prose = (
        is_letter[words.starts]
        & is_letter[last]
        & (~is_upper[last] | (last == words.starts))
    )
    is_prose &= arrays.mark_run_starts(hashes, row_indices)
    is_repeat, frequencies = find_repeats_per_row(hashes, row_indices)
    max_frequency = np.zeros(len(column), np.int64)
    np.maximum.at(max_frequency, row_indices, frequencies)

    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(arrays.row_sums(lengths, words.offsets), 1)
    is_short = is_prose & (lengths <= _SHORT_WORD_BYTES)
    return {
        "words": words.counts,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "capital_share": count_marked_bytes(is_upper, texts) / n_bytes,
        "letter_share": count_marked_bytes(is_letter, texts) / n_bytes,
        "repeated_run_share": counts["n_repeat_words"] / n_words,
        "top_word_share": max_frequency / n_words,
        "distinct_word_share": arrays.row_sums(~is_repeat, words.offsets) / n_words,
        "short_word_share": arrays.row_sums(is_short, words.offsets) / n_words,
        "prose_word_share": arrays.row_sums(is_prose, words.offsets) / n_words,
    }


def apply_labellers(column: pa.Array, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, of shape ``(n_texts, n_labellers)``."""
    signals = compute_signals(column)
    return np.stack([labeller.vote(signals) for labeller in labellers], axis=1)


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model of the classes bad and good.

    Its parameters are indexed as ``prior[class]`` and ``confusion[labeller, vote, class]``.
    """

    prior: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run EM on distinct vote patterns, initialized with a soft majority vote.

        Pseudocounts that favour correct votes prevent label switching, and make the model follow
        the labellers when there are very few documents.
        """
        one_hot = votes[:, :, None] == np.arange(3)
        pseudocounts = np.array([[1.0, 1.0], [1.0, 0.1], [0.1, 1.0]])
        vote_counts = one_hot.sum(axis=1)[:, [BAD, GOOD]] + 0.01
        class_probs = vote_counts / vote_counts.sum(axis=1, keepdims=True)
        for _ in range(_MAX_ITERATIONS):
            weights = class_probs * counts[:, None]
            confusion = np.einsum("plv,pc->lvc", one_hot, weights) + pseudocounts
            prior = weights.sum(axis=0) + 1
            model = cls(
                prior / prior.sum(), confusion / confusion.sum(axis=1, keepdims=True)
            )
            p_good = model.posterior(votes)
            if np.allclose(p_good, class_probs[:, 1], rtol=0, atol=1e-9):
                break
            class_probs = np.stack([1 - p_good, p_good], axis=1)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.confusion * self.prior
        return (joint[:, BAD, 0] + joint[:, GOOD, 1]) / joint[:, [BAD, GOOD]].sum(
            axis=(1, 2)
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good."""
        log_likelihoods = np.log(self.confusion)[np.arange(votes.shape[1]), votes].sum(
            axis=1
        )
        log_bad, log_good = (log_likelihoods + np.log(self.prior)).T
        return np.exp(log_good - np.logaddexp(log_bad, log_good))


def fit_label_model(
    documents: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on all documents."""
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
    place_values = 3 ** np.arange(len(labellers))

    def encode_votes(column: pa.Array) -> Columns:
        return {"pattern": apply_labellers(column, labellers) @ place_values}

    encoded = with_computed_columns(
        documents.select("text"), encode_votes, "pattern long"
    )
    pattern_counts = encoded.groupBy("pattern").count().toArrow().sort_by("pattern")
    votes = pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3
    return LabelModel.fit(votes, pattern_counts["count"].to_numpy())
