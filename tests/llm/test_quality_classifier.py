import numpy as np
import pytest

from tests.comparing import to_records
from tests.llm import corpora, plain
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm.quality_classifier import classify_quality, fit_quality_model
from tierwise.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    y_true = rng.random(40_000) < 0.7
    voted_good = (rng.random((len(y_true), 5)) < accuracies) == y_true[:, None]
    votes = np.where(
        rng.random(voted_good.shape) < 0.3, ABSTAIN, np.where(voted_good, GOOD, BAD)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    majority = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > (
        majority == y_true
    ).mean() + 0.03


@pytest.mark.parametrize("spam_every", [5, 10**6])
def test_keeps_unseen_prose_and_rejects_learned_spam_patterns(frame_of, spam_every):
    def make_corpus(seeds):
        langs = list(corpora.SYLLABLES)
        prose = (
            corpora.generate_text(seed, 30 + seed % 200, langs[seed % 3])
            for seed in seeds
        )
        return [
            text if n % spam_every else corpora.generate_spam(n)
            for n, text in zip(seeds, prose)
        ]

    model = fit_quality_model(frame_of(make_corpus(range(1, 2500))), max_documents=1500)
    test_seeds = range(5001, 5300)
    result = classify_quality(frame_of(make_corpus(test_seeds), test_seeds), model)
    assert_rows(
        result.select("doc_id", "kept"),
        [(seed, seed % spam_every > 0) for seed in test_seeds],
    )


def test_edge_case_scores_depend_only_on_text(tied, tied_frame):
    result = classify_quality(tied_frame, fit_quality_model(tied_frame)).toArrow()
    assert len(result) == len(tied)
    assert_columns_preserved(result)
    scores = {row["text"]: row["score"] for row in to_records(result)}
    for row in to_records(result):
        assert row["score"] == pytest.approx(scores[row["text"]])
        assert (
            0 < row["score"] < 1
            if plain.words(row["text"])
            else not row["score"] + row["kept"]
        )
