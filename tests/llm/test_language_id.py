from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_records
from tests.llm import corpora
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm import chain_crf
from tierwise.llm.language_id import fit_language_model, identify_languages

LANGS = list(corpora.SYLLABLES) * 60


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [corpora.generate_text(seed, 80, lang) for seed, lang in enumerate(LANGS)]
    return spark.createDataFrame(corpora.documents(texts, langs=LANGS))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_snippets=600)


@pytest.mark.parametrize(("lane_steps", "stickiness"), [(48, 0), (2, 0), (1, 8)])
def test_forward_backward_matches_exhaustive_enumeration(
    monkeypatch, lane_steps, stickiness
):
    monkeypatch.setattr(chain_crf, "_LANE_STEPS", lane_steps)
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 8))
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    start_mask = np.isin(np.arange(8), [0, 5, 6])
    marginals = np.zeros((3, 8))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=8):
        pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(
            emissions[labels, range(8)].sum() + sum(transitions[p] for p in pairs)
        )
        marginals[labels, range(8)] += weight
        np.add.at(transition_counts, tuple(zip(*pairs)), weight)
    posterior = chain_crf.forward_backward(emissions, transitions, start_mask)
    assert posterior.marginals() == pytest.approx(
        marginals / marginals[:, 0].sum(), abs=1e-5
    )
    assert posterior.expected_moves() == pytest.approx(
        transition_counts / marginals[:, 0].sum(), abs=1e-5
    )


def test_identifies_unseen_short_texts_case_insensitively(model):
    texts = [
        corpora.generate_text(f"new {seed}", 10, lang)
        for seed, lang in enumerate(LANGS)
    ]
    for convert_case in (str.lower, str.upper):
        assert (
            model.label(pa.array(list(map(convert_case, texts))))[
                "lang_pred"
            ].to_pylist()
            == LANGS
        )


def test_detects_language_switch_offsets(model):
    parts = [
        corpora.generate_text("mixed", 30) + " stoven ",
        "méloqui ñalo ouña quimé ",
        "kariven",
    ]
    labels = model.label(
        pa.array(["".join(parts) + " " + corpora.generate_text("on", 30, "north")])
    )
    (spans,) = labels["lang_spans"].to_pylist()
    starts = [len("".join(parts[:count]).encode()) for count in range(3)]
    assert [span["lang"] for span in spans] == ["north", "south", "north"]
    assert [span["start"] for span in spans] == starts
    assert labels["score"][0] == pytest.approx(62 / 66, abs=0.02)
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_long_text_is_not_truncated(model):
    text = f"{corpora.generate_text(0, 20_000, 'north')} {corpora.generate_text(0, 60_000, 'south')}"
    labels = model.label(pa.array([text]))
    assert labels["lang_pred"].to_pylist() == ["south"]
    assert labels["score"][0] == pytest.approx(0.75, abs=0.01)


def test_model_is_independent_of_ids_and_partitioning(labelled, model):
    repartitioned_df = labelled.withColumn("doc_id", -labelled.doc_id).repartition(3)
    assert (
        fit_language_model(repartitioned_df, max_snippets=600).weights == model.weights
    ).all()


def test_assigns_language_to_edge_cases_unless_text_has_no_letters(tied, tied_frame):
    result = identify_languages(tied_frame, fit_language_model(tied_frame)).toArrow()
    assert len(result) == len(tied)
    assert_columns_preserved(result)
    for row in to_records(result):
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (corpora.SYLLABLES if has_letter else ["und"])
        assert 0.33 <= row["score"] <= 1 if has_letter else row["score"] == 0


def test_language_is_undetermined_without_usable_labels(frame_of):
    documents = frame_of(["some words", "— 12 €"], langs=[None, "north"])
    result = identify_languages(documents, fit_language_model(documents))
    assert_rows(
        result.select("lang_pred", "score", "lang_spans"), [("und", 0.0, [])] * 2
    )
