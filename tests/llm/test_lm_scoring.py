import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparing import assert_same_rows, index_by_key
from tests.llm import corpora, plain
from tierwise.llm.context_mixer import Contexts, Mixer
from tierwise.llm.lm_scoring import score_documents

CONTEXTS = Contexts()
TRAINING_TEXTS = [corpora.generate_text(seed, 200) for seed in range(200)]
HELD_OUT_TEXT = corpora.generate_text("unseen", 3000)
# Entropy in bits. Each word adds its length, 8/3 syllables drawn from 8, and the full stop.
ENTROPY = 3000 * (2.25 + 8 / 3 * 3 + 0.44)
BASELINE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture(scope="module")
def mixer():
    batches = [pa.array(TRAINING_TEXTS[start::20]) for start in range(20)]
    counts = CONTEXTS.count(batches)
    return Mixer.of(CONTEXTS, counts, Mixer.of(CONTEXTS, counts).learn(batches))


@pytest.mark.parametrize("history", [b" sto", b"zq#7", b"\xfe\xfe\xfe\xfe"])
def test_next_byte_probabilities_sum_to_one(mixer, history):
    events = np.arange(256, dtype=np.uint64) + (int.from_bytes(history) << 8)
    assert np.exp2(-mixer.event_bits(events)).sum() == pytest.approx(1, abs=1e-5)


def test_code_length_is_sum_of_byte_costs_regardless_of_adjacent_texts(mixer):
    texts = ["Kari é", None, "", "stoven\nkari", "kari é"]
    expected = []
    for text in texts:
        padded = b"\xfe" * 4 + plain.lower(text).encode() + b"\xff"
        events = [
            int.from_bytes(bytes(window)) for window in plain.sliding_windows(padded, 5)
        ]
        expected.append(
            sum(mixer.event_bits(np.array([event], np.uint64))[0] for event in events)
        )
    assert mixer.code_lengths(pa.array(texts)) == pytest.approx(expected, rel=1e-5)


def test_trained_code_length_approaches_source_entropy(mixer):
    trained_bits, reversed_bits = mixer.code_lengths(
        pa.array([HELD_OUT_TEXT, HELD_OUT_TEXT[::-1]])
    )
    (equal_weight_bits,) = Mixer.of(CONTEXTS, mixer.counts).code_lengths(
        pa.array([HELD_OUT_TEXT])
    )
    assert trained_bits < 1.03 * ENTROPY < equal_weight_bits
    assert trained_bits < 0.8 * 8 * len(zlib.compress(HELD_OUT_TEXT.encode(), 9))
    assert reversed_bits > 2 * trained_bits


def test_unigram_baseline_matches_reference_on_edge_cases(tied, tied_frame, low_limits):
    result = score_documents(tied_frame, col("doc_id") % 3 == 1, CONTEXTS).toArrow()
    training_texts = [
        text for doc_id, text in tied if doc_id is None or doc_id % 3 != 1
    ]
    expected = zip(*plain.unigram_scores([text for _, text in tied], training_texts))
    assert_same_rows(
        result.select(BASELINE_COLUMNS), pa.table(list(expected), BASELINE_COLUMNS)
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_held_out_texts_do_not_leak_into_training(frame_of):
    def compute_scores(held_out_text):
        documents = frame_of([HELD_OUT_TEXT, held_out_text, *TRAINING_TEXTS]).coalesce(
            1
        )
        return index_by_key(
            score_documents(documents, col("doc_id") < 2, CONTEXTS), "doc_id"
        )

    original = compute_scores(HELD_OUT_TEXT)
    modified = compute_scores("something else entirely")
    assert original.pop(1) != modified.pop(1)
    assert original == modified
    assert original[0]["bits_per_byte"] < 2


def test_untrained_model_scores_eight_bits_per_byte(frame_of):
    result = index_by_key(
        score_documents(frame_of(["a b", None]), lit(True), CONTEXTS), "doc_id"
    )
    assert [
        [result[doc_id][name] for name in BASELINE_COLUMNS] for doc_id in (0, 1)
    ] == [[3, 0, 0, 0], [1, 0, 0, 0]]
    assert [result[doc_id]["bits_per_byte"] for doc_id in (0, 1)] == pytest.approx(
        [8, 8]
    )


def test_unseen_contexts_do_not_collide_with_seen_contexts(frame_of):
    # Synthetic random letters, giving a few hundred thousand distinct contexts.
    letters = (
        np.random.default_rng(0).integers(97, 123, 300_000, np.uint8).tobytes().decode()
    )
    digits = "".join(map(str, range(1000, 1500)))
    documents = frame_of([digits, digits[0] + "".join(sorted(digits[1:])), letters])
    result = index_by_key(
        score_documents(documents, col("doc_id") < 2, Contexts((3, 4))), "doc_id"
    )
    assert result[0]["score"] == pytest.approx(result[1]["score"], rel=1e-9)


@pytest.mark.parametrize("orders", [(0, 1, 2, 3, 4), (0, 7)])
def test_bit_decision_counts_match_reference(orders):
    def iter_decisions(text, order):
        padded = b"\xfe" * order + plain.lower(text).encode() + b"\xff"
        for *context, byte in plain.sliding_windows(padded, order + 1):
            for bit_index in range(8):
                yield (*context, f"{byte:08b}"[:bit_index]), f"{byte:08b}"[bit_index]

    contexts = Contexts(orders)
    training_texts = [*TRAINING_TEXTS[:5], "\0\0é", ""]
    text = HELD_OUT_TEXT[:300] + "\0é"
    counts = contexts.count([pa.array(training_texts)])
    events = contexts.events(pa.array([text]))[0][: -orders[-1]]
    for order, ngrams in zip(orders, contexts.grams(events)):
        seen = Counter(
            decision
            for sample in training_texts
            for decision in iter_decisions(sample, order)
        )
        expected = [
            [seen[node, "0"], seen[node, "1"]]
            for node, _ in iter_decisions(text, order)
        ]
        assert counts.decisions(ngrams).reshape(-1, 2).tolist() == expected


@pytest.mark.parametrize("held_out", ["doc_id % 3 = 1", "true"])
def test_scores_match_with_and_without_broadcasts(
    request, tied_frame, low_limits, held_out
):
    expected = score_documents(tied_frame, expr(held_out)).toArrow()
    request.getfixturevalue("no_broadcasts")
    assert_same_rows(score_documents(tied_frame, expr(held_out)).toArrow(), expected)
