import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora, plain
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm.decontamination import find_contamination
from tierwise.llm.winnowing import winnow
from tierwise.runtime import create_small_dataframe

RESULT_COLUMNS = ["doc_id", "hit_words", "item_ids", "n_words"]


def anchors_by_window(symbols, gram, window):
    anchors = winnow(
        np.array(symbols), np.array([0]), np.array([len(symbols)]), gram, window
    )
    for first_window, n_windows, position, fingerprint in zip(*vars(anchors).values()):
        for start in range(first_window, first_window + n_windows):
            yield tuple(symbols[start : start + window]), (
                position - start,
                fingerprint,
            )


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 4), st.integers(0, 5))
def test_each_window_has_one_content_defined_anchor(symbols, gram, max_offset):
    anchors = list(anchors_by_window(symbols, gram, gram + max_offset))
    assert [window for window, _ in anchors] == plain.sliding_windows(
        symbols, gram + max_offset
    )
    assert len(set(anchors)) == len(dict(anchors))
    assert all(0 <= offset <= max_offset for _, (offset, _) in anchors)


def test_long_sequence_has_sparse_and_consistent_anchors():
    symbols = np.random.default_rng(0).integers(0, 1000, 50_000).tolist() * 3
    anchors = list(anchors_by_window(symbols, 3, 12))
    assert len(anchors) == len(symbols) - 11
    assert len(set(anchors)) == len(dict(anchors))
    assert len({fingerprint for _, (_, fingerprint) in anchors}) < 50_000 / 5


def test_edge_cases_match_reference(spark, tied, tied_frame):
    benchmark = create_small_dataframe(
        spark, corpora.BENCHMARK_ITEMS, "item_id long, text string"
    )
    result = find_contamination(tied_frame, benchmark).toArrow()
    assert_rows(
        result.select(RESULT_COLUMNS),
        plain.compute_contamination(tied, corpora.BENCHMARK_ITEMS),
    )
    assert_columns_preserved(result)


@pytest.mark.parametrize("gram", [1, 3, 6])
def test_any_ngram_size_matches_reference_without_broadcasts(
    spark, frame_of, no_broadcasts, gram
):
    texts = corpora.generate_random_texts(1, 60, "abc", 60, " ")
    items = [
        (f"q{n}", text)
        for n, text in enumerate(corpora.generate_random_texts(2, 12, "abc", 30, ","))
    ]
    items = [item for item in items if len(item[1]) > 6]
    benchmark = create_small_dataframe(spark, items, "item_id string, text string")
    result = find_contamination(frame_of(texts), benchmark, window=6, gram=gram)
    assert_rows(
        result.select(RESULT_COLUMNS),
        plain.compute_contamination(list(enumerate(texts)), items, 6),
    )


def test_empty_benchmark_flags_no_documents(spark, tied, tied_frame):
    result = find_contamination(
        tied_frame, create_small_dataframe(spark, [], "item_id long, text string")
    )
    assert result.filter("not contaminated").count() == len(tied)
