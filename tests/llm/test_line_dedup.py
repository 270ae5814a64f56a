import pytest

from tests.llm import corpora, plain
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm.line_dedup import (
    drop_repeated_lines,
    find_candidate_lines,
    build_duplicate_filter,
)

RESULT_COLUMNS = ["doc_id", "text", "dropped_lines", "n_lines"]


def test_edge_cases_match_reference(tied, tied_frame):
    result = drop_repeated_lines(tied_frame).toArrow()
    assert_rows(result.select(RESULT_COLUMNS), plain.deduplicate_lines(tied))
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (3, True), (3, False)]
)
def test_matches_reference_with_saturated_filter_and_salted_joins(
    frame_of, low_limits, no_broadcasts, min_documents, keep_first
):
    lines = ["hot"] * 60 + [f" Line {i}" for i in range(300)] + ["", " "]
    texts = corpora.generate_random_texts(1, 200, lines, 8, "\n")
    result = drop_repeated_lines(
        frame_of(texts), min_documents, keep_first, max_filter_bits=256
    )
    expected = plain.deduplicate_lines(
        list(enumerate(texts)), min_documents, keep_first
    )
    assert_rows(result.select(RESULT_COLUMNS), expected)


def test_candidates_include_all_duplicates_and_few_false_positives(frame_of):
    texts = [f"single {i}\npair {i % 1000}" for i in range(2000)]
    documents = frame_of(texts).repartition(5)
    duplicate_filter = build_duplicate_filter(documents)
    candidates = (
        find_candidate_lines(documents, duplicate_filter).toArrow()["line"].to_pylist()
    )
    assert sum(line.startswith(b"pair") for line in candidates) == 2000
    assert len(candidates) < 2020


def test_rejects_min_documents_of_one_without_keep_first(frame_of):
    with pytest.raises(ValueError, match="twice"):
        drop_repeated_lines(frame_of(["a"]), min_documents=1)
