import pytest

from tests.llm import corpora, plain
from tests.llm.comparing import assert_rows
from tierwise.llm import jaccard_join
from tierwise.llm.jaccard_join import SimilarityConfig, group_near_duplicates

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def test_edge_cases_match_reference(tied, tied_frame):
    assert_rows(
        group_near_duplicates(tied_frame).select(RESULT_COLUMNS),
        plain.find_components(tied),
    )


@pytest.mark.parametrize(("size", "percent", "alphabet"), [(1, 60, 26), (2, 50, 6)])
def test_matches_reference_with_long_posting_lists(
    frame_of, low_limits, size, percent, alphabet
):
    texts = corpora.generate_random_texts(
        size, 150, [f"w{n}" for n in range(alphabet)], 14, " "
    )
    expected = list(plain.find_components(list(enumerate(texts)), size, percent))
    assert 40 < len({component for *_, component in expected}) < 145
    result = group_near_duplicates(
        frame_of(texts), SimilarityConfig(size, percent / 100, fragments=3)
    )
    assert_rows(result.select(RESULT_COLUMNS), expected)


def test_groups_transitive_matches_at_exact_threshold_without_broadcasts(
    frame_of, no_broadcasts
):
    words = [f"w{i}" for i in range(200)]
    # Each text has seven shingles and adjacent texts share six; the last is shifted by two words.
    texts = [" ".join(words[start : start + 11]) for start in [*range(20), 21]]
    result = group_near_duplicates(frame_of(texts))
    assert_rows(result, [(n, 7, 20 * (n == 20), n in (0, 20)) for n in range(21)])


def test_comparison_count_is_linear_for_large_near_duplicate_group(
    frame_of, monkeypatch
):
    pair_counts = []
    original_overlaps = jaccard_join.Fragments.overlaps

    def spy_overlaps(fragments, pairs):
        pair_counts.append(pairs.count())
        return original_overlaps(fragments, pairs)

    monkeypatch.setattr(jaccard_join.Fragments, "overlaps", spy_overlaps)
    base = corpora.generate_text("crowd", 200)
    texts = [corpora.apply_random_edits(base, seed, 2) for seed in range(600)] + [
        base[:400]
    ] * 300
    component_sizes = (
        group_near_duplicates(frame_of(texts)).groupBy("component_id").count()
    )
    assert_rows(component_sizes, [(0, 600), (600, 300)])
    assert sum(pair_counts) < 5 * 600


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
