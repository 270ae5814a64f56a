import numpy as np
import pytest

from tests.llm import corpora, plain
from tests.llm.comparing import assert_rows
from tierwise.llm.suffix_tree_dedup import (
    Subtree,
    group_by_prefix,
    remove_repeated_passages,
)
from tierwise.runtime import create_small_dataframe


def test_paths_share_nodes_up_to_common_prefix_length():
    paths = np.random.default_rng(0).integers(0, 2, (40, 7)).astype(np.int32) * 256
    tree = Subtree.of(paths)
    for depth in range(7):
        nodes = tree.nodes_at(depth)
        same_prefix = (paths[:, None, :depth] == paths[None, :, :depth]).all(axis=2)
        assert ((nodes[:, None] == nodes) == same_prefix).all()


def test_extends_skewed_prefix_until_group_fits_size_limit(spark):
    suffixes = [([1, 10], 100), ([1, 11], 101), ([2, 20], 102), ([2, 21], 103)]
    suffixes += [([2, 22], route) for route in (104, 105, 106)]
    df = create_small_dataframe(spark, suffixes, "prefixes array<int>, route int")
    groups_df = group_by_prefix(df, levels=2, group_size=2)
    assert_rows(groups_df, [(group,) for group in (1, 1, 20, 21, 104, 105, 106)])


def test_edge_cases_match_brute_force(tied, tied_frame):
    assert_rows(remove_repeated_passages(tied_frame), plain.deduplicate_words(tied))


@pytest.mark.parametrize(("window", "anchor"), [(13, 1), (14, 5)])
def test_finds_all_duplicates_when_groups_are_split(
    frame_of, low_limits, no_broadcasts, window, anchor
):
    texts = (
        corpora.generate_random_texts(window, 100, ["a ", "A\n"], 120)
        + ["the same hot text " * 6] * 50
    )
    documents = list(zip(range(len(texts), 0, -1), texts))
    df = frame_of(texts, range(len(texts), 0, -1))
    result = remove_repeated_passages(df, window, anchor, group_size=150)
    assert_rows(result, plain.deduplicate_words(documents, window))
