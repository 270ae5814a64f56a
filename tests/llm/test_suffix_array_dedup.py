from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tests.llm import corpora, plain
from tests.llm.comparing import assert_rows
from tierwise.llm import suffix_array_dedup
from tierwise.llm.suffix_array import compute_lcp_array, merge_runs, sort_suffixes
from tierwise.llm.suffix_array_dedup import remove_repeated_bytes

BYTE_STRINGS = st.lists(
    st.sampled_from([0, 0, 0, 1, 255]), min_size=1, max_size=40
).map(bytes)


@given(BYTE_STRINGS, st.integers(1, 5), st.sampled_from([1, 3, 8, 20, 50, 300]))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, depth):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


def test_sorts_shard_too_large_for_packed_keys():
    data = np.random.default_rng(0).integers(1, 30, 2_200_000, np.uint8)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = np.ndarray(len(data), "S8", padded, strides=(1,))[sort_suffixes(data, 8)]
    assert (prefixes[1:] >= prefixes[:-1]).all()


@given(
    st.lists(
        st.lists(BYTE_STRINGS.map(lambda b: (b * 3)[:3]), min_size=1).map(sorted),
        min_size=1,
    )
)
def test_merged_runs_are_sorted(runs):
    strings = [string for run in runs for string in run]
    rows = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 3)
    order = merge_runs(rows, np.repeat(np.arange(len(runs)), list(map(len, runs))))
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)


def test_edge_cases_match_brute_force(tied, tied_frame):
    assert_rows(remove_repeated_bytes(tied_frame), plain.deduplicate_bytes(tied))


@pytest.mark.parametrize(("length", "anchor"), [(14, 3), (13, 13)])
def test_deduplicates_substrings_across_shards(frame_of, low_limits, length, anchor):
    texts = (
        corpora.generate_random_texts(length, 100, "ab", 120)
        + ["the same hot text, " * 3] * 50
    )
    documents = list(zip(range(len(texts), 0, -1), texts))
    result = remove_repeated_bytes(
        frame_of(texts, range(len(texts), 0, -1)), length, anchor
    )
    assert_rows(result, plain.deduplicate_bytes(documents, length))


def test_passage_bytes_per_shuffle_stay_below_corpus_size(
    frame_of, low_limits, monkeypatch
):
    shuffle_bytes = []
    original_map_partitions = suffix_array_dedup.map_partitions

    def record_shuffle_bytes(passages_df, *args):
        shuffle_bytes.append(
            passages_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        )
        return original_map_partitions(passages_df, *args)

    monkeypatch.setattr(suffix_array_dedup, "map_partitions", record_shuffle_bytes)
    monkeypatch.setattr(suffix_array_dedup, "WAVE_BYTES", 0, raising=False)
    originals = [corpora.generate_text(f"wave {i}", 200) for i in range(6)]
    texts = originals * 2 + [
        corpora.apply_random_edits(originals[0], seed, 3)[:200] for seed in range(4)
    ]
    result = remove_repeated_bytes(frame_of(texts))
    assert_rows(result, plain.deduplicate_bytes(list(enumerate(texts))))
    assert max(shuffle_bytes) < len("".join(texts)) < sum(shuffle_bytes) / 3
