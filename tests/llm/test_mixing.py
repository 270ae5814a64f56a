from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_records
from tests.llm import plain
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm.mixing import (
    list_sources,
    mix_sources,
    schedule_slots,
    allocate_budget,
)

WEIGHTS = {"web": 1, "Web": 2, "é": 3, None: 1}
BLOCK_WORDS = 100


@pytest.fixture(scope="module")
def mixture(tied_frame):
    return mix_sources(tied_frame, WEIGHTS, block_words=BLOCK_WORDS)


def test_redistributes_excess_budget_from_small_sources():
    sizes = {"tiny": 10, "small": 120, "large": 870, "unweighted": 0}
    targets = allocate_budget(
        {"tiny": 3, "small": 1, "large": 1}, sizes, 1000, max_epochs=3
    )
    assert targets == {"tiny": 30, "small": 360, "large": 610, "unweighted": 0}


def test_sources_are_sorted_by_code_point_with_nulls_last(tied_frame):
    assert list_sources(tied_frame) == ["", "Web", "web", "é", None]


def test_schedule_interleaves_streams_proportionally(spark, many_partitions):
    counts = [5000, 0, 3001, 1990, 9]
    slots = schedule_slots(spark, counts).toArrow().sort_by("slot")
    assert slots["slot"].to_pylist() == list(range(10_000))
    for stream, count in enumerate(counts):
        stream_mask = slots["stream"].to_numpy() == stream
        assert slots["block"].filter(stream_mask).to_pylist() == list(range(count))
        assert np.abs(np.cumsum(stream_mask - count / 10_000)).max() < 5


def test_each_source_meets_target_with_balanced_epochs(tied, mixture):
    usage = mixture.usage.toArrow()
    assert_rows(
        usage.select(["doc_id", "size"]), [(i, len(plain.words(t))) for i, t in tied]
    )
    for source in ["", *WEIGHTS]:
        rows = [row for row in to_records(usage) if row["source"] == source]
        assert sum(row["size"] for row in rows) == rows[0]["source_size"]
        assert sum(row["taken"] for row in rows) == round(rows[0]["target"])
        epochs = [row["taken"] / row["size"] for row in rows if row["size"]]
        assert max(epochs) <= (3 if source in WEIGHTS else 0)
        assert max(epochs) - min(epochs) <= 1


def test_blocks_are_full_except_last_per_source(mixture):
    words_per_slot = Counter()
    for piece in to_records(mixture.pieces.orderBy("slot", "offset")):
        assert piece["offset"] == words_per_slot[piece["slot"]]
        words_per_slot[piece["slot"]] += piece["n_words"]
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    assert max(words_per_slot.values()) == BLOCK_WORDS
    assert sum(size < BLOCK_WORDS for size in words_per_slot.values()) <= len(WEIGHTS)


def test_arranged_texts_match_sampled_word_counts(tied_frame, mixture):
    mixed = mixture.arrange(tied_frame).toArrow()
    assert_columns_preserved(mixed)
    assert all(
        len(plain.words(row["text"])) == row["taken"] for row in to_records(mixed)
    )
    assert sum(mixed["taken"].to_pylist()) == sum(
        row["taken"] for row in to_records(mixture.usage)
    )


def test_mix_is_independent_of_partitioning(tied_frame, mixture, many_partitions):
    result = mix_sources(
        tied_frame.repartition(5, "n_chars"), WEIGHTS, block_words=BLOCK_WORDS
    )
    assert_same_rows(result.usage, mixture.usage)


def test_rejects_negative_weights(tied_frame):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(tied_frame, {"web": -1})
