"""Deduplicate exact byte substrings across documents, using one suffix array per shard.

Passages are sharded by content, which avoids comparing every pair of shards. In a shard's suffix
array, adjacent suffixes with a long common prefix are occurrences of the same substring. For
substrings spread across several shards, each shard emits a sorted run, and the runs are merged.

Passages overlap, and more of them are shared as the corpus grows, so they can total several times
the input size. They are therefore shuffled in waves, each releasing its shuffle before the next.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tierwise.llm import arrays
from tierwise.llm.blocks import Block, Blocks
from tierwise.llm.frames import (
    Columns,
    map_partitions,
    get_sortable_ids,
    slices_by_size,
    rebatch_by_key,
)
from tierwise.llm.repeats import (
    PASSAGE_SCHEMA,
    MATCH_RESULT_SCHEMA,
    BlockAnchors,
    Windows,
    count_anchors,
    adaptive_part_size,
    find_duplicate_windows,
    decode_marks,
    select_candidate_windows,
    passage_batches,
    route_shared_anchors,
    select_confirmed_marks,
    span_column,
)
from tierwise.llm.suffix_array import compute_lcp_array, merge_runs, sort_suffixes
from tierwise.llm.texts import Texts, slice_bytes
from tierwise.llm.winnowing import Anchors, validate_lengths, winnow
from tierwise.runtime import materialize_and_release_shuffles

# Small enough for a shard to be sorted within the CPU cache.
SHARD_BYTES = 1 << 16
# Approximate number of substrings per merge bucket.
MERGE_STRINGS = 1 << 13
# Target shuffle size per wave: this fraction of the corpus size, with this minimum in bytes.
WAVE_SHARE, WAVE_BYTES = 0.5, 64 << 20

# Routing keys are bucketed into this many bands; each wave processes whole bands.
_NUM_BANDS = 64
# Per-row shuffle overhead in bytes, excluding the text.
_ROW_BYTES = 16
_BAND_SCHEMA = (
    "block long, band int, passages int, outlines binary, load long, text_bytes long"
)
_SHARDS_PER_BATCH = 32
_MAX_PASSAGE_LENGTH = 256
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    documents: DataFrame, length: int = 50, anchor_bytes: int | None = None
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matching runs on the original UTF-8 text; matches may overlap but never cross documents.
    Returns ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` and the ``kept`` bytes, which may
    contain partial characters. ``anchor_bytes`` affects performance only.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so
    repeats within a document are kept and duplicate rows get the same result. Null ids sort last.
    Extra columns are ignored, and empty input produces an empty result.
    """
    gram = anchor_bytes or max(2 * length // 5, 1)
    validate_lengths(gram, length)
    blocks = Blocks.of(documents.select("doc_id", "text"))
    bands = _plan_passages(blocks, gram, length)
    shuffle_bytes, text_bytes = (
        n or 0 for n in bands.agg(F.sum("load"), F.sum("text_bytes")).first()
    )
    wave_bytes = max(WAVE_SHARE * text_bytes, WAVE_BYTES)

    def search_wave(wave: int, num_waves: int) -> DataFrame:
        wave_bands = bands.filter(col("band") % num_waves == wave).select(
            "block", "passages", "outlines"
        )
        passages = blocks.map(
            partial(_extract_passages, length=length), PASSAGE_SCHEMA, wave_bands
        )
        sharded = passages.repartition("route").sortWithinPartitions("route")
        return map_partitions(
            sharded,
            partial(_search_shards, length=length, wave=wave),
            MATCH_RESULT_SCHEMA,
        )

    match_results = _run_in_waves(
        search_wave, min(math.ceil(shuffle_bytes / wave_bytes), _NUM_BANDS)
    )
    candidates = select_candidate_windows(
        match_results, partial(_extract_windows, length=length)
    )
    num_candidates = (
        match_results.select(F.sum(octet_length("text") - length + 1)).first()[0] or 0
    )

    def merge_wave(wave: int, num_waves: int) -> DataFrame:
        wave_candidates = candidates.filter(
            pmod(F.hash("window"), lit(num_waves)) == wave
        )
        return _merge_shards(wave_candidates, num_candidates // num_waves, length)

    cross_shard_marks = _run_in_waves(
        merge_wave, math.ceil(num_candidates * (length + _ROW_BYTES) / wave_bytes)
    )
    marks = select_confirmed_marks(match_results).union(cross_shard_marks)
    return blocks.map(
        partial(_remove_marked_spans, length=length), _RESULT_SCHEMA, marks
    )


def _run_in_waves(
    run_wave: Callable[[int, int], DataFrame], num_waves: int
) -> DataFrame:
    """Materialize waves sequentially, then union and coalesce to the largest partition count."""
    num_waves = max(num_waves, 1)
    results = [
        materialize_and_release_shuffles(run_wave(wave, num_waves))
        for wave in range(num_waves)
    ]
    num_partitions = max(1, *(result.rdd.getNumPartitions() for result in results))
    return reduce(DataFrame.union, results).coalesce(num_partitions)


def _plan_passages(blocks: Blocks, gram: int, length: int) -> DataFrame:
    """Locate the shared passages per block and band, and estimate their shuffle size (``load``)."""
    find_anchors = partial(_find_anchors, gram=gram, length=length)
    anchor_counts = count_anchors(blocks, find_anchors)
    part_size = adaptive_part_size(anchor_counts)

    def plan_block(block: Block) -> Iterator[Columns]:
        block_anchors = find_anchors(block.documents)
        shared_indices, routes, is_split = route_shared_anchors(
            block_anchors, block, part_size
        )
        starts = block_anchors.anchors.first[shared_indices]
        counts = block_anchors.anchors.count[shared_indices]
        band_ids = routes % _NUM_BANDS
        indices_by_band = [
            np.flatnonzero(band_ids == band) for band in range(_NUM_BANDS)
        ]
        band_metadata = (
            np.array(
                [
                    np.diff(starts[idx], prepend=0),
                    counts[idx],
                    routes[idx],
                    is_split[idx],
                ],
                np.int32,
            )
            for idx in indices_by_band
        )
        yield {
            "block": np.full(_NUM_BANDS, block.number),
            "band": np.arange(_NUM_BANDS),
            "passages": np.array([len(idx) for idx in indices_by_band]),
            "outlines": pa.array(
                [pa.compress(meta.tobytes(), "zstd", True) for meta in band_metadata]
            ),
            "load": np.array(
                [(counts[idx] + length + _ROW_BYTES).sum() for idx in indices_by_band]
            ),
            "text_bytes": np.full(
                _NUM_BANDS, block.documents["text"].nbytes // _NUM_BANDS
            ),
        }

    return materialize_and_release_shuffles(
        blocks.map(plan_block, _BAND_SCHEMA, anchor_counts)
    )


def _extract_passages(block: Block, length: int) -> Iterator[Columns]:
    texts = Texts.of(block.documents["text"])
    doc_ids = get_sortable_ids(block.documents)
    band_metadata = []
    for band_row in block.notes.to_pylist():
        packed = pa.decompress(band_row["outlines"], 16 * band_row["passages"], "zstd")
        start_deltas, *other_fields = np.frombuffer(packed, np.int32).reshape(4, -1)
        band_metadata.append([np.cumsum(start_deltas, dtype=np.int64), *other_fields])
    metadata = np.hstack(band_metadata)
    for batch in passage_batches(metadata.shape[1]):
        starts, counts, routes, split_flags = metadata[:, batch]
        yield {
            "route": routes,
            "split": split_flags > 0,
            "doc_id": doc_ids[np.searchsorted(texts.offsets, starts, side="right") - 1],
            "block": np.full(len(starts), block.number),
            "first": starts,
            "text": slice_bytes(texts.data, starts, starts + counts + length - 1),
        }


def _find_anchors(documents: pa.Table, gram: int, length: int) -> BlockAnchors:
    texts = Texts.of(documents["text"])
    anchors = winnow(texts.data, texts.offsets[:-1], texts.lengths, gram, length)
    doc_indices = np.searchsorted(texts.offsets, anchors.first, side="right") - 1
    # Periodic text selects the same n-gram repeatedly, so merge those runs into one passage.
    is_run_start = arrays.mark_run_starts(
        anchors.fingerprint, doc_indices, anchors.first // _MAX_PASSAGE_LENGTH
    )
    run_starts, run_lengths = arrays.run_bounds(is_run_start)
    counts = arrays.row_sums(anchors.count, arrays.counts_to_offsets(run_lengths))
    return BlockAnchors(
        replace(anchors[run_starts], count=counts), doc_indices[run_starts]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, wave: int
) -> Iterator[Columns]:
    """Build each shard's suffix array and rank its windows in sorted order to find duplicates."""
    shard_counter = itertools.count(
        (TaskContext.get().partitionId() * _NUM_BANDS + wave) << 32
    )
    for passages in rebatch_by_key(batches, "route", SHARD_BYTES * _SHARDS_PER_BATCH):
        offsets, data = arrays.from_binary_column(passages["text"])
        route_bounds = np.flatnonzero(
            np.append(arrays.mark_run_starts(passages["route"].to_numpy()), True)
        )
        ranks = np.empty(len(data), np.int64)
        shard_ids = np.empty(len(passages), np.int64)
        for route_slice in slices_by_size(np.diff(offsets[route_bounds]), SHARD_BYTES):
            start_row = route_bounds[route_slice.start]
            end_row = route_bounds[route_slice.stop]
            shard_offset = offsets[start_row]
            shard = data[offsets[start_row] : offsets[end_row]]
            suffix_array = sort_suffixes(shard, length)
            is_group_start = compute_lcp_array(shard, suffix_array, length) < length
            ranks[shard_offset + suffix_array] = shard_offset + np.cumsum(
                is_group_start
            )
            shard_ids[start_row:end_row] = next(shard_counter)

        counts = np.diff(offsets) - length + 1
        starts = arrays.concat_ranges(offsets[:-1], counts)
        slice_windows = partial(_slice_window_ranges, data, starts, length)
        yield from find_duplicate_windows(
            passages, Windows(counts, ranks[starts], slice_windows), shard_ids
        )


def _slice_window_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    first: np.ndarray,
    last: np.ndarray,
) -> pa.Array:
    return slice_bytes(data, starts[first], starts[last] + length)


def _extract_windows(texts: Texts, length: int) -> pa.Array:
    starts = arrays.concat_ranges(texts.offsets[:-1], texts.lengths - length + 1)
    windows = np.lib.stride_tricks.sliding_window_view(texts.data, length)[starts]
    return arrays.to_binary_column(np.arange(len(starts) + 1) * length, windows)


def _merge_shards(candidates: DataFrame, count: int, length: int) -> DataFrame:
    """Return the marks of windows that are earliest in their shard but not across all shards."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("shard", "ascending"), ("rank", "ascending")])
        windows = arrays.from_binary_column(bucket["window"])[1].reshape(-1, length)
        order = merge_runs(
            windows, np.cumsum(arrays.mark_run_starts(bucket["shard"].to_numpy())) - 1
        )
        doc_ids = bucket["doc_id"].to_numpy()[order]
        is_run_start = arrays.mark_run_starts(windows[order].view(f"S{length}").ravel())
        return bucket.select(["block", "marks"]).take(
            order[doc_ids > arrays.run_minimum(doc_ids, is_run_start)]
        )

    bucket_id = pmod(xxhash64("window"), lit(count // MERGE_STRINGS + 1))
    buckets = candidates.withColumn("lane", bucket_id).groupBy("lane")
    return buckets.applyInArrow(merge_bucket, "block long, marks binary")


def _remove_marked_spans(block: Block, length: int) -> Iterator[Columns]:
    texts = Texts.of(block.documents["text"])
    run_starts, run_lengths = decode_marks(block.notes)
    starts, ends = arrays.merge_intervals(
        run_starts, run_starts + run_lengths + length - 1
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[arrays.concat_ranges(starts, ends - starts)] = False
    keep_mask[texts.offsets[1:] - 1] = False
    kept_offsets = arrays.counts_to_offsets(arrays.row_sums(keep_mask, texts.offsets))
    yield {
        "doc_id": block.documents["doc_id"],
        "n_bytes": texts.lengths,
        "removed_spans": span_column(starts, ends, texts.offsets),
        "kept": arrays.to_binary_column(kept_offsets, texts.data[keep_mask]),
    }
