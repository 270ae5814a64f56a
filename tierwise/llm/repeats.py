"""Shared helpers for passage deduplication: co-locate equal windows and map matches back to blocks.

A window is a fixed number of symbols (bytes or words). Equal windows have the same winnowing
anchor, so the passage around each anchor is sharded by that anchor. Anchors that occur in only one
document are not shuffled. Hot anchors are salted into parts to limit skew; only the earliest
occurrences of a window in each part then need to be compared across shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull

from tierwise.llm import arrays
from tierwise.llm.blocks import Block, Blocks
from tierwise.llm.census import count_global_keys, lookup_global_counts
from tierwise.llm.frames import MAX_DOC_ID, Columns, map_texts, get_sortable_ids
from tierwise.llm.text_measures import find_repeats_per_row
from tierwise.llm.texts import Texts
from tierwise.llm.winnowing import Anchors

# An anchor with n passages is split into parts of about max(PART_PASSAGES, sqrt(n)) passages.
PART_PASSAGES = 64

PASSAGE_SCHEMA = (
    "route int, split boolean, doc_id long, block long, first int, text binary"
)
# ``marks`` encodes runs of windows in a block. Rows with null ``text`` are confirmed duplicates.
# Other rows are candidates: runs that are earliest in their shard, with their ``ranks`` there.
MATCH_RESULT_SCHEMA = (
    "block long, marks binary, text binary, doc_id long, shard long, ranks binary"
)

_CANDIDATE_SCHEMA = (
    "block long, marks binary, window binary, doc_id long, shard long, rank int"
)
_PASSAGES_PER_BATCH = 1 << 13
_PARTS_PER_CORPUS = 1 << 17
_LARGEST_PART = 1 << 13


@dataclass(frozen=True)
class BlockAnchors:
    """A block's anchors, their document indices, and a callback that builds passage columns."""

    anchors: Anchors
    owners: np.ndarray
    describe: Callable[[Anchors], Columns] | None = None


@dataclass(frozen=True)
class Windows:
    """The windows of a passage batch: ``counts`` per passage, and group ids in ``kinds``.

    Equal windows share a group id. ``cut`` returns the text of inclusive ranges of windows.
    """

    counts: np.ndarray
    kinds: np.ndarray
    cut: Callable[[np.ndarray, np.ndarray], pa.Array]


def find_shared_passages(
    blocks: Blocks, find_anchors: Callable[[pa.Table], BlockAnchors], *extra_fields: str
) -> DataFrame:
    """Return passages whose anchor occurs in another document. Keep each ``route`` co-located."""
    anchor_counts = count_anchors(blocks, find_anchors)
    part_size = PART_PASSAGES

    def extract_passages(block: Block) -> Iterator[Columns]:
        block_anchors = find_anchors(block.documents)
        doc_ids = get_sortable_ids(block.documents)
        shared_indices, routes, is_split = route_shared_anchors(
            block_anchors, block, part_size
        )
        for batch in passage_batches(len(shared_indices)):
            batch_indices = shared_indices[batch]
            anchors = block_anchors.anchors[batch_indices]
            yield {
                "route": routes[batch],
                "split": is_split[batch],
                "doc_id": doc_ids[block_anchors.owners[batch_indices]],
                "block": np.full(len(batch_indices), block.number),
                "first": anchors.first,
                **block_anchors.describe(anchors),
            }

    return blocks.map(
        extract_passages, ", ".join([PASSAGE_SCHEMA, *extra_fields]), anchor_counts
    )


def count_anchors(
    blocks: Blocks, find_anchors: Callable[[pa.Table], BlockAnchors]
) -> DataFrame:
    """Count anchors across the corpus, as the per-block side input for ``route_shared_anchors``."""
    return count_global_keys(
        blocks, lambda documents: (find_anchors(documents).anchors.fingerprint, None)
    )


def adaptive_part_size(anchor_counts: DataFrame) -> int:
    """Scale the part size with the corpus so that common phrases do not become hot anchors."""
    num_passages = anchor_counts.agg(F.sum("occurrences")).first()[0] or 0
    return max(PART_PASSAGES, min(num_passages // _PARTS_PER_CORPUS, _LARGEST_PART))


def route_shared_anchors(
    block_anchors: BlockAnchors, block: Block, part_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, routing keys and split flags of anchors shared with another document."""
    global_counts = lookup_global_counts(block_anchors.anchors.fingerprint, block)
    _, in_doc_counts = find_repeats_per_row(
        block_anchors.anchors.fingerprint, block_anchors.owners
    )
    shared_indices = np.flatnonzero(global_counts > in_doc_counts)
    anchors = block_anchors.anchors[shared_indices]
    shared_counts = global_counts[shared_indices]
    num_parts = np.ceil(
        shared_counts / np.maximum(np.sqrt(shared_counts), part_size)
    ).astype(np.uint64)
    salt = arrays.mix64(anchors.first + block.number) % num_parts
    return (
        shared_indices,
        arrays.mix64(anchors.fingerprint + salt).astype(np.int32),
        num_parts > 1,
    )


def passage_batches(num_passages: int) -> Iterator[slice]:
    """Return batch slices that limit how many passage texts are copied at once."""
    return (
        slice(start, start + _PASSAGES_PER_BATCH)
        for start in range(0, num_passages, _PASSAGES_PER_BATCH)
    )


def find_duplicate_windows(
    passages: pa.Table, windows: Windows, shard_ids: np.ndarray | None = None
) -> Iterator[Columns]:
    """Yield confirmed duplicates and cross-shard candidates as ``MATCH_RESULT_SCHEMA`` rows.

    ``shard_ids`` gives each passage's shard, for callers that merge shards afterwards.
    """
    passage_indices = arrays.counts_to_row_indices(windows.counts)
    doc_ids, block_ids = (
        passages[name].to_numpy()[passage_indices] for name in ("doc_id", "block")
    )
    positions = arrays.concat_ranges(passages["first"].to_numpy(), windows.counts)
    min_doc_ids = np.full(windows.kinds.max() + 1, MAX_DOC_ID)
    np.minimum.at(min_doc_ids, windows.kinds, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[windows.kinds]

    run_starts, run_lengths = arrays.run_bounds(
        arrays.mark_run_starts(passage_indices, is_duplicate)
    )
    starts = run_starts[is_duplicate[run_starts]]
    lengths = run_lengths[is_duplicate[run_starts]]
    block_order = np.argsort(block_ids[starts])
    target_blocks, counts = np.unique(block_ids[starts], return_counts=True)
    yield {
        "block": target_blocks,
        "marks": _encode_marks(
            counts, positions[starts[block_order]], lengths[block_order]
        ),
        **dict.fromkeys(
            ["text", "doc_id", "shard", "ranks"], pa.nulls(len(target_blocks))
        ),
    }

    is_candidate = (
        ~is_duplicate[run_starts]
        & passages["split"].to_numpy()[passage_indices[run_starts]]
    )
    starts = run_starts[is_candidate]
    lengths = run_lengths[is_candidate]
    ranks = windows.kinds[arrays.concat_ranges(starts, lengths)].astype(np.int32)
    yield {
        "block": block_ids[starts],
        "marks": _encode_marks(np.ones_like(starts), positions[starts], lengths),
        "text": windows.cut(starts, starts + lengths - 1),
        "doc_id": doc_ids[starts],
        "shard": (
            pa.nulls(len(starts))
            if shard_ids is None
            else shard_ids[passage_indices[starts]]
        ),
        "ranks": arrays.to_binary_column(arrays.counts_to_offsets(lengths), ranks),
    }


def select_confirmed_marks(match_results: DataFrame) -> DataFrame:
    """Select the ``marks`` of windows that match an earlier document within the same shard."""
    return match_results.filter(isnull("text")).select("block", "marks")


def select_candidate_windows(
    match_results: DataFrame, key_fn: Callable[[Texts], pa.Array]
) -> DataFrame:
    """Return one row per window that is the earliest occurrence in its part of a split anchor.

    ``key_fn`` computes the ``window`` comparison key for every window in the given texts.
    """

    def explode_runs(runs: pa.RecordBatch) -> Iterator[Columns]:
        starts, lengths = decode_marks(runs)
        positions = arrays.concat_ranges(starts, lengths)
        ones = np.ones_like(positions)
        row_indices = arrays.counts_to_row_indices(lengths)
        yield {
            **{
                name: runs[name].take(row_indices)
                for name in ("block", "doc_id", "shard")
            },
            "marks": _encode_marks(ones, positions, ones),
            "window": key_fn(Texts.of(runs["text"])),
            "rank": arrays.from_binary_column(runs["ranks"], np.int32)[1],
        }

    return map_texts(
        match_results.filter(isnotnull("text")), explode_runs, _CANDIDATE_SCHEMA
    )


def decode_marks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``marks`` column into the start position and length of each run of windows."""
    _, values = arrays.from_binary_column(batch["marks"], np.int32)
    return values[::2].astype(np.int64), values[1::2].astype(np.int64)


def span_column(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Convert sorted block-relative spans into one list of text-relative spans per text."""
    offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    spans = arrays.to_struct_column(start=starts - text_starts, end=ends - text_starts)
    return arrays.to_list_column(offsets, spans)


def _encode_marks(
    runs_per_row: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    runs = np.stack([starts, lengths], axis=1).astype(np.int32)
    return arrays.to_binary_column(2 * arrays.counts_to_offsets(runs_per_row), runs)
