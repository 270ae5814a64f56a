"""Deduplicate word passages across documents, using a prefix-partitioned suffix tree.

The tree is word-level and sparse: it indexes only suffixes that start at a shared anchor, which
every duplicate window contains. As in Mansour et al. (2011), a frequent prefix is extended until
its group fits in memory, and each group's subtree is built independently. The leaves under a deep
internal node share a right-maximal repeat. Those that also match on the preceding words share a
maximal repeat, which counts as a duplicate if it is at least one window long.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode, when

from tierwise.llm import arrays
from tierwise.llm.blocks import Block, Blocks
from tierwise.llm.frames import BATCH_BYTES, Columns, map_partitions, rebatch_by_key
from tierwise.llm.repeats import (
    MATCH_RESULT_SCHEMA,
    BlockAnchors,
    Windows,
    find_duplicate_windows,
    decode_marks,
    select_candidate_windows,
    select_confirmed_marks,
    find_shared_passages,
    span_column,
)
from tierwise.llm.texts import Spans, Texts
from tierwise.llm.winnowing import Anchors, validate_lengths, winnow
from tierwise.operators.lookups import Lookup
from tierwise.runtime import materialize_and_release_shuffles

# Prefix lengths, in words, to try before falling back to the full anchor.
_PREFIX_WORDS = (1, 2, 4)
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept string"
)


@dataclass(frozen=True)
class Subtree:
    """A compact trie, stored as its ``leaves`` in left-to-right order and their branching depths.

    ``forks[i]`` is the depth of the lowest common ancestor of leaves ``i`` and ``i - 1``.
    """

    leaves: np.ndarray
    forks: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> "Subtree":
        """Build a trie from the rows of ``paths``, whose last column is padding."""
        leaves = np.argsort(paths.view(f"V{paths.shape[1] * paths.itemsize}").ravel())
        sorted_paths = paths[leaves]
        is_mismatch = np.ones(paths.shape, bool)
        is_mismatch[1:, :-1] = sorted_paths[1:, :-1] != sorted_paths[:-1, :-1]
        return cls(leaves, is_mismatch.argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each path's shallowest node that is at least ``depth`` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.forks < depth)
        return node_ids


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    anchor_words: int | None = None,
    group_size: int = 256,
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim; matching runs on the original text.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed_spans`` as word offsets,
    and the ``kept`` words joined by single spaces. ``anchor_words`` and ``group_size`` (the suffix
    count above which a prefix is extended) affect performance only.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so
    repeats within a document are kept and duplicate rows get the same result. Null ids sort last.
    Extra columns are ignored, and empty input produces an empty result.
    """
    gram = anchor_words or max(window // 5, 1)
    validate_lengths(gram, window)
    prefix_lengths = [length for length in _PREFIX_WORDS if length < gram]
    blocks = Blocks.of(documents.select("doc_id", "text"))
    find_anchors = partial(
        _find_anchors, gram=gram, window=window, prefix_lengths=prefix_lengths
    )
    suffixes = materialize_and_release_shuffles(
        find_shared_passages(blocks, find_anchors, "lead int", "prefixes array<int>")
    )
    groups = (
        group_by_prefix(suffixes, len(prefix_lengths), group_size)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    match_results = materialize_and_release_shuffles(
        map_partitions(
            groups, partial(_search_groups, window=window), MATCH_RESULT_SCHEMA
        )
    )

    # Deduplicate the candidates from each part of a split anchor, keyed on the full window.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("window"))
    candidates = select_candidate_windows(
        match_results, partial(_hash_windows, window=window)
    )
    duplicates = candidates.withColumn("earliest", min_doc_id).filter(
        col("doc_id") > col("earliest")
    )
    marks = select_confirmed_marks(match_results).union(
        duplicates.select("block", "marks")
    )
    return blocks.map(
        partial(_remove_marked_spans, window=window), _RESULT_SCHEMA, marks
    )


def group_by_prefix(suffixes: DataFrame, levels: int, group_size: int) -> DataFrame:
    """Set ``group`` to each suffix's shortest prefix shared by at most ``group_size`` suffixes.

    ``prefixes`` holds prefix hashes by increasing length. Falls back to ``route`` if all are hot.
    """
    hot_prefixes = Lookup.of(
        suffixes.select(posexplode("prefixes").alias("level", "prefix"))
        .groupBy("level", "prefix")
        .count()
        .filter(col("count") > group_size)
    )
    suffixes = suffixes.withColumn("group", lit(None).cast("int"))
    for level in range(levels):
        prefix = when(isnull("group"), col("prefixes")[level])
        with_join_keys = suffixes.withColumns({"level": lit(level), "prefix": prefix})
        group_key = coalesce("group", when(isnull("count"), col("prefix")))
        joined = hot_prefixes.join_to(with_join_keys, ["level", "prefix"], "left")
        suffixes = joined.withColumn("group", group_key).drop(
            "level", "prefix", "count"
        )
    return suffixes.withColumn("group", coalesce("group", "route")).drop(
        "prefixes", "route"
    )


def _find_anchors(
    documents: pa.Table, gram: int, window: int, prefix_lengths: list[int]
) -> BlockAnchors:
    words = Texts.of(documents["text"]).words()
    hashes = words.hashes()
    anchors = winnow(hashes, words.offsets[:-1], words.counts, gram, window)
    # A window repeated within a document reuses its first occurrence's result, so needs no shuffle.
    _, group_ids = _index_windows(words, hashes, window)
    is_first = arrays.mark_run_starts(np.maximum.accumulate(group_ids))
    anchors = anchors[
        arrays.row_sums(is_first, arrays.counts_to_offsets(anchors.count)) > 0
    ]

    def build_passage_columns(selected: Anchors) -> Columns:
        positions = np.arange(max(prefix_lengths, default=0))
        leading_hashes = arrays.mix64(
            hashes[selected.place[:, None] + positions] + positions.astype(np.uint64)
        )
        prefixes = leading_hashes.cumsum(axis=1)[
            :, [length - 1 for length in prefix_lengths]
        ]
        offsets = np.arange(len(prefixes) + 1) * len(prefix_lengths)
        return {
            "text": words.cut(
                selected.first, selected.first + selected.count + window - 2
            ),
            "lead": selected.place - selected.first,
            "prefixes": arrays.to_list_column(
                offsets, prefixes.astype(np.int32).ravel()
            ),
        }

    return BlockAnchors(anchors, words.owners[anchors.first], build_passage_columns)


def _index_windows(
    words: Spans, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's start position and a group id shared by equal windows in one text."""
    starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )
    salted = arrays.hash_ngrams(hashes, window)[starts] + arrays.mix64(
        words.owners[starts]
    )
    return starts, pa.array(salted).dictionary_encode().indices.to_numpy()


def _search_groups(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for suffixes in rebatch_by_key(batches, "group", BATCH_BYTES):
        yield from find_duplicate_windows(
            suffixes, _group_equal_windows(suffixes, window)
        )


def _group_equal_windows(suffixes: pa.Table, window: int) -> Windows:
    """Group equal windows using the subtrees of a batch of complete prefix groups.

    Windows that start ``left_len`` words before their suffixes are equal if the suffixes share a
    node at depth ``window - left_len`` and also match on the preceding ``left_len`` words.
    """
    words = Texts.of(suffixes["text"]).words()
    symbols = words.cut(slice(None)).dictionary_encode().indices.to_numpy()
    anchor_offsets = suffixes["lead"].to_numpy()
    counts = words.counts - window + 1
    suffix_starts = words.offsets[:-1] + anchor_offsets
    right_trie = Subtree.of(
        _gather_padded_paths(
            symbols, suffix_starts, 1, np.minimum(words.counts - anchor_offsets, window)
        )
    )
    left_trie = Subtree.of(
        _gather_padded_paths(symbols, suffix_starts - 1, -1, anchor_offsets)
    )

    window_offsets = arrays.counts_to_offsets(counts)
    window_keys = np.empty(window_offsets[-1], np.int64)
    for left_len in range(anchor_offsets.max() + 1):
        leaves = np.flatnonzero(
            (left_len <= anchor_offsets) & (anchor_offsets - left_len < counts)
        )
        node_keys = right_trie.nodes_at(window - left_len) * (
            len(anchor_offsets) + 1
        ) + left_trie.nodes_at(left_len)
        window_keys[window_offsets[leaves] + anchor_offsets[leaves] - left_len] = (
            node_keys[leaves] * window + left_len
        )
    starts = arrays.concat_ranges(words.offsets[:-1], counts)

    def slice_windows(first: np.ndarray, last: np.ndarray) -> pa.Array:
        return words.cut(starts[first], starts[last] + window - 1)

    return Windows(
        counts,
        pa.array(window_keys).dictionary_encode().indices.to_numpy(),
        slice_windows,
    )


def _hash_windows(texts: Texts, window: int) -> pa.Array:
    """Compute a 128-bit hash of the words in each window."""
    words = texts.words()
    hashes = words.hashes()
    starts = arrays.concat_ranges(words.offsets[:-1], words.counts - window + 1)
    halves = [
        arrays.hash_ngrams(word_hashes, window)[starts]
        for word_hashes in (hashes, arrays.mix64(hashes))
    ]
    return arrays.to_binary_column(
        2 * np.arange(len(starts) + 1), np.stack(halves, axis=1)
    )


def _gather_padded_paths(
    symbols: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray
) -> np.ndarray:
    """Gather rows of ``lengths`` symbols from ``starts`` in direction ``step``, padded with -1."""
    depths = np.arange(lengths.max() + 1)
    paths = symbols.take(starts[:, None] + step * depths, mode="clip")
    return np.where(depths < lengths[:, None], paths, -1)


def _remove_marked_spans(block: Block, window: int) -> Iterator[Columns]:
    words = Texts.of(block.documents["text"]).words()
    starts, group_ids = _index_windows(words, words.hashes(), window)
    is_marked = np.zeros(len(words.starts), bool)
    is_marked[arrays.concat_ranges(*decode_marks(block.notes))] = True
    is_duplicate = np.zeros(len(group_ids), bool)
    is_duplicate[group_ids[is_marked[starts]]] = True
    duplicate_starts = starts[is_duplicate[group_ids]]
    span_starts, span_ends = arrays.merge_intervals(
        duplicate_starts, duplicate_starts + window
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[arrays.concat_ranges(span_starts, span_ends - span_starts)] = False
    kept_counts = arrays.row_sums(keep_mask, words.offsets)
    run_starts, run_lengths = arrays.run_bounds(
        arrays.mark_run_starts(keep_mask, words.owners)
    )
    run_starts, run_lengths = (
        run_starts[~keep_mask[run_starts]],
        run_lengths[~keep_mask[run_starts]],
    )
    kept_words = arrays.to_list_column(
        arrays.counts_to_offsets(kept_counts), words.cut(np.flatnonzero(keep_mask))
    )
    yield {
        "doc_id": block.documents["doc_id"],
        "n_words": words.counts,
        "n_removed": words.counts - kept_counts,
        "removed_spans": span_column(
            run_starts, run_starts + run_lengths, words.offsets
        ),
        "kept": pc.binary_join(kept_words, b" "),
    }
