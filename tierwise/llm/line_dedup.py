"""Remove lines duplicated across many documents, such as menus, footers and licence notices.

Most lines in a corpus are unique and are filtered out before any shuffle. The first pass builds
two Bloom filters, for hashes seen once and seen twice. The second pass emits only the candidate
lines that match the seen-twice filter, and these are counted by their exact text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    sort_array,
    when,
)

from tierwise.llm import arrays
from tierwise.llm.frames import (
    KEY_FIELD,
    Columns,
    document_key,
    map_texts,
    split_batches,
    with_computed_columns,
    join_document_results,
)
from tierwise.llm.partials import merge_partials
from tierwise.llm.texts import Spans, Texts
from tierwise.operators.lookups import look_up
from tierwise.runtime import materialize

# Size limit for the broadcast filter. Saturation adds false positives, but never false negatives.
MAX_FILTER_BITS = 1 << 29
_BITS_PER_DOCUMENT = 128
_BITS_PER_HASH = 3
_ONCE, _TWICE = 0, 1


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Drop from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z
    lowercased; blank lines have no key and are kept. With ``keep_first``, a key's first occurrence
    in the document with the smallest id is also kept. Adds ``n_lines``, the original line count,
    and ``dropped_lines``, the zero-based numbers of the dropped lines.

    A null or empty text counts as one blank line and is unchanged; a text with all lines dropped
    becomes empty. Rows with the same id and text count as one document and get the same result.
    Null ids sort last. Empty input gives an empty result.
    """
    if min_documents < (1 if keep_first else 2):
        raise ValueError("a line must occur at least twice to be dropped")
    duplicate_filter = build_duplicate_filter(documents, max_filter_bits)
    occurrences = materialize(
        find_candidate_lines(documents, duplicate_filter)
        .groupBy("line", "key")
        .agg(collect_set("number").alias("numbers"))
    )
    duplicates = (
        occurrences.groupBy("line")
        .agg(count("*").alias("holders"), F.min("key").alias("first"))
        .filter(col("holders") >= min_documents)
    )
    lines_to_drop = col("numbers")
    if keep_first:
        all_but_first = array_remove(lines_to_drop, array_min(lines_to_drop))
        lines_to_drop = when(col("key") == col("first"), all_but_first).otherwise(
            lines_to_drop
        )
    dropped = (
        look_up(occurrences, duplicates, ["line"])
        .groupBy("key")
        .agg(sort_array(flatten(collect_list(lines_to_drop))).alias("dropped_lines"))
    )
    annotated = join_document_results(documents, dropped).withColumn(
        "dropped_lines", coalesce("dropped_lines", array())
    )
    return with_computed_columns(
        annotated, _remove_lines, "text string, n_lines long", "dropped_lines"
    )


def find_candidate_lines(
    documents: DataFrame, duplicate_filter: np.ndarray
) -> DataFrame:
    """Return the document ``key``, line ``number`` and normalised ``line`` of each filter match."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(duplicate_filter)

    def probe_filter(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, line_numbers = _line_keys(batch["text"])
        word_indices, masks = _word_indices_and_masks(
            _bit_positions(keys, len(broadcast_filter.value))
        )
        candidates = np.flatnonzero(
            (broadcast_filter.value[word_indices] & masks).all(axis=0)
        )
        yield {
            "key": batch["key"].take(keys.owners[candidates]),
            "number": line_numbers[candidates],
            "line": keys.cut(candidates),
        }

    keyed = documents.select(document_key(), "text")
    return map_texts(keyed, probe_filter, f"{KEY_FIELD}, number int, line binary")


def build_duplicate_filter(
    documents: DataFrame, max_bits: int = MAX_FILTER_BITS
) -> np.ndarray:
    """Build a Bloom filter of the bits set by two or more lines in the corpus."""
    filter_size = max(min(documents.count() * _BITS_PER_DOCUMENT, max_bits) // 64, 1)

    def build_partition_filters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        filters = np.zeros((filter_size, 2), np.uint64)
        for batch in split_batches(batches):
            keys, _ = _line_keys(batch["text"])
            bits, counts = np.unique(
                _bit_positions(keys, filter_size), return_counts=True
            )
            word_indices, masks = _word_indices_and_masks(bits)
            is_repeated = (counts > 1) | (filters[word_indices, _ONCE] & masks > 0)
            np.bitwise_or.at(
                filters[:, _TWICE], word_indices[is_repeated], masks[is_repeated]
            )
            np.bitwise_or.at(filters[:, _ONCE], word_indices, masks)
        return filters

    # Build one pair of filters per core rather than per file, to limit the data to merge.
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    texts = documents.select("text").coalesce(num_cores)
    return merge_partials(
        texts, build_partition_filters, _merge_filters, (filter_size, 2), np.uint64
    )[:, _TWICE].copy()


def _merge_filters(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    merged = ours | theirs
    merged[:, _TWICE] |= ours[:, _ONCE] & theirs[:, _ONCE]
    return merged


def _line_keys(column: pa.Array) -> tuple[Spans, np.ndarray]:
    """Return the key of each non-blank line and its line number within its text."""
    texts = Texts.of(column).lowered()
    words, lines = texts.words(), texts.lines()
    start_word, end_word = (
        np.searchsorted(words.starts, bounds) for bounds in (lines.starts, lines.ends)
    )
    non_blank = np.flatnonzero(end_word > start_word)
    starts = words.starts[start_word[non_blank]]
    ends = words.ends[end_word[non_blank] - 1]
    keys = Spans(texts.data, starts, ends, np.searchsorted(non_blank, lines.offsets))
    return keys, non_blank - lines.offsets[keys.owners]


def _bit_positions(keys: Spans, filter_size: int) -> np.ndarray:
    seeds = np.arange(_BITS_PER_HASH, dtype=np.uint64)[:, None]
    return arrays.mix64(keys.hashes() + seeds) % np.uint64(filter_size * 64)


def _word_indices_and_masks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (bits >> 6).view(np.int64), np.uint64(1) << (bits & 63)


def _remove_lines(texts: pa.Array, dropped: pa.ListArray) -> Columns:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    offsets = lines.offsets.to_numpy()
    drop_counts = dropped.value_lengths().to_numpy()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[np.repeat(offsets[:-1], drop_counts) + dropped.flatten().to_numpy()] = (
        False
    )
    kept_lines = arrays.to_list_column(
        offsets - arrays.counts_to_offsets(drop_counts), lines.values.filter(keep_mask)
    )
    joined = pc.if_else(texts.is_valid(), pc.binary_join(kept_lines, "\n"), None)
    return {"text": joined, "n_lines": np.diff(offsets)}
