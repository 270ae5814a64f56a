"""Detect evaluation benchmark passages in training documents using winnowing.

Both sides keep only the minimum n-gram hash of each window. These fingerprints are joined, and each
match is extended word by word in both directions. A shared window has the same fingerprint on both
sides, so there are no false negatives; extension compares the actual words, so no false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    zip_with,
)

from tierwise.llm.frames import (
    KEY_FIELD,
    Columns,
    count_words,
    document_key,
    wrap_original_row,
    map_texts,
    join_document_results,
)
from tierwise.llm.texts import ALPHANUMERIC, Spans, Texts, slice_bytes
from tierwise.llm.winnowing import Anchors, validate_lengths, winnow
from tierwise.operators.lookups import Lookup

# Maximum size of the benchmark bitmap used to prefilter document fingerprints before the join.
# A saturated bitmap passes more false positives, but never drops a match.
MAX_PREFILTER_BITS = 1 << 27
_PREFILTER_BITS_PER_FINGERPRINT = 512
_FINGERPRINT_FIELDS = (
    "window int, fingerprint long, place int, before string, onward string"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Flag the words of each document that match a window of a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A window is ``window`` consecutive words of an item;
    a shorter item is a single window. ``gram`` trades fingerprint count against false candidate
    matches and does not affect the result. Adds ``n_words``, ``hit_words`` (sorted, zero-based word
    indices), ``item_ids`` (sorted and distinct) and ``contaminated``.

    Null or empty text has no words: such documents are clean, and such items match nothing.
    Items with a null id still flag words but are omitted from ``item_ids``. Duplicate documents get
    the same result, and duplicate items count once. An empty benchmark leaves all documents clean.
    """
    validate_lengths(gram, window)
    item_lookup = Lookup.of(_item_fingerprints(benchmark, window, gram))
    counts_by_window = dict(item_lookup.table.groupBy("window").count().collect())
    prefilter = _broadcast_prefilter(item_lookup.table, sum(counts_by_window.values()))
    doc_fingerprints = _document_fingerprints(
        documents, sorted(counts_by_window), gram, prefilter
    )

    left_length = _common_prefix_length(
        reverse(_tokenize("before")), reverse("item_before")
    )
    right_length = _common_prefix_length(_tokenize("onward"), col("item_onward"))
    match_bounds = {
        "start": col("place") - left_length,
        "end": col("place") + right_length,
    }
    matched_ranges = collect_set(sequence("start", col("end") - 1))
    matches = (
        item_lookup.join_to(doc_fingerprints, ["window", "fingerprint"])
        .withColumns(match_bounds)
        .filter(col("end") - col("start") >= col("window"))
        .groupBy("key")
        .agg(
            sort_array(array_distinct(flatten(matched_ranges))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return join_document_results(documents, matches).withColumns(
        {
            "hit_words": coalesce("hit_words", array()),
            "item_ids": coalesce("item_ids", array()),
            "n_words": count_words(ALPHANUMERIC),
            "contaminated": col("hit_words").isNotNull(),
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(wrap_original_row(documents), benchmark, **options)
    return annotated.filter(~col("contaminated")).select("original.*")


def _item_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Texts.of(batch["text"]).lowered().words(ALPHANUMERIC)
        hashes = words.hashes()
        window_sizes = np.minimum(words.counts, window)
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            lengths = np.where(window_sizes == size, words.counts, 0)
            anchors = winnow(hashes, words.offsets[:-1], lengths, min(gram, size), size)
            item_ids = batch["item_id"].take(words.owners[anchors.place])
            yield {
                "item_id": item_ids,
                **_fingerprints_with_context(words, anchors, size),
            }

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_FIELDS}"
    fingerprints = map_texts(
        benchmark.select("item_id", "text"), fingerprint_batch, schema
    )
    context_cols = (
        _tokenize(side).alias(f"item_{side}") for side in ("before", "onward")
    )
    return fingerprints.select(
        "window", "fingerprint", "item_id", *context_cols
    ).distinct()


def _document_fingerprints(
    documents: DataFrame, window_sizes: Sequence[int], gram: int, prefilter: Broadcast
) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = Texts.of(batch["text"]).lowered().words(ALPHANUMERIC)
        hashes, bitmap = words.hashes(), prefilter.value
        for size in window_sizes:
            anchors = winnow(
                hashes, words.offsets[:-1], words.counts, min(gram, size), size
            )
            bit_indices = anchors.fingerprint.view(np.int64) % (64 * len(bitmap))
            anchors = anchors[(bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
            doc_keys = batch["key"].take(words.owners[anchors.place])
            yield {"key": doc_keys, **_fingerprints_with_context(words, anchors, size)}

    keyed = documents.select(document_key(), "text")
    return map_texts(keyed, fingerprint_batch, f"{KEY_FIELD}, {_FINGERPRINT_FIELDS}")


def _fingerprints_with_context(words: Spans, anchors: Anchors, window: int) -> Columns:
    """Return each fingerprint with the text of the windows selecting it, split at the n-gram."""
    last_word = anchors.first + anchors.count + window - 2
    return {
        "window": np.full(len(last_word), window),
        "fingerprint": anchors.fingerprint.view(np.int64),
        "place": anchors.place - words.offsets[words.owners[anchors.place]],
        "before": slice_bytes(
            words.data, words.starts[anchors.first], words.starts[anchors.place]
        ),
        "onward": words.cut(anchors.place, last_word),
    }


def _broadcast_prefilter(fingerprints: DataFrame, num_fingerprints: int) -> Broadcast:
    bitmap = np.zeros(
        min(num_fingerprints * _PREFILTER_BITS_PER_FINGERPRINT, MAX_PREFILTER_BITS)
        // 64
        + 1,
        np.int64,
    )
    nonzero_cells = (
        fingerprints.select(
            pmod("fingerprint", lit(64 * len(bitmap))).cast("int").alias("bit")
        )
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, bit & 63)")).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _tokenize(column: str) -> Column:
    return regexp_extract_all(column, lit(f"{ALPHANUMERIC}+"), 0)


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")
