"""Score documents by their likelihood under a context-mixing model of the corpus.

Training makes two passes over all training texts. The first counts every byte in each of its
contexts, producing a table that grows with the corpus. In the second, each task updates the mixing
weights online, and the results are averaged. The model is then frozen, so a score does not depend
on the other texts being scored. A small count table is broadcast; a large one is joined to the
contexts in each block. Both strategies give tasks the same exact counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    shiftright,
    sort_array,
    struct,
)

from tierwise.llm import arrays
from tierwise.llm.blocks import BLOCK_BYTES, Block, Blocks, unpack_blocks
from tierwise.llm.census import count_global_keys, lookup_global_counts
from tierwise.llm.context_mixer import Contexts, Counts, Mixer
from tierwise.llm.frames import Columns, map_partitions, slices_by_size, text_sizes
from tierwise.llm.partials import merge_partials
from tierwise.llm.texts import Spans, Texts
from tierwise.operators import lookups
from tierwise.runtime import materialize_and_release_shuffles, materialize_with_count

_GRAM_BYTES = 16
_RESULT_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, bits_per_byte double"
)


@dataclass(frozen=True)
class ByteModel:
    """A trained byte-level model. Without broadcast ``counts``, they come from ``block.notes``."""

    contexts: Contexts
    counts: Broadcast | None
    state: np.ndarray | None = None

    def mixer(self, block: Block) -> Mixer:
        """Build the mixer for a block inside a task."""
        if self.counts is None:
            count_columns = (
                block.notes[name].flatten().to_numpy() for name in ("gram", "times")
            )
            return Mixer.of(self.contexts, Counts.of(*count_columns), self.state)
        return Mixer.of(self.contexts, self.counts.value, self.state)


def count_grams(documents: DataFrame, contexts: Contexts = Contexts()) -> DataFrame:
    """Return each distinct ``gram`` in ``text``, with its count across all rows in ``times``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in _iter_text_batches(batches):
            counts = contexts.count([texts])
            yield {
                "gram": counts.grams.view(np.int64),
                "times": np.diff(counts.running),
            }

    partial_counts = map_partitions(
        documents.select("text"), count_partition, "gram long, times long"
    )
    return partial_counts.groupBy("gram").agg(F.sum("times").alias("times"))


def fit_byte_model(
    train_df: DataFrame, blocks: Blocks, contexts: Contexts = Contexts()
) -> tuple[ByteModel, DataFrame | None]:
    """Train on the full ``text`` of every row. With no rows, all bytes are equally likely.

    ``blocks`` contains both the training and the ``held_out`` rows. Returns the model and the
    per-block counts it needs in ``block.notes``; the latter is None if the counts are broadcast.
    """
    gram_counts, num_grams = materialize_with_count(count_grams(train_df, contexts))
    if num_grams * _GRAM_BYTES <= lookups.BROADCAST_BYTES:
        counts = Counts.of(
            *(column.to_numpy() for column in gram_counts.toArrow().columns)
        )
        broadcast_counts = train_df.sparkSession.sparkContext.broadcast(counts)
        block_counts = None
    else:
        broadcast_counts = None
        block_counts = _counts_by_block(gram_counts, blocks, contexts)
    initial_model = ByteModel(contexts, broadcast_counts)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        mixer = None
        state = np.zeros(contexts.state_shape)
        for block in unpack_blocks(batches):
            block_mixer = initial_model.mixer(block)
            mixer = replace(mixer or block_mixer, counts=block_mixer.counts)
            train_mask = ~block.documents["held_out"].to_numpy()
            state = mixer.learn([block.documents["text"].filter(train_mask)])
        return state

    # Weights need many blocks to converge, so train only one mixer per input partition.
    coalesced = blocks.with_notes(block_counts).coalesce(
        max(train_df.rdd.getNumPartitions(), 1)
    )
    state = merge_partials(
        coalesced, train_partition, np.add, contexts.state_shape, float
    )
    return ByteModel(contexts, broadcast_counts, state), block_counts


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    contexts: Contexts = Contexts(),
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    ``score`` is the model's log10 probability of the text's bytes and end-of-text marker, with A to
    Z lowercased; ``bits_per_byte`` counts the marker as a byte. ``base_score`` is a baseline: the
    log10 probability of the ``n_tokens`` tokens (words plus the marker) under an add-one smoothed
    unigram model fitted on ``train_tokens`` tokens. ``n_known`` counts the document's tokens that
    occur in training. Words are delimited by ASCII whitespace.

    A null text is treated as empty, so only its marker is scored. Rows with a null ``held_out`` are
    used for training. Ids do not affect scores, and duplicate rows each count. With no training
    data, ``base_score`` is 0. Other columns are ignored, and empty input gives an empty result.
    """
    is_held_out = coalesce(lit(held_out), lit(False)).alias("held_out")
    documents = documents.select("doc_id", "text", is_held_out)
    train_df = documents.filter(~col("held_out"))
    blocks = Blocks.of(documents)
    num_train_docs = train_df.count()
    model, gram_counts = fit_byte_model(train_df, blocks, contexts)

    word_counts = count_global_keys(blocks, _training_counts, exact=True)
    num_distinct, num_words = (
        word_counts.agg(F.sum("distinct_keys"), F.sum("occurrences")).fillna(0).first()
    )
    train_tokens = num_words + num_train_docs
    vocab_size = num_distinct + (num_train_docs > 0)

    def score_block(block: Block) -> Iterator[Columns]:
        spans, hashes, word_ids = _build_vocabulary(block.documents)
        word_count_rows = block.notes.filter(block.notes["totals"].is_valid())
        counts = lookup_global_counts(
            hashes, replace(block, notes=word_count_rows), exact=True
        )
        log_count_sums = arrays.row_sums(np.log10(counts + 1)[word_ids], spans.offsets)
        log_norm = (spans.counts + 1) * math.log10(train_tokens + vocab_size + 1)
        bits = model.mixer(block).code_lengths(block.documents["text"])
        yield {
            "doc_id": block.documents["doc_id"],
            "held_out": block.documents["held_out"],
            "n_tokens": spans.counts + 1,
            "n_known": arrays.row_sums(counts[word_ids] > 0, spans.offsets)
            + (num_train_docs > 0),
            "train_tokens": np.full(len(bits), train_tokens),
            "base_score": log_count_sums + math.log10(num_train_docs + 1) - log_norm,
            "score": -bits * math.log10(2),
            "bits_per_byte": bits / text_sizes(block.documents["text"]),
        }

    if gram_counts is None:
        return blocks.map(score_block, _RESULT_SCHEMA, word_counts)
    return blocks.map(
        score_block,
        _RESULT_SCHEMA,
        word_counts.unionByName(gram_counts, allowMissingColumns=True),
    )


def _counts_by_block(
    gram_counts: DataFrame, blocks: Blocks, contexts: Contexts
) -> DataFrame:
    """Look up the next-byte counts for every context in each block."""

    def extract_contexts(block: Block) -> Iterator[Columns]:
        events, _ = contexts.distinct_events(block.documents["text"])
        context_keys = np.unique(contexts.grams(events).view(np.int64) >> 8)
        yield {
            "block": np.full(len(context_keys), block.number),
            "context": context_keys,
        }

    next_byte_counts = (
        gram_counts.groupBy(shiftright("gram", 8).alias("context"))
        .agg(sort_array(collect_list(struct("gram", "times"))).alias("seen"))
        .select("context", "seen.gram", "seen.times")
    )
    block_contexts = blocks.map(extract_contexts, "block long, context long")
    return materialize_and_release_shuffles(
        lookups.look_up(block_contexts, next_byte_counts, ["context"]).drop("context")
    )


def _iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield texts in batches large enough that most events repeat within a batch."""
    for batch in batches:
        for rows in slices_by_size(text_sizes(batch["text"]), BLOCK_BYTES):
            yield batch["text"][rows]


def _build_vocabulary(documents: pa.Table) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the word spans, the distinct word hashes, and each word's index into those hashes."""
    words = Texts.of(documents["text"]).lowered().words()
    encoded = pa.array(words.hashes()).dictionary_encode()
    return words, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _training_counts(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, hashes, word_ids = _build_vocabulary(documents)
    train_mask = np.repeat(~documents["held_out"].to_numpy(), words.counts)
    return hashes, np.bincount(word_ids[train_mask], minlength=len(hashes))
