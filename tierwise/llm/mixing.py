"""Mix sources to target weights, interleaved so any contiguous range approximates those weights.

The mix is a sequence of slots, each holding one block of words. Slot ``j`` maps to the golden-ratio
point ``j / phi mod 1``, which the cumulative weights assign to a source. Each source's documents
are shuffled and packed into equal-sized blocks, and its n-th block fills its n-th slot.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from tierwise.llm.frames import (
    Columns,
    document_key,
    map_partitions,
    unwrap,
    with_computed_columns,
    with_word_count,
)
from tierwise.llm.texts import NON_WHITESPACE, Texts, slice_bytes
from tierwise.operators.totals import with_running_total
from tierwise.runtime import materialize, run_concurrently, create_small_dataframe

# Weights are configuration: one row per source is held in memory and broadcast.
MAX_SOURCES = 200_000
_NUM_STRIDE_CANDIDATES = 200

Source = str | None


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``usage`` has one row per input row: ``doc_id``, ``source``, its ``size`` in words, the
    ``source_size``, the source's ``target`` and the words ``taken`` from the row across all epochs.
    ``pieces`` lists the segments to read: ``n_words`` words of a document starting at
    ``first_word``, placed at ``offset`` in ``slot``, for the given ``epoch``.
    """

    usage: DataFrame
    pieces: DataFrame

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its ``slot`` and ``offset``.

        Sort by slot and offset to get the training order. ``taken`` is the word count of
        ``text``, which is truncated to fit the quota in each source's last sampled document.
        """
        samples = self.pieces.groupBy("row", "key", "source", "epoch").agg(
            F.min("slot").alias("slot"),
            min_by("offset", "slot").alias("offset"),
            F.sum("n_words").alias("taken"),
        )
        join_key = struct("key", "source").alias("identity")
        originals = (
            documents.select(document_key(), "source", struct("*").alias("row"))
            .select(join_key, "row")
            .dropDuplicates(["identity"])
        )
        added_columns = struct("epoch", "slot", "offset", "taken").alias("added")
        joined = unwrap(
            originals.join(samples.select(join_key, added_columns), "identity")
        )
        return with_computed_columns(joined, _truncate_to_words, "text string", "taken")


def list_sources(documents: DataFrame) -> list[Source]:
    """Return the distinct sources sorted by code point, with null last."""
    return [
        source
        for (source,) in _collect_by_source(documents.select("source").distinct())
    ]


def allocate_budget(
    weights: Mapping[Source, float],
    sizes: Mapping[Source, int],
    total: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` of a source."""
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        fair_share = remaining_words * active_weights[source] / remaining_weight
        targets[source] = min(fair_share, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``share`` times the corpus word count, using per-``source`` ``weights``.

    Words are delimited by ASCII whitespace. Each source contributes its target, rounded to a whole
    word. All of a source's documents are used before any is repeated, and none is used more than
    ``max_epochs`` times. The result is deterministic for the same rows and ``seed``.

    A null source maps to the key ``None``, and a source without a weight contributes nothing. A
    null or empty text has size 0 and is never sampled. Duplicate rows and rows with a null id are
    treated as regular documents. Empty input gives an empty mix.
    """
    if (
        min(weights.values(), default=0) < 0
        or share < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "weights and share must not be negative, nor epochs and block size zero"
        )
    spark = documents.sparkSession
    doc_sizes = materialize(
        with_word_count(
            documents.select("doc_id", "text", "source"), NON_WHITESPACE
        ).select(
            monotonically_increasing_id().alias("row"),
            document_key(),
            "doc_id",
            "source",
            col("n_words").alias("size"),
        )
    )
    source_sizes = dict(
        _collect_by_source(doc_sizes.groupBy("source").agg(F.sum("size")))
    )
    targets = allocate_budget(
        weights, source_sizes, share * sum(source_sizes.values()), max_epochs
    )
    quotas = [round(target) for target in targets.values()]
    source_plan = create_small_dataframe(
        spark,
        zip(
            range(len(source_sizes)),
            source_sizes,
            source_sizes.values(),
            map(float, targets.values()),
            quotas,
        ),
        f"stream int, name {doc_sizes.schema['source'].dataType.simpleString()}, "
        "source_size long, target double, quota long",
    )
    docs_with_quotas = doc_sizes.join(
        broadcast(source_plan), col("source").eqNullSafe(col("name"))
    )
    block_counts = [-(-quota // block_words) for quota in quotas]
    join_inputs = run_concurrently(
        spark,
        {
            "blocks": lambda: _pack_into_blocks(docs_with_quotas, block_words, seed),
            "slots": lambda: schedule_slots(spark, block_counts),
        },
    )
    pieces = (
        join_inputs["blocks"]
        .join(join_inputs["slots"], ["stream", "block"])
        .drop("stream", "block")
    )
    words_taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    usage = docs_with_quotas.join(words_taken, "row", "left").fillna(0, ["taken"])
    usage = usage.select("doc_id", "source", "size", "source_size", "target", "taken")
    return Mixture(usage, pieces)


def schedule_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with ``block`` as its rank among that stream's slots.

    Points lie on a lattice with one cell per slot. Each cell is visited exactly once, so
    stream ``i`` gets exactly ``block_counts[i]`` slots.
    """
    num_slots = sum(block_counts)
    bounds = np.cumsum(block_counts)
    cell = (
        col("id").cast("decimal(38, 0)") * golden_stride(num_slots) % max(num_slots, 1)
    )
    points = spark.range(num_slots).select(
        col("id").alias("slot"), cell.cast("long").alias("cell")
    )

    def assign_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            streams = np.searchsorted(bounds, batch["cell"].to_numpy(), side="right")
            yield {"slot": batch["slot"], "stream": streams}

    slots = map_partitions(points, assign_streams, "slot long, stream int").withColumn(
        "n", lit(1)
    )
    ranked = with_running_total(slots, ["slot"], ["stream"])
    return ranked.select("slot", "stream", col("before").alias("block"))


def golden_stride(num_cells: int) -> int:
    """Return the stride near ``num_cells / phi`` that visits all cells most evenly.

    The discrepancy of a lattice is bounded by the sum of its continued fraction's terms.
    """

    def discrepancy_bound(stride: int) -> int:
        dividend, term_sum = num_cells, 0
        while stride:
            term_sum += dividend // stride
            dividend, stride = stride, dividend % stride
        return term_sum

    ideal = round(num_cells * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(ideal - _NUM_STRIDE_CANDIDATES, 1),
        min(ideal + _NUM_STRIDE_CANDIDATES, num_cells),
    )
    coprime = (stride for stride in candidates if math.gcd(stride, num_cells) == 1)
    return min(
        coprime,
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal)),
        default=1,
    )


def _pack_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each stream's documents into blocks up to its quota, reshuffling every epoch."""
    last_epoch = expr("(quota - 1) div source_size").cast("int")
    doc_epochs = (
        docs_with_quotas.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumns({"lot": xxhash64(lit(seed), "epoch", "key"), "n": col("size")})
        .select(
            "row", "key", "doc_id", "source", "stream", "quota", "epoch", "lot", "n"
        )
    )
    doc_ranges = (
        with_running_total(doc_epochs, ["epoch", "lot", "key", "row"], ["stream"])
        .filter(col("before") < col("quota"))
        .withColumn("after", least(col("before") + col("n"), "quota"))
    )
    block_ids = expr(
        f"sequence(before div {block_words}, (after - 1) div {block_words})"
    )
    block_start = col("block") * block_words
    start = greatest("before", block_start)
    end = least("after", block_start + block_words)
    return doc_ranges.withColumn("block", explode(block_ids)).select(
        *("stream", "block", "row", "key", "doc_id", "source", "epoch"),
        (start - block_start).alias("offset"),
        (start - col("before")).alias("first_word"),
        (end - start).alias("n_words"),
    )


def _truncate_to_words(column: pa.Array, taken: pa.Array) -> Columns:
    texts = Texts.of(column)
    word_limits = taken.to_numpy()
    words = texts.words()
    truncated_ends = words.ends[words.offsets[:-1] + word_limits - 1]
    ends = np.where(word_limits < words.counts, truncated_ends, texts.offsets[1:] - 1)
    return {"text": slice_bytes(texts.data, texts.offsets[:-1], ends)}


def _collect_by_source(summary: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per source, sorted by code point with null last."""
    rows = summary.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before giving them weights"
        )
    return sorted(rows, key=lambda row: (row["source"] is None, row["source"]))
