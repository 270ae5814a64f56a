"""Group documents by the exact Jaccard similarity of their word shingles.

The join uses vertical partitioning (Rong et al., 2017). Shingles are ordered globally, rarest
first, and split into fragments by range. Each pair's overlap is computed per fragment and then
summed. Four filters prune candidate pairs without losing any match:

* Identical sets are deduplicated, and shingles unique to one document are counted but not stored.
* Prefix filter: two sets must share one of their rarest shingles, with enough remaining to match.
* The Hamming distance of parity bitmaps (Sandes et al., 2017) is at most the symmetric difference.
* Sets already in the same connected component are not compared, so a cluster of near-duplicates
  costs about one comparison per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftright,
    size,
    struct,
    xxhash64,
)

from tierwise.llm import arrays
from tierwise.llm.blocks import Block, Blocks
from tierwise.llm.census import count_global_keys, lookup_global_counts
from tierwise.llm.frames import MAX_DOC_ID, Columns
from tierwise.llm.text_measures import find_repeats_per_row
from tierwise.llm.texts import Texts
from tierwise.operators.components import connected_components
from tierwise.operators.lookups import FIELD_BYTES, Lookup, look_up
from tierwise.runtime import (
    materialize_and_release_shuffles,
    materialize_with_count,
    materialize_with_metrics,
    create_small_dataframe,
)

# The number of hubs compared against each posting list grows by this factor on every pass.
HUB_GROWTH = 32

# A shingle's global sort key is its log frequency followed by this many hash bits.
_HASH_BITS = 57
# Number of preceding shingles stored with each prefix index entry.
_LOOK_BACK = 2
_PARITY_WORDS = 4
_PROFILE_SCHEMA = (
    "block long, row long, doc_id long, size long, digest binary, "
    "shared array<long>, parity array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-gram sets reach the Jaccard ``threshold``.

    The number of ``fragments`` affects performance only, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    fragments: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.fragments) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the threshold for two sets of combined size ``total_size``."""
        numerator, denominator = self.ratio
        return denominator * overlap.cast("long") >= numerator * (total_size - overlap)


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length
    forms a single shingle. ``component_id`` is the smallest id in the connected component, and
    exactly one row with that id is marked as the component's representative.

    Null or blank text has no shingles and matches nothing. Repeated rows are ordinary duplicates.
    Null ids sort last, so ``component_id`` is null only if the component has no other id. Extra
    columns are ignored, and empty input gives an empty result.
    """
    blocks = Blocks.of(documents.select("doc_id", "text"))
    return _assign_components(blocks, similarity).drop("block", "row")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as representatives, unchanged."""
    metadata = struct("*").withField("text", lit("")).alias("rest")
    blocks = Blocks.of(documents.select("doc_id", "text", metadata))
    duplicates = _assign_components(blocks, similarity).filter(~col("representative"))

    def deduplicate_block(block: Block) -> Iterator[Columns]:
        keep_mask = np.ones(len(block.documents), bool)
        keep_mask[block.notes["row"].to_numpy() - block.number] = False
        deduplicated = block.documents.filter(keep_mask)
        yield dict(zip(deduplicated.column_names, deduplicated.columns))

    deduplicated = blocks.map(
        deduplicate_block, blocks.schema, duplicates.select("block", "row")
    )
    return deduplicated.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def _assign_components(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    profiles = _build_profiles(blocks, similarity)
    sort_key = struct(coalesce("doc_id", lit(MAX_DOC_ID)), "digest", "row", "doc_id")
    content_aggs = [any_value(name).alias(name) for name in ("shared", "parity")]
    sets = materialize_and_release_shuffles(
        profiles.filter(size("shared") > 0)
        .groupBy("digest", "size")
        .agg(F.min(sort_key).alias("senior"), *content_aggs)
        .withColumn("node", col("senior.row"))
    )
    assignments = _with_components(
        sets.select("node", "digest", "senior"),
        _find_linked_components(sets, similarity),
    )
    representatives = assignments.groupBy("component").agg(
        F.min("senior").alias("leader")
    )
    by_digest = look_up(assignments, representatives, ["component"]).select(
        "digest", "leader"
    )
    return look_up(
        profiles.drop("shared", "parity"), by_digest, ["digest"], "left"
    ).select(
        *("block", "row", "doc_id"),
        col("size").alias("n_shingles"),
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (coalesce("leader.row", "row") == col("row")).alias("representative"),
    )


def _build_profiles(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set size, 128-bit digest and sorted ``shared`` shingles.

    ``shared`` is empty if too few of the shingles occur in other documents for a match. Each
    shingle in ``shared`` flips one bit of ``parity``.
    """
    length, (numerator, denominator) = similarity.shingle_words, similarity.ratio
    global_counts = count_global_keys(
        blocks, lambda batch: (shingle_sets(batch["text"], length)[0], None)
    )

    def profile_block(block: Block) -> Iterator[Columns]:
        shingles, sizes = shingle_sets(block.documents["text"], length)
        offsets = arrays.counts_to_offsets(sizes)
        row_indices = arrays.counts_to_row_indices(sizes)
        frequencies = lookup_global_counts(shingles, block)
        can_match = (
            denominator * arrays.row_sums(frequencies > 1, offsets) >= numerator * sizes
        )
        shared_indices = np.flatnonzero((frequencies > 1) & can_match[row_indices])
        frequency_bits = (
            np.log2(frequencies[shared_indices]).astype(np.uint64) << _HASH_BITS
        )
        sort_keys = (
            frequency_bits | shingles[shared_indices] >> (64 - _HASH_BITS)
        ).view(np.int64)
        sorted_shingles = sort_keys[
            np.lexsort((sort_keys, row_indices[shared_indices]))
        ]
        parity = np.zeros((len(sizes), _PARITY_WORDS), np.int64)
        parity_indices = row_indices[shared_indices], (sort_keys >> 6) % _PARITY_WORDS
        np.bitwise_xor.at(parity, parity_indices, 1 << (sort_keys & 63))
        digest_parts = [
            arrays.row_sums(hashes, offsets)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        yield {
            "block": np.full(len(sizes), block.number),
            "row": block.number + np.arange(len(sizes)),
            "doc_id": block.documents["doc_id"],
            "size": sizes,
            "digest": arrays.to_binary_column(
                2 * np.arange(len(offsets)), np.stack(digest_parts, axis=1)
            ),
            "shared": arrays.to_list_column(
                np.searchsorted(shared_indices, offsets), sorted_shingles
            ),
            "parity": arrays.to_list_column(
                _PARITY_WORDS * np.arange(len(offsets)), parity.ravel()
            ),
        }

    return materialize_and_release_shuffles(
        blocks.map(profile_block, _PROFILE_SCHEMA, global_counts)
    )


def shingle_sets(column: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the count per text."""
    words = Texts.of(column).lowered().words()
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    offsets = arrays.counts_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - length + 1, 0)
    ngrams = arrays.hash_ngrams(padded, length)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    is_duplicate, _ = find_repeats_per_row(ngrams, arrays.counts_to_row_indices(counts))
    return arrays.mix64(ngrams[~is_duplicate]), arrays.row_sums(
        ~is_duplicate, arrays.counts_to_offsets(counts)
    )


def _find_linked_components(sets: DataFrame, similarity: SimilarityConfig) -> Lookup:
    """Return the connected ``component`` of every ``node`` with at least one match.

    A shingle's posting list holds the sets with that shingle in their prefix. Each pass compares a
    list's hubs with its other entries and removes the hubs, until only one component remains in it.
    """
    fragments = Fragments.of(sets, similarity.fragments)
    entries = _build_prefix_index(sets, similarity)
    components = Lookup(
        create_small_dataframe(sets.sparkSession, [], "node long, component long"), 0
    )
    for num_hubs in (HUB_GROWTH**exponent for exponent in count()):
        postings = _active_posting_lists(
            _with_components(entries, components), num_hubs, similarity
        )
        postings, metrics = materialize_with_metrics(
            postings, waiting=count_if("waits")
        )
        pairs, pair_count = materialize_with_count(
            _generate_candidate_pairs(postings, similarity)
        )
        if pair_count:
            overlaps = fragments.overlaps(pairs)
            matches = overlaps.filter(similarity.reached(col("overlap"), col("sizes")))
            edges = materialize_and_release_shuffles(
                matches.select("node", "other").union(components.table)
            )
            merged = connected_components(edges.withColumn("graph", lit(0)))
            components = Lookup.of(merged.select("node", "component"))
        if not metrics["waiting"]:
            return components
        entries = postings.filter("waits").select(entries.columns)


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set's rarest shingles with suffix length ``rest`` and a few ``earlier`` shingles."""
    numerator, denominator = similarity.ratio
    min_overlap = expr(
        f"({numerator} * size + {denominator - 1}) div {denominator}"
    ).cast("int")
    prefix = F.slice("shared", 1, size("shared") - min_overlap + 1)
    lookback_length = least("at", lit(_LOOK_BACK))
    return sets.select("*", posexplode(prefix).alias("at", "shingle")).select(
        *("shingle", "node", "size", "parity"),
        size("shared").alias("held"),
        (size("shared") - col("at")).alias("rest"),
        F.slice("shared", col("at") - lookback_length + 1, lookback_length).alias(
            "earlier"
        ),
    )


def _with_components(nodes: DataFrame, components: Lookup) -> DataFrame:
    joined = components.join_to(nodes, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _active_posting_lists(
    entries: DataFrame, num_hubs: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return entries that may yield a new match, flagged ``is_hub`` or ``waits`` (deferred).

    A single hub is the set with the fewest rarer shingles, the likely original of near-duplicates.
    Multiple hubs are sampled by hash from outside the posting list's largest component.
    """
    centrality = struct(col("size") - col("rest"), -col("rest"), "node")
    component_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.min(centrality).alias("centre"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        F.min("centre")["node"].alias("centre"),
    )
    if num_hubs == 1:
        is_hub = col("node") == col("centre")
    else:
        sample_value = pmod(xxhash64("node", lit(num_hubs)), lit(1 << 40)) / (1 << 40)
        is_hub = (col("component") != col("largest")) & (
            sample_value * col("outsiders") < num_hubs
        )
    return (
        look_up(entries, shingle_stats.filter(col("outsiders") > 0), ["shingle"])
        .filter(similarity.reached(col("rest"), col("size") + col("smallest")))
        .select(
            *entries.columns,
            is_hub.alias("is_hub"),
            (~is_hub & (col("outsiders") > num_hubs)).alias("waits"),
        )
    )


def _generate_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair entries with hubs. Pairs sharing an earlier shingle are handled by its posting list."""
    entry_cols = ("node", "component", "size", "rest", "earlier", "held", "parity")
    hub_cols = (col(name).alias(f"hub_{name}") for name in entry_cols)
    hubs = postings.filter("is_hub").select("shingle", *hub_cols)
    total_size = col("size") + col("hub_size")
    parity_diffs = (
        col("parity")[i].bitwiseXOR(col("hub_parity")[i]) for i in range(_PARITY_WORDS)
    )
    max_overlap = shiftright(
        col("held") + col("hub_held") - sum(map(bit_count, parity_diffs)), 1
    )
    return (
        look_up(postings, hubs, ["shingle"])
        .filter(col("component") != col("hub_component"))
        .filter(~col("is_hub") | (col("node") > col("hub_node")))
        .filter(similarity.reached(least("rest", "hub_rest", max_overlap), total_size))
        .filter(~arrays_overlap("earlier", "hub_earlier"))
        .select("node", col("hub_node").alias("other"), total_size.alias("sizes"))
        .distinct()
    )


@dataclass(frozen=True)
class Fragments:
    """Shingle sets and the range bounds that split the global order into similar-sized fragments."""

    sets: Lookup
    bounds: list[int]

    @classmethod
    def of(cls, sets: DataFrame, num_fragments: int) -> "Fragments":
        sampled_shingle = col("shared")[pmod(F.hash("digest"), size("shared"))]
        percentiles = [i / num_fragments for i in range(num_fragments)]
        num_fields, quantiles = sets.agg(
            F.sum(size("shared") + 4 * num_fragments),
            percentile_approx(sampled_shingle, percentiles),
        ).first()
        lookup = Lookup(sets.select("node", "shared"), (num_fields or 0) * FIELD_BYTES)
        return cls(lookup, sorted({0, *(quantiles or [])[1:], MAX_DOC_ID}))

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Count the shingles shared by ``node`` and ``other`` per fragment, then sum per pair."""
        left = self._cut(self.sets.join_to(pairs, ["node"]), "ours")
        right = self._cut(self.sets.table.withColumnRenamed("node", "other"), "theirs")
        return (
            Lookup(right, self.sets.size_bytes)
            .join_to(left, ["other", "fragment"])
            .groupBy(pairs.columns)
            .agg(F.sum(size(array_intersect("ours", "theirs"))).alias("overlap"))
        )

    def _cut(self, frame: DataFrame, output_col: str) -> DataFrame:
        def filter_range(start: int, end: int) -> Column:
            return F.filter(
                "shared", lambda sort_key: (sort_key >= start) & (sort_key < end)
            )

        segments = array(*(filter_range(*bounds) for bounds in pairwise(self.bounds)))
        return frame.select(
            "*", posexplode(segments).alias("fragment", output_col)
        ).drop("shared")
