"""Queries that run each operator with default settings on a data directory's ``documents`` table.

Every query takes ``(spark, data_dir)`` and returns one row per document. Text is reported as a
SHA-256 digest; the underlying operators return the full text.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tierwise.llm.decontamination import find_contamination
from tierwise.llm.host_rules import apply_quality_rules
from tierwise.llm.jaccard_join import group_near_duplicates
from tierwise.llm.language_id import fit_language_model, identify_languages
from tierwise.llm.line_dedup import drop_repeated_lines
from tierwise.llm.lm_scoring import score_documents
from tierwise.llm.mixing import Source, list_sources, mix_sources
from tierwise.llm.quality_classifier import classify_quality, fit_quality_model
from tierwise.llm.suffix_array_dedup import remove_repeated_bytes
from tierwise.llm.suffix_tree_dedup import remove_repeated_passages
from tierwise.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def rotating_weights(documents: DataFrame) -> dict[Source, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in name order."""
    return dict(zip(list_sources(documents), cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    documents = _read_documents(spark, data_dir, "source")
    usage = mix_sources(documents, rotating_weights(documents)).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_read_documents(spark, data_dir), benchmark)
    joined_item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    documents = _read_documents(spark, data_dir)
    return classify_quality(documents, fit_quality_model(documents)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on 5-word shingles."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences found in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a seventh of them from training."""
    return score_documents(_read_documents(spark, data_dir), held_out=_in_fold(2, of=7))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its source pass the quality rules."""
    rule_results = apply_quality_rules(_read_documents(spark, data_dir, "source"))
    return rule_results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(["short", "repetitive"])).alias(
            "base_failed"
        ),
        *("kept", "host_rate", "host_blocked"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after dropping lines that occur in ten or more documents."""
    return drop_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte sequences found in an earlier document."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes (CRC32) to the given fold. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(column: str) -> Column:
    return size(column).cast("long")
