"""Document-level and host-level quality rules.

A host whose pages mostly fail the rules is a low-quality source, even if some pages pass. Raw
failure rates would block a host over a single bad page, so each rate is shrunk towards a beta prior
fitted across all hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    try_parse_url,
    when,
)

from tierwise.llm.frames import unwrap, with_computed_columns
from tierwise.llm.text_measures import METRIC_FIELDS, measure
from tierwise.operators.lookups import look_up
from tierwise.runtime import materialize_with_metrics

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_word: float = 0.3
    word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return the names of the rules a document fails, based on its metric columns."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        min_length, max_length = self.word_lengths
        violations = {
            "short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return array_compact(
            array(*(when(condition, name) for name, condition in violations.items()))
        )


def extract_host(url: str | Column) -> Column:
    """Return a URL's lowercased host without a leading ``www.``, or null if parsing fails."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_hosts(
    documents: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``documents``, ``failures``, smoothed ``host_rate`` and ``host_blocked`` per host.

    Documents with a null host are excluded. Duplicate rows are counted separately.
    """
    with_host = documents.select(_host_column(host), "text").filter(
        col("host").isNotNull()
    )
    host_counts = (
        with_computed_columns(with_host, measure, METRIC_FIELDS)
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size(rules.failures()) > 0).alias("failures"),
        )
    )
    n_docs = col("documents").cast("double")
    n_failures = col("failures").cast("double")
    host_counts, moments = materialize_with_metrics(
        host_counts,
        hosts=count("*"),
        documents=F.sum(n_docs),
        failures=F.sum(n_failures),
        squared_sizes=F.sum(n_docs * n_docs),
        weighted_squares=F.sum(n_failures * n_failures / n_docs),
    )
    alpha, beta = fit_beta_prior(**moments)
    smoothed_rate = (n_failures + alpha) / (n_docs + alpha + beta)
    return host_counts.withColumns(
        {
            "host_rate": smoothed_rate,
            "host_blocked": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def apply_quality_rules(
    documents: DataFrame,
    host: str | Column = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add text metrics, ``failed_rules``, ``host_rate``, ``host_blocked`` and ``kept``.

    A document is kept if it passes all rules and its host is not blocked. ``host`` is a column or
    an expression such as ``extract_host("url")``. Metrics are computed twice to avoid shuffling text.

    Null or empty text has all metrics 0 and fails the ``short`` rule. Documents with a null host
    get only document-level checks and a null ``host_rate``. Ids are ignored. Duplicate rows each
    count towards their host and get the same result. Empty input gives an empty result.
    """
    host_results = evaluate_hosts(documents, host, rules).select(
        "host", "host_rate", "host_blocked"
    )
    with_host = documents.select(_host_column(host), struct("*").alias("row"))
    is_blocked = coalesce("host_blocked", lit(False)).alias("host_blocked")
    joined = look_up(with_host, host_results, ["host"], "left")
    joined = unwrap(joined.withColumn("added", struct("host_rate", is_blocked)))
    return (
        with_computed_columns(joined, measure, METRIC_FIELDS)
        .withColumn("failed_rules", rules.failures())
        .withColumn("kept", (size("failed_rules") == 0) & ~col("host_blocked"))
    )


def fit_beta_prior(
    hosts: int,
    documents: float,
    failures: float,
    squared_sizes: float,
    weighted_squares: float,
) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates by the method of moments (Kleinman, 1973).

    Between-host variance in excess of sampling noise gives the within-host correlation, which sets
    the prior's weight. ``weighted_squares`` is the sum of document count times squared rate.
    """
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not hosts:
        return min_weight / 2, min_weight / 2
    mean = failures / documents
    variance = mean * (1 - mean)
    excess = weighted_squares - documents * mean**2 - variance * (hosts - 1)
    max_excess = variance * (documents - squared_sizes / documents - (hosts - 1))
    # Overdispersion cannot be estimated from a single host or from one document per host.
    is_estimable = excess > 0 and 1 < hosts < documents
    weight = (
        min(max(max_excess / excess - 1, min_weight), max_weight)
        if is_estimable
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def _host_column(host: str | Column) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string").alias("host")
