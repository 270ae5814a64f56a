from operator import itemgetter

import numpy as np
import pytest

from tests.comparing import index_by_key
from tests.llm import corpora, plain
from tests.llm.comparing import assert_columns_preserved, assert_rows
from tierwise.llm.host_rules import apply_quality_rules, fit_beta_prior, extract_host

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def fit_prior(sizes, failures):
    sizes = np.array(sizes, float)
    failures = np.array(failures, float)
    moment_terms = (sizes, failures, sizes**2, failures**2 / sizes)
    return fit_beta_prior(len(sizes), *(terms.sum() for terms in moment_terms))


def test_edge_case_metrics_match_reference(tied, tied_frame):
    result = apply_quality_rules(tied_frame).toArrow()
    assert_rows(
        result.select(["doc_id", *METRIC_COLUMNS]),
        [(i, *plain.compute_text_metrics(t)) for i, t in tied],
    )
    assert_columns_preserved(result)


def test_recovers_prior_from_hosts_of_varying_size():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, 20_000))
    assert fit_prior(sizes, failures) == pytest.approx((2, 8), 0.1)


@pytest.mark.parametrize(
    ("sizes", "failures"),
    [([1, 1, 1], [1, 0, 0]), ([9], [3]), ([5, 5], [0, 0]), ([2, 2], [2, 2])],
)
def test_prior_uses_global_rate_without_between_host_variance(sizes, failures):
    alpha, beta = fit_prior(sizes, failures)
    assert alpha + beta > 1000
    assert alpha / (alpha + beta) == pytest.approx(sum(failures) / sum(sizes))


def test_blocks_spam_host_but_not_host_with_one_bad_page(frame_of, no_broadcasts):
    valid_text = corpora.generate_text(0, 80)
    pages = [
        ("http://WWW.spam.example/a", valid_text),
        ("http://tiny.example", "short"),
        ("::", valid_text),
    ]
    pages += [
        ("https://spam.example/b?c", corpora.generate_spam(seed)) for seed in range(30)
    ]
    pages += [
        (f"http://h{n % 30}.example/", valid_text if n % 7 else None)
        for n in range(600)
    ]
    urls, texts = map(list, zip(*pages))
    documents = frame_of(texts, sources=urls)
    rows_by_id = index_by_key(
        apply_quality_rules(documents, extract_host("source")), "doc_id"
    )
    outcomes = [
        itemgetter("failed_rules", "host_blocked", "kept")(rows_by_id[n])
        for n in range(3)
    ]
    assert outcomes == [([], True, False), (["short"], False, False), ([], False, True)]
    assert 1 / 7 < rows_by_id[1]["host_rate"] < 0.5 < rows_by_id[0]["host_rate"] < 1
    assert rows_by_id[2]["host_rate"] is None
    assert all(
        rows_by_id[doc_id]["kept"] == bool(texts[doc_id]) for doc_id in range(33, 633)
    )
