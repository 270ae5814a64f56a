"""End-to-end tests of the built-in queries against full data directories."""

import zlib

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.llm import corpora, plain
from tests.llm.comparing import assert_rows
from tierwise.llm import queries, queries_sql

ALL_QUERIES = [
    queries.source_mix,
    queries.document_languages,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.model_scores,
    queries.rule_verdicts,
    queries.repeated_lines,
    queries.repeated_bytes,
]


@pytest.fixture(scope="module")
def table(small_data):
    """Return the documents indexed by doc_id, with quality labels where available."""
    documents = pq.read_table(f"{small_data}/documents.parquet")
    labels = pq.read_table(f"{small_data}/labels.parquet")
    return documents.join(labels, "doc_id").to_pandas().set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def documents(table):
    return list(table.text.items())


def collect_by_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def in_fold(table, fold, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in table.index
    ]


@pytest.mark.parametrize("data", ["small_data", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.repeated_lines, queries_sql.REPEATED_LINES, id="lines"),
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_queries_match_reference_sql(spark, request, data, query, statement):
    data = request.getfixturevalue(data)
    assert_same_rows(query(spark, data), run_sql(statement, data))


def test_repeated_bytes(spark, small_data, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            plain.sha256_hex(deduplicated),
        )
        for doc_id, size, spans, deduplicated in plain.deduplicate_bytes(documents)
    ]
    assert_rows(queries.repeated_bytes(spark, small_data), expected)


def test_near_duplicate_groups(spark, small_data, documents):
    expected = [(*row, row[0] == row[2]) for row in plain.find_components(documents)]
    assert_rows(queries.near_duplicate_groups(spark, small_data), expected)


def test_source_mix_matches_corpus_size_with_round_robin_weights(spark, small_data):
    mix = collect_by_id(queries.source_mix(spark, small_data))
    sources = mix.groupby("source").agg(
        {"target": "first", "size": "sum", "taken": "sum"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert (sources.taken - sources.target).abs().max() <= 0.5
    per_weight = sources.target / [i % 3 + 1 for i in range(len(sources))]
    assert per_weight[sources.target < 3 * sources["size"]].min() == pytest.approx(
        per_weight.max()
    )
    assert (mix.taken <= 3 * mix["size"]).all()


def test_language_detection_is_accurate_on_held_out_documents(spark, small_data, table):
    result = collect_by_id(queries.document_languages(spark, small_data))
    assert result.held_out.tolist() == in_fold(table, 1, 3)
    assert (result.lang_pred == table.lang)[result.held_out].mean() >= 0.97


def test_quality_classifier_agrees_with_unseen_labels(spark, small_data, table):
    is_kept = collect_by_id(queries.quality_scores(spark, small_data)).kept
    assert is_kept[table.quality == 1].mean() >= 0.97
    assert is_kept[table.quality == 0].mean() <= 0.1


def test_rules_reject_low_quality_text_and_keep_prose(spark, small_data, table):
    result = collect_by_id(queries.rule_verdicts(spark, small_data))
    too_short = result.n_words < 50
    assert (
        result.base_failed == too_short | (2 * result.n_repeat_words > result.n_words)
    ).all()
    assert not result.kept[result.base_failed | (table.quality == 0)].any()
    assert result.kept[~too_short & (table.quality == 1)].all()


def test_language_model_generalises_to_held_out_text(spark, small_data, table):
    result = collect_by_id(queries.model_scores(spark, small_data))
    assert result.held_out.tolist() == in_fold(table, 2, 7)
    expected = [
        row[-1]
        for row in plain.unigram_scores(table.text, table.text[~result.held_out])
    ]
    assert result.base_score.tolist() == pytest.approx(expected, rel=1e-12)
    train_bpb, held_out_bpb = result.groupby("held_out").bits_per_byte.median()
    assert held_out_bpb < min(1.15 * train_bpb, 3)


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_all_null_input_preserves_row_count(spark, tmp_path, query):
    nulls = [None, None]
    data_dir = corpora.write_data_dir(
        tmp_path, corpora.documents(nulls, nulls, nulls, nulls)
    )
    assert len(query(spark, data_dir).collect()) == 2
