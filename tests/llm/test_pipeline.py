import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import index_by_key, to_records
from tests.llm import corpora, plain
from tests.llm.comparing import assert_columns_preserved

FOOTER = "\nSubscribe to our letter"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on a table and returns each stage's output."""
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda *_: str(tmp_path / "stages")
    )

    def run_pipeline(table):
        corpus_pipeline.run(spark, corpora.write_data_dir(tmp_path, table))
        return [
            pq.read_table(tmp_path / "stages" / name)
            for name, _ in corpus_pipeline.STAGES
        ]

    return run_pipeline


def test_each_stage_removes_only_targeted_content(run):
    clean_texts = [corpora.generate_text(seed, 120) for seed in range(12)]
    texts = [text + FOOTER for text in clean_texts] + [None, "12 34"]
    texts += [clean_texts[0], corpora.apply_random_edits(clean_texts[1], 0, 1)]
    texts += [f"{corpora.generate_text('leak', 90)} {corpora.QUESTIONS[0]}"]
    table = corpora.documents(texts, sources=["ab"[i % 2] for i in range(len(texts))])
    *filtered, mixed = run(table)

    retained_ids = [sorted(stage["doc_id"].to_pylist()) for stage in filtered]
    assert retained_ids == [
        [*range(12), *rest] for rest in ([14, 15, 16], [14, 15, 16], [16], [])
    ]
    assert all(stage.schema.types == table.schema.types for stage in filtered)
    docs_by_id = index_by_key(filtered[-1], "doc_id")
    expected_texts = [clean_texts[0] + FOOTER, *clean_texts[1:]]
    for doc_id, text in enumerate(expected_texts):
        assert (docs_by_id[doc_id]["text"], docs_by_id[doc_id]["n_chars"]) == (
            text,
            len(text),
        )
    word_counts = dict.fromkeys("ab", 0)
    for row in to_records(mixed):
        assert expected_texts[row["doc_id"]].startswith(row["text"])
        word_counts[row["source"]] += len(plain.words(row["text"]))
    assert word_counts == {"a": 481, "b": 963}


def test_keeps_first_occurrence_of_heavily_duplicated_text(run):
    duplicated = corpora.generate_text("copied", 120)
    unique = corpora.generate_text("single", 120)
    *_, mixed = run(corpora.documents([duplicated] * 12 + [unique], sources=["a"] * 13))
    actual = sorted((row["doc_id"], row["text"]) for row in to_records(mixed))
    assert actual == [(0, duplicated), (12, unique)]


def test_all_stages_handle_edge_cases_and_preserve_extra_columns(run):
    table = corpora.with_conflicting_columns(corpora.make_duplicate_id_documents())
    *filtered, mixed = run(table)
    assert all(stage.column_names == table.column_names for stage in filtered)
    assert_columns_preserved(mixed)
    texts = [text for text in filtered[-1]["text"].to_pylist() if plain.words(text)]
    assert len(texts) == len(set(texts)) > 20


def test_all_stages_handle_empty_input(run):
    assert [len(stage) for stage in run(corpora.documents([]))] == [0] * 5


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_downstream_stages_preserve_null_texts(
    spark, tied, tied_frame, odd_corpus, stage
):
    null_count = [text for _, text in tied].count(None)
    assert (
        stage(spark, tied_frame, odd_corpus).toArrow()["text"].null_count == null_count
    )
