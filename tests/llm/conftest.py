import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write_data_dir(
        tmp_path_factory.mktemp("odd"), corpora.make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_data_dir(
        tmp_path_factory.mktemp("none"), corpora.documents([]), items=[]
    )


@pytest.fixture(scope="session")
def tied():
    """Return (doc_id, text) pairs covering edge-case texts, duplicate rows and null or duplicate IDs."""
    return [
        (row["doc_id"], row["text"])
        for row in corpora.make_duplicate_id_documents().to_pylist()
    ]


@pytest.fixture(scope="session")
def tied_frame(spark, tmp_path_factory):
    """Return the `tied` rows as a DataFrame, with extra columns that collide with internal column names."""
    table = corpora.with_conflicting_columns(corpora.make_duplicate_id_documents())
    data_dir = corpora.write_data_dir(tmp_path_factory.mktemp("tied"), table)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture
def frame_of(spark):
    """Return a factory for document DataFrames. IDs are sequential from 0 unless provided."""
    return lambda *columns, **kwargs: spark.createDataFrame(
        corpora.documents(*columns, **kwargs)
    )


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the limits so a small corpus triggers partitioning, multi-stage fan-out and salting."""
    for name, limit in {
        "llm.frames.BATCH_BYTES": 500,
        "llm.blocks.BLOCK_BYTES": 500,
        "llm.census.FAN_BITS": 2,
        "llm.repeats.PART_PASSAGES": 3,
        "llm.suffix_array_dedup.SHARD_BYTES": 200,
        "llm.suffix_array_dedup.MERGE_STRINGS": 300,
        "llm.suffix_tree_dedup.BATCH_BYTES": 2000,
        "llm.jaccard_join.HUB_GROWTH": 4,
    }.items():
        monkeypatch.setattr(f"tierwise.{name}", limit)


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    monkeypatch.setattr("tierwise.operators.lookups.BROADCAST_BYTES", -1)
    monkeypatch.setattr("tierwise.operators.lookups.ROWS_PER_SALT", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
