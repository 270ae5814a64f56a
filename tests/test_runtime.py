from types import SimpleNamespace

import pytest

from tierwise import runtime


def make_fake_session(master, checkpoint_dir=None):
    """Create a fake SparkSession that records its checkpoint directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_DIR_KEY: checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared")
    assert (
        runtime.ensure_shared_dir(session)
        == session.sparkContext.folder
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.ensure_shared_dir(make_fake_session(master))


def test_local_session_creates_checkpoint_dir_once():
    session = make_fake_session("local[2]")
    assert runtime.ensure_shared_dir(session) == runtime.ensure_shared_dir(session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0}
        )


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(5)
    for _ in range(7):
        df = runtime.materialize(df.join(df.toDF("id"), "id"))
    assert sorted(row.id for row in df.collect()) == [0, 1, 2, 3, 4]
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
