from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from holdfast.session import (
    broadcast_if_small,
    run_in_parallel,
    new_work_dir,
    session_options,
    get_shared_dir,
)


def session_stub(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_dirs_are_unique_and_under_checkpoint_dir():
    cluster_session = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_dir(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert new_work_dir(cluster_session, "job") != new_work_dir(cluster_session, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_stub(master, {}))


def test_local_session_creates_shared_dir_once():
    local_session = session_stub("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)


def test_broadcasts_only_below_size_threshold(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(broadcast_if_small(spark.range(100)))
    assert not has_broadcast_hint(broadcast_if_small(spark.range(100), max_bytes=50))


def test_session_options_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "holdfast.unset": "x"}
    with pytest.raises(ZeroDivisionError), session_options(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("holdfast.unset", None) is None


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])


def test_overlapping_session_options_can_exit_in_any_order(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_options(spark, {key: 3}))
        second.enter_context(session_options(spark, {key: 5}))
        first.close()
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == original
