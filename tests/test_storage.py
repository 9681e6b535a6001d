"""Intermediate tables are staged in shared storage and cleaned up, and explicit session configs are preserved."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tieout.session import preferring
from tieout.sources.run_log import RunLog
from tieout.sources.storage import (
    run_concurrently,
    scratch_scope,
    get_shared_root,
    stage,
)

MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def create_staged_file(spark) -> Path:
    (file,) = stage(spark.range(1, numPartitions=1), "example").inputFiles()
    return Path(urlparse(file).path)


def test_staged_tables_are_written_under_shared_root(spark):
    assert create_staged_file(spark).is_relative_to(
        urlparse(get_shared_root(spark)).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_rejects_cluster_without_shared_storage(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(stub_session)


def test_scratch_scope_deletes_only_files_staged_by_its_threads(spark):
    unscoped_file = create_staged_file(spark)
    with scratch_scope(spark):
        scoped_files = [
            create_staged_file(spark),
            *run_concurrently(spark, lambda: create_staged_file(spark)),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert not any(file.exists() for file in scoped_files)


def test_preferred_config_is_reset_on_exit_and_never_overrides_explicit_value(spark):
    session = spark.newSession()
    with preferring(session, {MAX_WRITERS_CONF_KEY: "4"}):
        with preferring(session, {MAX_WRITERS_CONF_KEY: "4"}):
            assert session.conf.get(MAX_WRITERS_CONF_KEY) == "4"
        assert session.conf.get(MAX_WRITERS_CONF_KEY) == "4"
    assert session.conf.get(MAX_WRITERS_CONF_KEY, None) is None

    session.conf.set(MAX_WRITERS_CONF_KEY, "2")
    with preferring(session, {MAX_WRITERS_CONF_KEY: "4"}):
        assert session.conf.get(MAX_WRITERS_CONF_KEY) == "2"
    assert session.conf.get(MAX_WRITERS_CONF_KEY) == "2"


@pytest.mark.parametrize("step", ["../elsewhere", "_hidden", ""])
def test_run_log_rejects_invalid_step_names(spark, tmp_path, step):
    with pytest.raises(ValueError):
        RunLog(spark, str(tmp_path)).once(step, dict)
