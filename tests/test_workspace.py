from __future__ import annotations

from unittest.mock import Mock

import pytest

from listinglens.sources.workspace import resolve_job_dir, shared_dir


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(mock_cluster_session({}))


def test_job_dir_defaults_to_unique_path_under_shared_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    first_dir, second_dir = (resolve_job_dir(session, None, "usage") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith("hdfs:///shared/")
    assert resolve_job_dir(session, "s3a://reports", "usage") == "s3a://reports/usage"
