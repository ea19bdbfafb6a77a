"""Tests for resolving the shared staging directory."""

from __future__ import annotations

from unittest import mock

import pytest

from stormgrid.session import CHECKPOINT_DIR_KEY, get_shared_dir
from stormgrid.sources.warehouse import Warehouse


def mock_cluster_session(conf: dict) -> mock.Mock:
    context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    return mock.Mock(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session({}))


def test_configured_checkpoint_dir_is_used():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_default_warehouse_roots_are_unique_and_under_shared_dir(spark):
    roots = {Warehouse(spark).root for _ in range(2)}
    assert len(roots) == 2 and all(
        root.startswith(get_shared_dir(spark)) for root in roots
    )
