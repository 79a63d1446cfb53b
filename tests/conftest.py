"""Shared pytest fixtures."""

import os
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from gaugelake.config import ZERO_INTERVAL_TRIGGER, Settings, every_trigger
from gaugelake.sources import datasets
from gaugelake.sources.files import HadoopFileSystem
from gaugelake.sources.lake import Lake
from tests import awkward
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return the SparkSession shared across the test run."""
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake whose streams run until explicitly stopped."""
    paths = {
        "lake_root": str(tmp_path / "lake"),
        "topic_folder": str(tmp_path / "topic"),
    }
    return Lake(spark, Settings(**paths, **every_trigger(ZERO_INTERVAL_TRIGGER)))


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic, edge-case and empty datasets, keyed by name."""
    return {
        "fleet": str(data_root / "sf0.01"),
        "awkward": str(awkward.write(tmp_path_factory.mktemp("awkward"))),
        "empty": str(awkward.write(tmp_path_factory.mktemp("empty"), empty=True)),
    }


@pytest.fixture(scope="session")
def awkward_table(spark, data_dirs) -> Callable[[str], DataFrame]:
    """Return a function that reads an edge-case table by name."""
    return partial(datasets.read, spark, data_dirs["awkward"])


@pytest.fixture
def crash_after_commit(monkeypatch) -> Callable[[str], None]:
    """Return a function that injects a simulated process crash right after a table's next commit."""
    original_claim = HadoopFileSystem.claim

    def inject_crash(table_name: str) -> None:
        def claim_and_crash(fs: HadoopFileSystem, source: str, target: str) -> bool:
            is_claimed = original_claim(fs, source, target)
            if is_claimed and re.search(
                f"/{table_name}/(added/[^/]+/|rewritten/)?[0-9]+$", target
            ):
                monkeypatch.setattr(HadoopFileSystem, "claim", original_claim)
                raise OSError("the process was lost")
            return is_claimed

        monkeypatch.setattr(HadoopFileSystem, "claim", claim_and_crash)

    return inject_crash
