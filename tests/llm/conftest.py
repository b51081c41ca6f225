"""Fixtures specific to the corpus operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a 10,000-document dataset with enough labels to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
