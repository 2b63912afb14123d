"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of the smallest sample tables, for checks against slow brute-force references."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
