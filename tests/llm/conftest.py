"""Shared input directory fixture for the training-data tests."""

import pytest


@pytest.fixture(scope="session")
def tables_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
