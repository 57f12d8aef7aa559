"""The larger test tables, on which held-out accuracy is measured."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")
