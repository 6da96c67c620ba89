"""The shared session, and a scratch workspace per test."""

import pytest

from salesight.llm.tables import Workspace
from tests import conftest as shared

spark = shared.spark
small_dir = shared.small_dir


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark, "test")
