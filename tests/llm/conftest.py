"""Fixture that captures the physical plans of the scratch tables an operator materializes."""

import pytest

from scorebook.llm import runtime
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def scratch_tables(monkeypatch):
    """Record the name, physical plan and DataFrame of every scratch table written during the test."""
    captured, materialize = [], runtime.materialize

    def materialize_spy(df, name):
        captured.append((name, get_physical_plan(df), materialize(df, name)))
        return captured[-1][-1]

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    return captured
