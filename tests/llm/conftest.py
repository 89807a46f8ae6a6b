import pytest

from lakewright.llm import joins


@pytest.fixture
def shuffled_joins(as_if_large, monkeypatch):
    """Force shuffle joins by treating results of any size as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_VALUES", -1)
