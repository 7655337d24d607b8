"""Fixtures that force the corpus operators to use their join strategies for large inputs."""

import pytest

from ledgertide.operators import joins


@pytest.fixture
def at_scale(monkeypatch, many_partitions):
    """Disable broadcasting of stored tables and lower the hot-key threshold to force salting."""
    monkeypatch.setattr(joins, "MAX_MEASURED_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)


@pytest.fixture(params=["broadcast", "salted"])
def either_route(request):
    if request.param == "salted":
        request.getfixturevalue("at_scale")
